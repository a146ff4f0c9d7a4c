"""Text operators against brute-force versions and exact round trips, on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm import leaks, near_copies, repeats, shards, token_files, tokenizing

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " ", "a", "ß" * 300, "ab " * 400, "\x1c?<|endoftext|>", "İ! it's é"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def random_texts(seed, count, alphabet, most):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, most))) for _ in range(count)]


ALPHABET = ["a", "th", "ing", " ", "  ", "\n", "'s", "!", ".", "<|endoftext|>", "é", "漢字", "😀", "1", "THE", "İ"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library_for_whole_and_cut_texts(spark, name):
    texts = ODD_TEXTS + random_texts(1, 150, ALPHABET, 80) + random_texts(2, 20, ["a", "b", "ing"], 900)
    rows = list(enumerate(texts))
    library = library_tokenizer(name)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    docs = spark.createDataFrame(rows, DOCS)
    for piece_chars in (1 << 16, 150):
        got = tokenizing.encode_documents(docs, vocabulary(name), piece_chars)
        assert {r.doc_id: list(r.ids) for r in got.collect()} == want


def test_decoding_equals_the_library(spark):
    library = library_tokenizer("word_bpe_49k.json")
    texts = random_texts(3, 30, ALPHABET, 60)
    got = tokenizing.round_trip_digests(spark.createDataFrame(list(enumerate(texts)), DOCS),
                                        vocabulary("word_bpe_49k.json")).collect()
    for row in got:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_long_texts_are_decoded_with_their_ids(spark):
    path = vocabulary("byte_bpe_50k.json")
    texts = random_texts(9, 6, ALPHABET, 3_000)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = tokenizing.encode_documents(docs, path, piece_chars=500, decode=True)
    assert {r.doc_id: r.decoded for r in got.collect()} == dict(enumerate(texts))
    again = got.select("doc_id", tokenizing.decode_ids(got.ids, path).alias("text"))
    assert {r.doc_id: r.text for r in again.collect()} == dict(enumerate(texts))


def test_token_store_round_trip(spark, tmp_path):
    library = library_tokenizer("byte_bpe_50k.json")
    rows = list(enumerate(ODD_TEXTS + random_texts(4, 60, ALPHABET, 200)))
    path = str(tmp_path / "store")
    token_files.write_token_store(spark.createDataFrame(rows, DOCS).repartition(3), vocabulary("byte_bpe_50k.json"),
                                  0, path, shards=4)
    want, start = [], 0
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.id_checksums(token_files.read_token_store(spark, path)).collect()
    assert sorted(map(tuple, got)) == want
    dictionary = bytes(spark.read.parquet(path + "/dictionary").first().dictionary)
    single, = token_files.read_document(spark.read.parquet(path + "/frames"), dictionary, 20)
    assert len(single) == want[20][2]


def removed_by_hand(rows, width):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = [False] * len(data)
        for start in range(len(data) - width + 1):
            window = data[start:start + width]
            if window in seen:
                covered[start:start + width] = [True] * width
            seen.add(window)
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        spans = sum(gone and not before for gone, before in zip(covered, [False, *covered]))
        out.append((doc_id, len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_strings_equal_brute_force(spark):
    rng, texts = random.Random(5), ["ab" * 60]
    for _ in range(120):
        text = "".join(rng.choice("ab") for _ in range(rng.randint(0, 150)))
        other = rng.choice(texts)
        start = rng.randint(0, len(other))
        texts.append(text + other[start:start + rng.randint(0, 220)])
    rows = list(enumerate(texts + ["x" * 500, "ß" * 300, None, "", texts[3]]))
    cut = repeats.cut_repeats(spark.createDataFrame(rows, DOCS).repartition(4))
    assert sorted(map(tuple, repeats.cut_digests(cut).collect())) == removed_by_hand(rows, 100)


def test_cut_keeps_other_columns_and_whole_characters(spark):
    rows = [(1, "ß" * 200, 7), (2, "x" + "ß" * 200, 8), (2, "x" + "ß" * 200, 8), (None, "a", 9)]
    cut = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, base int"), whole_characters=True)
    got = {(r.doc_id, r.base): bytes(r.cut.kept).decode() for r in cut.collect()}
    assert got[None, 9] == "a" and set(got) == {(1, 7), (2, 8), (None, 9)}


def components_by_hand(rows, size, percent):
    sets, leader = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = ({tuple(words[j:j + size]) for j in range(len(words) - size + 1)} or
                   ({tuple(words)} if words else set()))

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                leader[max(a, b)] = min(a, b)
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in sets)


@pytest.mark.parametrize("leaf", [2_000, 20])
def test_near_copies_equal_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(near_copies, "LEAF", leaf)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(2_000)]
    base = [rng.choice(words) for _ in range(60)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "One"), (4, "one two")]
    for i in range(10, 130):
        text = list(base) if i % 3 else [rng.choice(words) for _ in range(30)]
        for _ in range(rng.choice([0, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    got = near_copies.similar_documents(spark.createDataFrame(rows, DOCS).repartition(3), size=3, percent=85)
    assert sorted(map(tuple, got.collect())) == components_by_hand(rows, 3, 85)


def test_leaks_are_found_copied_and_edited_and_nothing_else(spark):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(500)]
    item = [rng.choice(words) for _ in range(30)]
    other = [rng.choice(words) for _ in range(200)]
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    rows = [(1, " ".join(other[:50] + item + other[50:])), (2, " ".join(other)), (3, " ".join(edited).upper() + "!"),
            (4, None), (5, ""), (6, " ".join(item[:8] + other))]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "")], "item_id long, text string")
    got = leaks.find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 10), (3, 10)}
    exact = next(r for r in got if r.doc_id == 1)
    assert (exact.score, exact.first_word, exact.last_word) == (1.0, 50, 79)


def test_edited_leaks_are_found_without_an_exact_copy(spark):
    # Made-up words; "changed" stands for an edit.
    item = [f"word{i}" for i in range(30)]
    edited = ["changed" if i % 6 == 5 else w for i, w in enumerate(item)]
    rng = random.Random(9)
    items, rows = {0: item}, [(0, " ".join(["before", *edited, "after"]))]
    for i in range(1, 200):
        items[i] = [f"w{i}x{rng.randrange(60)}" for _ in range(rng.randint(3, 40))]
        text = list(items[i])
        for _ in range(rng.randint(0, 2 + len(text) // 4)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
            text = text or ["changed"]
        rows.append((i, " ".join(["before"] * rng.randint(0, 50) + text + ["after"] * rng.randint(0, 50))))
    scores = {i: leaks.align(np.array(text.split()), np.array(items[i]))[0] / len(items[i]) for i, text in rows}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in leaks.find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert scores[0] >= 0.6 and got == {(i, i): s for i, s in scores.items() if s >= 0.6}


def test_shards_keep_all_rows_and_the_limit(spark, tmp_path):
    rows = [(i, "x" * (i % 900)) for i in range(2_000)] + [(5, "y" * 500)] * 300 + [(None, None)]
    path, limit = str(tmp_path / "shards"), 50_000
    shards.write_shards(spark.createDataFrame(rows, DOCS), path, "doc_id", limit)
    written = shards.read_shards(spark, path, DOCS).collect()
    assert collections.Counter((r.doc_id, r.text) for r in written) == collections.Counter(rows)
    sizes = collections.Counter()
    for r in written:
        sizes[r.shard] += 8 + len(r.text or "")
    assert max(sizes.values()) <= limit


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert tokenizing.encode_documents(docs, vocabulary("word_bpe_49k.json")).count() == 0
    assert repeats.cut_repeats(docs).count() == 0
    assert near_copies.similar_documents(docs).count() == 0
    assert leaks.find_leaks(docs, benchmark).count() == 0
    token_files.write_token_store(docs, vocabulary("byte_bpe_50k.json"), 0, str(tmp_path / "s"))
    assert token_files.read_token_store(spark, str(tmp_path / "s")).count() == 0
