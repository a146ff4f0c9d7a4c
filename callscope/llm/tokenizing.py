"""Encode and decode whole texts with a tokenizer file of the tokenizers library.

Texts up to a piece's length are encoded in one go, through a memo of their
white-space separated units.  Longer ones go by tree concatenation: their
pieces are encoded in parallel, then neighbours are joined pairwise, and around
each join a growing window is encoded again until it agrees with both sides.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

#: Longer texts are cut into pieces of this many characters.
PIECE_CHARS = 1 << 16
#: A token this close to a join may come from a cut special token or contraction, so it proves nothing.
GUARD = 24
#: A worker forgets its memo of units when it holds so many.
MEMO_UNITS = 600_000
#: Marks that end a run of Latin letters or digits before them, and are no part of a special token.
MARKS = r".,;:!?%$#&*"
#: White space and the next word, cut before marks that follow a Latin letter or digit; no pre-token runs on past it.
#: The first branch only finds plain words sooner.
UNIT = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \n{MARKS}])|\s*[^\s{MARKS}]+(?<=[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ])(?=[{MARKS}])|\s*\S+|\s+")
#: A word that every tokenizer here takes as one, and an expression that no word fits.
LATIN_WORD, NO_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+"), re.compile("(?!)")
#: White space for Python but not for Unicode.
DOUBTFUL = re.compile("[\x1c-\x1f]")
PROBES = ("A b  c\n\n d,e \t f's  it's 12 ab!? \n", " x y 　z é <|endoftext|>  q  ", "  ")


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in file ``path``, without truncation and padding; one for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class UnitMemo(dict):
    """Ids of units as little-endian unsigned 32-bit integers, encoded when first asked for.

    Most units are single words.  Those of Latin letters are spelled as the
    tokenizer's own first steps would and go straight to its merges.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = [c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº"]
        spelled = {ord(c): self._spelled(c) for c in letters}
        spelled[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        self.spelling = spelled
        words = ["".join(letters), " Wörter", "thing", " a", "É"]
        self.word = LATIN_WORD if all(self._merged(w) == self._encoded(w) for w in words) else NO_WORD

    def _spelled(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word.translate(self.spelling))]

    def _encoded(self, unit: str) -> list[int]:
        return self.tokenizer.encode(unit, add_special_tokens=False).ids

    def __missing__(self, unit: str) -> bytes:
        found = self._merged(unit) if self.word.fullmatch(unit) else self._encoded(unit)
        ids = self[unit] = array("I", found).tobytes()
        return ids


class TextEncoder:
    """Encodes texts exactly as the library does, each distinct unit only once."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.memo = UnitMemo(self.tokenizer)
        self.by_units = [self._by_units(p) for p in PROBES] == self._whole(list(PROBES))

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _by_units(self, text: str) -> bytes:
        return b"".join(map(self.memo.__getitem__, UNIT.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; null is an empty text."""
        if not text:
            return b""
        if not self.by_units or DOUBTFUL.search(text):
            return self._whole([text])[0]
        if len(self.memo) > MEMO_UNITS:
            self.memo.clear()
        return self._by_units(text)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


class Tokens:
    """Part of an encoded text: ids and each token's first and last character."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.ids, self.starts, self.ends = ids, starts, ends

    @classmethod
    def of(cls, tokenizer: Tokenizer, text: str, at: int = 0) -> Tokens:
        encoded = tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2) + at
        return cls(np.array(encoded.ids, dtype=np.int64), spans[:, 0], spans[:, 1])

    def cut(self, first: int | None, last: int | None) -> Tokens:
        return Tokens(self.ids[first:last], self.starts[first:last], self.ends[first:last])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in (
            (self.ids, other.ids), (self.starts, other.starts), (self.ends, other.ends))))

    def whole_characters(self) -> dict[tuple[int, int, int], int]:
        """Positions of the tokens that share no character with a neighbour, by id and span."""
        alone = np.ones(len(self.ids), dtype=bool)
        apart = self.starts[1:] >= self.ends[:-1]
        alone[1:] &= apart
        alone[:-1] &= apart
        return {(int(self.ids[i]), int(self.starts[i]), int(self.ends[i])): int(i) for i in np.flatnonzero(alone)}


def join_tokens(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens,
                first: int, cut: int, last: int, reach: int = 128) -> Tokens:
    """Join the tokens of ``text[first:cut]`` and ``text[cut:last]`` to those of ``text[first:last]``.

    A window around the cut is encoded again.  When one of its tokens before
    the cut is also in ``left`` and one behind the cut also in ``right``, the
    window replaces what lies between the two: merges only ever depend on
    neighbouring tokens, so a sequence whose neighbours all occur in an
    encoding is itself the encoding.  Else the window doubles, up to the whole.
    """
    while True:
        a = int(np.searchsorted(left.starts, cut - reach))
        b = int(np.searchsorted(right.ends, cut + reach, side="right"))
        begin = first if cut - reach <= first or a >= len(left.ids) else int(left.starts[a])
        end = last if cut + reach >= last or b == 0 else int(right.ends[b - 1])
        window = Tokens.of(tokenizer, text[begin:end], begin)
        if begin == first and end == last:
            return window
        seen = window.whole_characters()
        before = [(i, seen[key]) for key, i in left.cut(a, None).whole_characters().items()
                  if key in seen and begin + GUARD <= key[1] and key[2] <= cut - GUARD]
        behind = [(i, seen[key]) for key, i in right.cut(None, b).whole_characters().items()
                  if key in seen and cut + GUARD <= key[1] and key[2] <= end - GUARD]
        if (before or begin == first) and (behind or end == last):
            out = window.cut(max(before)[1] if before else None, min(behind)[1] if behind else None)
            out = left.cut(None, a + max(before)[0]) + out if before else out
            return out + right.cut(min(behind)[0], None) if behind else out
        reach *= 2


def join_pieces(tokenizer: Tokenizer, text: str, pieces: list[Tokens], bounds: list[int]) -> np.ndarray:
    """Join the tokens of neighbouring pieces pairwise until one sequence is left; returns its ids."""
    while len(pieces) > 1:
        joined = [join_tokens(tokenizer, text, pieces[i], pieces[i + 1], *bounds[i:i + 3])
                  for i in range(0, len(pieces) - 1, 2)]
        pieces = joined + pieces[len(joined) * 2:]
        bounds = bounds[::2] if len(bounds) % 2 else [*bounds[::2], bounds[-1]]
    return pieces[0].ids


def encode_documents(docs: DataFrame, tokenizer_path: str, piece_chars: int = PIECE_CHARS,
                     decode: bool = False) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``): returns ``doc_id, ids`` (array of int).

    No special tokens are added.  With ``decode`` a column ``decoded`` follows,
    the text that the ids stand for; both come from one pass over the texts.
    Null and empty texts have no ids; repeated rows and ids are encoded row by
    row.
    """
    more = ", decoded string" if decode else ""

    @F.arrow_udf(f"struct<ids array<int>{more}>")
    def encode(column: pa.Array) -> pa.Array:
        encoded = [np.frombuffer(text_encoder(tokenizer_path).encode(text.as_py()), dtype=np.int32) for text in column]
        bounds = np.concatenate(([0], np.cumsum([len(e) for e in encoded]))).astype(np.int32)
        fields = {"ids": pa.ListArray.from_arrays(bounds, np.concatenate([*encoded, np.zeros(0, dtype=np.int32)]))}
        if decode:
            fields["decoded"] = pa.array([decoded_text(tokenizer_path, ids) for ids in encoded], pa.string())
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    encode = encode.asNondeterministic()  # else Spark repeats it in every column that uses the ids

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for rows in batches:
            tokens = [Tokens.of(tokenizer, piece) for piece in rows["piece"]]
            yield rows.assign(ids=[t.ids for t in tokens], starts=[t.starts for t in tokens],
                              ends=[t.ends for t in tokens])

    def join_document(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        bounds = [0, *np.cumsum([len(p) for p in rows["piece"]]).tolist()]
        pieces = [Tokens(r.ids, r.starts + at, r.ends + at) for r, at in zip(rows.itertuples(), bounds)]
        ids = join_pieces(load_tokenizer(tokenizer_path), "".join(rows["piece"]), pieces, bounds)
        joined = pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1], "ids": [ids.astype(np.int32)]})
        return joined.assign(decoded=[decoded_text(tokenizer_path, ids)]) if decode else joined

    rows = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    cuts = F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars).cast("int")),
                       lambda i: F.substring(F.col("text"), i * piece_chars + 1, F.lit(piece_chars)))
    pieces = (rows.where(is_long).select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "text")
              .select("row_no", "doc_id", F.posexplode(cuts).alias("place", "piece"))
              .repartition("row_no", "place"))
    spans = "ids array<long>, starts array<long>, ends array<long>"
    joined = (pieces.mapInPandas(encode_pieces, f"row_no long, doc_id long, place int, piece string, {spans}")
              .groupBy("row_no").applyInPandas(join_document, f"doc_id long, ids array<int>{more}"))
    whole = rows.where(~is_long).select("doc_id", encode(F.col("text")).alias("encoded"))
    return whole.select("doc_id", "encoded.*").unionByName(joined)


def decoded_text(tokenizer_path: str, ids: np.ndarray) -> str:
    """The text that the tokenizer makes of ids; special tokens are kept."""
    return load_tokenizer(tokenizer_path).decode(ids.tolist(), skip_special_tokens=False)


def decode_ids(ids: Column, tokenizer_path: str) -> Column:
    """The texts that the tokenizer makes of a column of ids."""
    @F.arrow_udf(StringType())
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([decoded_text(tokenizer_path, row.values.to_numpy()) for row in column], pa.string())

    return decode(ids)


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count, hash of the ids (decimal, joined by a space) and hash of the decoded text of each document."""
    encoded = encode_documents(docs, tokenizer_path, decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
                          .alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
