"""Stages of the corpus pipeline on small made-up documents, and the whole pipeline on a given table."""

import os
import random

import corpus_pipeline
from callscope.llm import repeats, shards

DATA_DIR = os.environ["TEST_DATA_DIR"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=5)) for _ in range(count))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)


def kept(df):
    return sorted(r.text or "" for r in df.collect())


def test_near_copies_are_judged_by_row(spark):
    a, b, c = words(1, 80), words(2, 80), words(3, 80)
    docs = documents(spark, [(1, a), (2, a), (2, b), (3, b), (4, c), (5, c + " end"), (6, None), (7, ""), (8, words(4, 9)),
                             (None, words(5, 50)), (None, words(5, 50)), (9, words(6, 50)), (9, words(6, 50))])
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert kept(left) in [sorted([a, b, t, "", "", words(4, 9), words(5, 50), words(6, 50)]) for t in (c, c + " end")]


def test_leaks_are_judged_by_row(spark, tmp_path):
    item = words(7, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, words(8, 30) + " " + item), (1, words(9, 60)), (None, item), (None, words(10, 60)), (3, None)])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept(left) == sorted([words(9, 60), words(10, 60), ""])


def test_repeated_passages_are_cut_once(spark):
    passage = words(11, 60)
    docs = documents(spark, [(1, "one " + passage), (2, "two " + passage), (3, passage), (4, None)])
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert set(left) == {1, 2, 4} and left[1].text == "one " + passage and left[2].text.strip() == "two"
    assert left[2].n_chars == len(left[2].text)


def test_texts_are_cut_in_one_pass_of_python(spark):
    docs = documents(spark, [(1, words(12, 60)), (2, words(12, 60))])
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_repeats_among_documents_without_id(spark):
    rows = [(None, words(100 + i, 5 + i % 50)) for i in range(1_500)]
    docs = documents(spark, rows + [(None, words(50, 60) + str(i)) for i in range(3)])
    cut = repeats.cut_repeats(docs).select("doc_id", "text", "cut.n_removed").collect()
    assert len(cut) == 1_503 and {r.doc_id for r in cut} == {None}
    assert sorted(r.n_removed for r in cut)[-3:] == [0, 359, 359]


def test_shards_count_nested_values(spark, tmp_path):
    rows = [(i, [[float(i)] * 1_000]) for i in range(400)]
    path = str(tmp_path / "shards")
    shards.write_shards(spark.createDataFrame(rows, "id long, nested array<array<double>>"), path, "id", shard_bytes=100_000)
    sizes = shards.read_shards(spark, path, "id long").groupBy("shard").count().collect()
    assert max(r["count"] for r in sizes) * 8_008 <= 100_000 and sum(r["count"] for r in sizes) == 400


def test_whole_pipeline(spark):
    encoded = corpus_pipeline.run(spark, os.path.join(DATA_DIR, "sf0.001"))
    docs = spark.read.parquet(os.path.join(DATA_DIR, "sf0.001", "documents.parquet"))
    assert 0 < encoded.count() < docs.count()
