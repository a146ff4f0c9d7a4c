"""Clean a corpus for training in five stages, each over everything that the one before kept.

Each stage takes ``(spark, docs, folder)``; ``docs`` has the columns of the
``documents`` table and ``folder`` holds the other tables.  All stages but the
last return these columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import leaks, near_copies, quality, repeats, tokenizing
from callscope.llm.queries import tokenizer_file
from callscope.llm.staging import staged
from callscope.sources.tables import read_table

#: Documents that score lower are dropped.
LEAST_QUALITY = 0.3
#: Bytes of a repeated passage: fewer than 50 words of prose take, more than a licence line or a heading.
PASSAGE_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns to reject poor and toxic texts."""
    labels = read_table(spark, folder, "labels")
    marks = quality.marked_words(docs, labels)
    wanted = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")).alias("quality"))
    # The model takes the greatest label of a repeated doc_id; here a single rejection decides.
    wanted = wanted.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    statistics = quality.with_marks(F.col("text"), marks).alias("statistics")
    model = quality.fit_quality(docs.select("doc_id", statistics), wanted, width=len(quality.STATISTICS) + 1)
    return docs.where(model.score_texts(F.col("text"), quality.holds_mark(F.col("text"), marks)) >= LEAST_QUALITY)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``: the doc_id where only one row has it, else a negative hash of id and text.

    So texts that share an id, or have none, are judged one by one.
    """
    # Written down, so that Spark knows its size and broadcasts it while it is small.
    shared = staged(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
                    .select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("is_shared")), "shared-ids")
    own_hash = -1 - F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1)
    return (docs.join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left")
            .withColumn("row_key", F.when(F.col("is_shared"), own_hash).otherwise(F.col("doc_id")))
            .drop("shared_id", "is_shared"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that of smallest doc_id unless ids repeat."""
    keyed = with_row_keys(docs)
    groups = near_copies.similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    copies = staged(groups.where("not kept").select(F.col("doc_id").alias("row_key")).distinct(), "copies")
    left = keyed.join(copies, "row_key", "left_anti")
    # Rows that repeat id and text have one key, so they are no copies of each other above.
    once = left.where("row_key < 0").dropDuplicates(["row_key"])
    return left.where("row_key >= 0").unionByName(once).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; documents of which nothing is left go."""
    cut = repeats.cut_repeats(docs, width=PASSAGE_BYTES, whole_characters=True)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept").cast("string")).otherwise(F.col("text"))
    left = cut.withColumn("text", text).where("cut.n_removed = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.when(F.col("cut.n_removed") > 0, F.length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = with_row_keys(docs)
    found = leaks.find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaking = staged(found.select(F.col("doc_id").alias("row_key")).distinct(), "leaking")
    return keyed.join(leaking, "row_key", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return tokenizing.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
