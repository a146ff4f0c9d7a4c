"""Jobs over lines of free text: tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import words
from callscope.operators.sketches import frequent_words
from callscope.sources.tables import read_table
from callscope.functions.udtf import register_split_words


def text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_counts(text(spark, folder))


def ranked_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.ranked_word_counts(text(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.running_word_counts(text(spark, folder))


def comma_file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_counts(text(spark, folder), sep=",")


def udtf_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts summed from a table function that trims and splits each line."""
    fn = register_split_words(spark)
    text(spark, folder).createOrReplaceTempView("text_lines")
    return spark.sql(f"SELECT word, sum(c) AS c FROM text_lines, LATERAL {fn}(line) GROUP BY word")


def word_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_changelog(text(spark, folder))


def word_count_hash_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final content of the word-count hash: each word and its total as text."""
    counts = words.word_counts(text(spark, folder))
    return counts.select(F.col("word").alias("field"), F.col("n").cast("string").alias("value"))


def resumable_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts after all input is read; the stream form is ``streaming.wordcount``."""
    return words.word_counts(text(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(text(spark, folder))


def observed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counters gathered while the word count runs: lines, tokens and distinct words."""
    counts, line_obs, word_obs = words.word_counts_with_counters(text(spark, folder))
    counts.write.format("noop").mode("overwrite").save()
    lo, wo = line_obs.get, word_obs.get
    return spark.createDataFrame([(lo["n_lines"], lo["n_tokens"] or 0, wo["n_words"])],
                                 "n_lines bigint, n_tokens bigint, n_words bigint")


def approx_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_words(text(spark, folder))
