"""Corpus jobs over the named tables of a folder, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from callscope.llm import (leaks, near_copies, personal_data, quality, repeats, shards, token_files, tokenizing, url_filter,
                           vectors)
from callscope.session import scratch_path
from callscope.sources.tables import read_table

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the address of every page."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to word-piece ids and decoded again."""
    return tokenizing.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, written to a token store and read back."""
    path = scratch_path(spark, f"token-store-{uuid.uuid4().hex}")
    token_files.write_token_store(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  end_id=0, path=path)
    return token_files.id_checksums(token_files.read_token_store(spark, path))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return repeats.cut_digests(repeats.cut_repeats(read_table(spark, folder, "documents")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by its runs of three words."""
    return near_copies.similar_documents(read_table(spark, folder, "documents"), size=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vectors.nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def sized_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that every document was written to, read back from the shards."""
    path = scratch_path(spark, f"shards-{uuid.uuid4().hex}")
    shards.write_shards(read_table(spark, folder, "documents"), path, key="doc_id")
    return shards.read_shards(spark, path, "doc_id long, n_chars long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data.span_digests(personal_data.find_personal_data(read_table(spark, folder, "documents")))
