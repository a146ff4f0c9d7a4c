"""Store token ids in files that give short documents back without reading long ones.

A token store is a folder with two Parquet tables.  ``frames`` holds blocks of
documents in rising doc_id order: each document's ids are compressed on their
own with a dictionary shared by the whole store, and a block keeps the offset
of every frame.  ``dictionary`` holds that dictionary and its hash, which every
block repeats, so that frames are never read with another dictionary.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.staging import staged
from callscope.llm.tokenizing import text_encoder

#: The dictionary is trained on at most this many documents of at most this many ids each.
SAMPLE_DOCUMENTS = 500
SAMPLE_IDS = 4_096
DICTIONARY_BYTES = 64 << 10
#: A block is closed when its frames reach this size.
BLOCK_BYTES = 1 << 20
BLOCK = ("shard int, block int, dictionary_hash string, doc_ids array<long>, first_token array<long>, "
         "n_tokens array<long>, offsets array<long>, frames binary")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized id arrays; with too little to learn from, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if len(raw) >= 8 else None


def write_token_store(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, shards: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``), append ``end_id`` to each and write a token store to ``path``.

    Null and empty texts hold the end id alone.  Documents without doc_id come
    first; repeated ids are all kept, side by side.  ``shards`` is the number
    of range partitions; 0 leaves it to the session.
    """
    spark = docs.sparkSession
    sample = [text_encoder(tokenizer_path).encode(r.text) for r in docs.select(F.substring("text", 1, 4 * SAMPLE_IDS).alias("text"))
              .limit(SAMPLE_DOCUMENTS).toLocalIterator()]
    end = np.array([end_id], dtype="<u4").tobytes()
    raw = train_dictionary([ids[:4 * SAMPLE_IDS] + end for ids in sample])
    digest = hashlib.sha256(raw).hexdigest()
    spark.createDataFrame([(digest, bytearray(raw))], "dictionary_hash string, dictionary binary").coalesce(1) \
        .write.parquet(os.path.join(path, "dictionary"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw))
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            encoded = [encoder.encode(text.as_py()) + end for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
                "frame": pa.array([packer.compress(e) for e in encoded], pa.binary())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, first_token = 0, 0
        rows: list[tuple] = []
        shard = None

        def close() -> pa.RecordBatch:
            ids, counts, frames = zip(*rows)
            starts = first_token - sum(counts) + np.concatenate(([0], np.cumsum(counts)[:-1]))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                "dictionary_hash": [digest], "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "first_token": pa.array([starts], pa.list_(pa.int64())),
                "n_tokens": pa.array([counts], pa.list_(pa.int64())),
                "offsets": pa.array([np.concatenate(([0], np.cumsum([len(f) for f in frames])))],
                                    pa.list_(pa.int64())),
                "frames": pa.array([b"".join(frames)], pa.binary())})

        size = 0
        for batch in batches:
            for doc_id, count, frame, shard in zip(*(batch[c].to_pylist() for c in
                                                     ("doc_id", "n_tokens", "frame", "shard"))):
                rows.append((doc_id, count, frame))
                size += len(frame)
                first_token += count
                if size >= BLOCK_BYTES:
                    yield close()
                    block, size, rows = block + 1, 0, []
        if rows:
            yield close()

    frames = staged(docs.select("doc_id", "text").mapInArrow(
        compress, "doc_id long, n_tokens long, frame binary"), "token-frames")
    ranged = frames.repartitionByRange(*([shards] if shards else []), "doc_id")
    ranged.sortWithinPartitions("doc_id", "n_tokens", "frame").withColumn("shard", F.spark_partition_id()).mapInArrow(blocks, BLOCK) \
        .write.parquet(os.path.join(path, "frames"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: ``doc_id, start, n_tokens, ids`` (little-endian unsigned 32-bit integers).

    ``start`` is the number of ids of all documents before this one.
    """
    stored = spark.read.parquet(os.path.join(path, "dictionary")).first()
    raw, digest = bytes(stored.dictionary), stored.dictionary_hash
    blocks = spark.read.parquet(os.path.join(path, "frames"))
    totals = blocks.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")) \
        .groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    bases = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(raw))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch[c][row] for c in batch.schema.names}
                if block["dictionary_hash"].as_py() != digest:
                    raise ValueError("a block was written with another dictionary")
                data, at = block["frames"].as_py(), block["offsets"].as_py()
                starts = block["first_token"].values.to_numpy() + block["base"].as_py()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block["doc_ids"].values, "start": pa.array(starts),
                    "n_tokens": block["n_tokens"].values,
                    "ids": pa.array([reader.decompress(data[a:b]) for a, b in zip(at, at[1:])], pa.binary())})

    return blocks.join(F.broadcast(bases), "shard").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def read_document(blocks: DataFrame, dictionary: bytes, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, decompressing only its own frame."""
    found = (blocks.where(F.array_contains("doc_ids", doc_id))
             .select(F.expr("posexplode(doc_ids) as (place, id)"), "offsets", "frames").where(F.col("id") == doc_id)
             .select(F.substring("frames", F.get("offsets", F.col("place")).cast("int") + 1,
                                 (F.get("offsets", F.col("place") + 1) - F.get("offsets", F.col("place"))).cast("int"))
                     .alias("frame")))
    reader = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
    return [np.frombuffer(reader.decompress(bytes(r.frame)), dtype="<u4") for r in found.collect()]


def id_checksums(store: DataFrame) -> DataFrame:
    """Place, length and CRC-32 of the ids of each document of a token store."""
    return store.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
