"""Write a table as shards of bounded size, with an extendible-hashing directory.

The directory is indexed by the first bits of a key's hash.  A shard is a
prefix of these bits; only a prefix whose rows exceed the byte limit is split on
another bit, so shards follow the data and nothing else is moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from callscope.llm.staging import staged

#: Bits of a hash that a directory can use.
BITS = 62


def value_bytes(value: Column, of: DataType) -> Column:
    """Bytes of a value: texts and binaries by length, nested values by their parts, 8 for anything else; null has none."""
    if isinstance(of, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(of, ArrayType):
        if isinstance(of.elementType, (StringType, BinaryType, ArrayType, MapType, StructType)):
            size = F.aggregate(value, F.lit(0).cast("long"), lambda total, item: total + value_bytes(item, of.elementType))
        else:
            size = F.size(value) * 8
    elif isinstance(of, MapType):
        size = (value_bytes(F.map_keys(value), ArrayType(of.keyType))
                + value_bytes(F.map_values(value), ArrayType(of.valueType)))
    elif isinstance(of, StructType):
        size = sum((value_bytes(value.getField(f.name), f.dataType) for f in of), F.lit(0))
    else:
        return F.lit(8).cast("long")
    return F.coalesce(F.when(value.isNotNull(), size), F.lit(0)).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values by ``value_bytes``."""
    return sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(0)).cast("long")


def key_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS)


def shard_directory(sizes: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """The directory for rows ``hash, size`` and the number of bits that index it.

    Returns ``cell, depth, parts``: the rows of a cell belong to the shard of
    their first ``depth`` bits.  Bits are added until every cell fits or holds a
    single hash.  Such a cell above the limit has ``parts`` over 1 and is split
    by row, whatever the key; a single row above the limit stays whole.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bits = min(BITS, max(0, math.ceil(math.log2(max(1.0, total / shard_bytes)))) + 2)
    while True:
        cells = staged(sizes.groupBy(F.shiftright("hash", BITS - bits).alias("cell")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high")),
            "shard-cells")
        if bits == BITS or cells.where((F.col("size") > shard_bytes) & (F.col("low") < F.col("high"))).isEmpty():
            break
        bits = min(BITS, bits + 4)
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    prefix = Window.partitionBy("depth", F.expr(f"shiftright(cell, {bits} - depth)"))
    fits = F.sum("size").over(prefix) <= shard_bytes
    parts = F.when(F.col("size") > shard_bytes, F.least("n", F.ceil(2 * F.col("size") / shard_bytes))).otherwise(1)
    chosen = (levels.withColumn("fits", fits | (F.col("depth") == bits)).where("fits")
              .groupBy("cell").agg(F.min("depth").alias("depth"), F.first(parts).cast("int").alias("parts")))
    return staged(chosen, "shard-directory"), bits


def write_shards(df: DataFrame, path: str, key: str, shard_bytes: int = 128 << 20) -> None:
    """Write ``df`` as Parquet to ``path``, one folder ``shard=<bits>`` for each shard of at most ``shard_bytes``.

    Sizes are those of ``row_bytes``, before compression.  Rows with equal
    ``key`` stay together unless they alone exceed the limit; then they are
    spread evenly over folders ``shard=<bits>-<part>``, about half full.  Rows
    without key count as one key.  An existing column ``shard`` is replaced.
    """
    df = df.drop("shard")
    directory, bits = shard_directory(df.select(key_hash(key).alias("hash"), row_bytes(df).alias("size")), shard_bytes)
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("__entry.parts")).cast("string")
    entry = directory.select(F.struct("cell", "depth", "parts").alias("__entry"))
    spelled = F.concat(F.lit("b"), F.expr(f"substring(lpad(bin(`__entry`.cell), {bits}, '0'), 1, `__entry`.depth)"))
    rows = df.join(entry, F.shiftright(key_hash(key), BITS - bits) == F.col("__entry.cell"))
    (rows.withColumn("shard", F.when(F.col("__entry.parts") > 1, F.concat(spelled, F.lit("-"), part)).otherwise(spelled))
     .drop("__entry").repartition("shard").write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a sharded table, with the columns of ``schema`` and ``shard``."""
    return spark.read.schema(f"{schema}, shard string").parquet(path)
