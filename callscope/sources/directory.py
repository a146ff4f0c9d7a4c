"""The phone directory: reading it from a relational database and reducing it for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_directory_jdbc(spark: SparkSession, url: str, table: str = "phone",
                        user: str | None = None, password: str | None = None,
                        number_col: str = "phone_number", name_col: str = "name",
                        num_partitions: int | None = None,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``(phone_number, name)`` from a database table over JDBC.

    Address and credentials are arguments.  With ``num_partitions`` the read is
    split by a hash of the number so that large directories load in parallel.
    """
    props = dict(properties or {})
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    query = f"(SELECT {number_col} AS phone_number, {name_col} AS name FROM {table}) d"
    if num_partitions and num_partitions > 1:
        preds = [f"MOD(ABS(LENGTH(phone_number) * 31 + ASCII(SUBSTR(phone_number, LENGTH(phone_number), 1))), {num_partitions}) = {i}"
                 for i in range(num_partitions)]
        return spark.read.jdbc(url, query, predicates=preds, properties=props)
    return spark.read.jdbc(url, query, properties=props)


def dedup_directory(directory: DataFrame) -> DataFrame:
    """One row per exact phone number with its smallest non-null name (code-point order).

    Numbers are not trimmed or reformatted.  The name is null when all of a
    number's names are null.  A plain aggregate: combined per partition before
    the shuffle, so repeated numbers never multiply later joins.
    """
    return (directory.groupBy("phone_number")
            .agg(F.min("name").alias("name")))
