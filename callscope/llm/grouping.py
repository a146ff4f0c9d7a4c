"""Read sorted rows group by group inside Arrow tasks, however large a group is."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Rows of one result batch.
CHUNK_ROWS = 2_000

GroupFunction = Callable[[object, Iterator[tuple]], Iterable[tuple]]


def map_groups(rows: DataFrame, key: str, function: GroupFunction, more: str) -> DataFrame:
    """Call ``function`` with each value of ``key`` and an iterator over its rows, as tuples.

    ``rows`` must hold each value in one partition, sorted by it.  The function
    yields tuples, which get the value in front; ``more`` names and types the
    other columns.  Rows are read and written as they come, so memory does not
    depend on the size of a group.
    """
    schema = StructType([StructField(key, rows.schema[key].dataType), *StructType.fromDDL(more)])
    arrow_schema = to_arrow_schema(schema)
    place = rows.columns.index(key)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        results = ((value, *result) for value, group in groupby(flat, itemgetter(place))
                   for result in function(value, group))
        while chunk := list(islice(results, CHUNK_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field
                                              in zip(zip(*chunk), arrow_schema)], schema=arrow_schema)

    return rows.mapInArrow(groups, schema)
