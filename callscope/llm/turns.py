"""The order and identity of conversation turns, without shuffling their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sorts the turns of a conversation: by ``turn`` (null first), ties by role and text.
TURN_ORDER = ["turn", "role", "text_start", "digest"]


def turn_columns() -> dict[str, Column]:
    """Columns that order a turn and tell it from others: ``role``, ``text_start``, ``digest`` (128 bits).

    Null roles and texts are empty.  Texts that agree in their first 32
    characters are ordered by their hash.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return {"role": role, "text_start": F.substring(text, 1, 32), "digest": F.unhex(F.md5(whole.cast("binary")))}


def keyed_turns(turns: DataFrame, *more: Column) -> DataFrame:
    """``conv_id, turn`` and the columns of ``turn_columns`` for every row, with ``more`` columns."""
    return turns.select("conv_id", "turn", *[c.alias(name) for name, c in turn_columns().items()], *more)
