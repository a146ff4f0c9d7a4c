"""Per-key running state on streams: counts, sums, changelogs and gaps.

Each function groups a streaming frame by its key and folds the key's rows of
every micro-batch, sorted by the arrival order column, into one small state
value (``applyInPandasWithState``).  Output is append-only, one row per input
row, exactly like the batch forms in ``callscope.operators``; the state lives
in the query's checkpoint and survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from callscope.operators.words import changelog_rows


def _sorted(pdfs: Iterator[pd.DataFrame], order_cols: list[str]) -> pd.DataFrame:
    frames = list(pdfs)
    pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return pdf.sort_values(order_cols, kind="stable")


def running_count_stream(df: DataFrame, key: str, order_cols: list[str], out_col: str,
                         keep: list[str] | None = None) -> DataFrame:
    """Count of the key's rows so far, on every row (1-based)."""
    keep = keep or []
    cols = [key, *order_cols, *[c for c in keep if c not in order_cols]]
    types = dict(df.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in cols) + f", `{out_col}` bigint"

    def fold(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        pdf = _sorted(pdfs, order_cols)[cols]
        pdf[out_col] = range(seen + 1, seen + 1 + len(pdf))
        state.update((seen + len(pdf),))
        yield pdf

    return df.select(*cols).groupBy(key).applyInPandasWithState(
        fold, schema, "n bigint", "append", GroupStateTimeout.NoTimeout)


def running_sum_stream(df: DataFrame, key: str, order_col: str, value_col: str,
                       out_col: str) -> DataFrame:
    """Sum of the key's values so far, on every row (``order_col, key, out_col``)."""
    types = dict(df.dtypes)
    schema = f"`{order_col}` {types[order_col]}, `{key}` {types[key]}, `{out_col}` bigint"

    def fold(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = state.get[0] if state.exists else 0
        pdf = _sorted(pdfs, [order_col])
        running = pdf[value_col].astype("int64").cumsum() + total
        state.update((int(running.iloc[-1]),))
        yield pd.DataFrame({order_col: pdf[order_col], key: pdf[key], out_col: running})

    return df.select(order_col, key, value_col).groupBy(key).applyInPandasWithState(
        fold, schema, "total bigint", "append", GroupStateTimeout.NoTimeout)


def changelog_stream(df: DataFrame, key: str, order_cols: list[str], count_col: str) -> DataFrame:
    """Retract and add rows for every row of the key: ``(false, k-1)`` then ``(true, k)``."""
    running = running_count_stream(df, key, order_cols, count_col)
    return changelog_rows(running, [key], count_col)


def gap_stream(df: DataFrame, mode: str, key: str = "call_out", time_col: str = "call_time",
               order_col: str = "seq") -> DataFrame:
    """Gaps per caller with one value of state.

    ``mode="first"``: distance to the anchor, the first non-zero time (zero gaps
    kept).  ``mode="previous"``: distance to the previous row, first rows and
    zero gaps dropped.
    """
    if mode not in ("first", "previous"):
        raise ValueError("mode is 'first' or 'previous'")
    rows = df.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull()) \
        .select(order_col, key, time_col)
    types = dict(rows.dtypes)
    schema = f"`{order_col}` {types[order_col]}, `{key}` {types[key]}, gap bigint"

    def fold(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get[0] if state.exists else None
        pdf = _sorted(pdfs, [order_col])
        seqs, gaps = [], []
        for seq, t in zip(pdf[order_col].tolist(), pdf[time_col].tolist()):
            if mode == "first":
                if held is None or held == 0:
                    held = t if t != 0 else None
                    continue
                seqs.append(seq)
                gaps.append(abs(t - held))
            else:
                if held is not None and t != held:
                    seqs.append(seq)
                    gaps.append(abs(t - held))
                held = t
        if held is not None:
            state.update((held,))
        yield pd.DataFrame({order_col: pd.Series(seqs, dtype="int64"), key: k[0],
                            "gap": pd.Series(gaps, dtype="int64")})

    return rows.groupBy(key).applyInPandasWithState(
        fold, schema, "held bigint", "append", GroupStateTimeout.NoTimeout)
