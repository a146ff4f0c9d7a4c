"""Tokens and word counts over lines of text.

Token rules follow JVM ``String.split`` on one literal separator: leading and
inner empty tokens are kept, trailing ones dropped, an empty line gives one
empty token and a line of only separators none.  Nothing is trimmed or case
folded unless asked, so tabs, carriage returns, punctuation and Unicode forms
stay part of the token and words compare exactly by code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from callscope.functions.text import ctl_trim, jvm_split
from callscope.operators.ordered import running_count
from callscope.session import materialize


def tokenize(lines: DataFrame, line_col: str = "line", sep: str = " ", trim: bool = False,
             keep: list[str] | None = None, token_col: str = "token") -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based INT) and the token.

    With ``trim`` the line first loses all characters up to U+0020 at both ends.
    Lines with an empty token list give no rows.
    """
    keep = keep if keep is not None else [c for c in ("line_no",) if c in lines.columns]
    text = ctl_trim(F.col(line_col)) if trim else F.col(line_col)
    return lines.select(*keep, F.posexplode(jvm_split(text, sep)).alias("pos", token_col))


def word_counts(lines: DataFrame, line_col: str = "line", sep: str = " ", trim: bool = False,
                count_col: str = "n") -> DataFrame:
    """Occurrences of every distinct token; partial counts are combined before the shuffle."""
    toks = tokenize(lines, line_col, sep, trim, keep=[], token_col="word")
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias(count_col))


def word_counts_with_counters(lines: DataFrame, line_col: str = "line", sep: str = " ",
                              name: str = "word_count_counters"
                              ) -> tuple[DataFrame, Observation, Observation]:
    """Word counts plus job-wide counters from the same single read.

    Returns ``(counts, line_obs, word_obs)``.  After an action on ``counts``,
    ``line_obs.get`` holds ``n_lines`` and ``n_tokens`` and ``word_obs.get``
    holds ``n_words`` (distinct words).  On a stream the same observations are
    reported per micro-batch through the query listener.
    """
    line_obs = Observation(f"{name}_lines")
    word_obs = Observation(f"{name}_words")
    arr = jvm_split(F.col(line_col), sep)
    observed = lines.select(arr.alias("__tokens")).observe(
        line_obs, F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("__tokens")).cast("bigint").alias("n_tokens"))
    counts = (observed.select(F.explode("__tokens").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    counts = counts.observe(word_obs, F.count(F.lit(1)).alias("n_words"))
    return counts, line_obs, word_obs


def global_rank(df: DataFrame, order: list, out_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed without one big task.

    Rows are range-partitioned and sorted, the sorted result is checkpointed to
    the shared checkpoint folder so that partition numbers are stable, each
    partition numbers its own rows, and per-partition row counts (one row per
    partition) give each partition's offset.  ``order`` must be a total order.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                 .withColumn("__pid", F.spark_partition_id()))
    sorted_df = materialize(sorted_df)
    local = sorted_df.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    sizes = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__pid", F.coalesce(F.sum("__size").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"))
    # One row per partition: a bounded table.
    ranked = local.join(F.broadcast(offsets), on="__pid", how="left")
    return (ranked.withColumn(out_col, (F.col("__offset") + F.col("__local")).cast("bigint"))
            .drop("__pid", "__local", "__offset"))


def ranked_word_counts(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """Word counts with ``rank`` by count descending then word ascending, in rank order."""
    counts = word_counts(lines, line_col, sep)
    ranked = global_rank(counts, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("word", "n", "rank").orderBy("rank")


def running_word_counts(lines: DataFrame, line_col: str = "line", sep: str = " ",
                        trim: bool = False, order_col: str = "line_no",
                        rows_per_bucket: int | None = None) -> DataFrame:
    """For every token, the count of its word so far in line then position order.

    Frequent words are hot keys; the running count is computed per word and
    line-number range, then offset by the counts of earlier ranges.
    """
    toks = tokenize(lines, line_col, sep, trim, keep=[order_col], token_col="word")
    out = running_count(toks, ["word"], [order_col, "pos"], "n",
                        rows_per_bucket=rows_per_bucket)
    return out.select(order_col, "pos", "word", "n")


def changelog_rows(running: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Expand running counts into retract and add rows.

    A row whose count moved from k-1 to k yields ``(false, k-1)`` when k > 1,
    then ``(true, k)``.
    """
    k = F.col(count_col)
    pairs = F.when(k > 1, F.array(
        F.struct(F.lit(False).alias("is_add"), (k - 1).alias(count_col)),
        F.struct(F.lit(True).alias("is_add"), k.alias(count_col)))
    ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"), k.alias(count_col))))
    exploded = running.select(*keys, F.explode(pairs).alias("__c"))
    return exploded.select(F.col("__c.is_add").alias("is_add"), *keys,
                           F.col(f"__c.{count_col}").alias(count_col))


def word_count_changelog(lines: DataFrame, line_col: str = "line", sep: str = " ",
                         trim: bool = True, order_col: str = "line_no",
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Running word counts as a changelog of ``(is_add, word, c)`` rows."""
    toks = tokenize(lines, line_col, sep, trim, keep=[order_col], token_col="word")
    running = running_count(toks, ["word"], [order_col, "pos"], "c",
                            rows_per_bucket=rows_per_bucket)
    return changelog_rows(running, ["word"], "c")
