"""Accept or reject web addresses by host rules and, where no rule fits, by language models.

Two character models are trained on the addresses that the rules decide, one on
the accepted and one on the rejected ones.  An address that no rule decides is
accepted when its mean log-likelihood difference per character reaches a
threshold calibrated on addresses held out of the counts.  Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.staging import staged

#: Characters that the models tell apart: letters, one digit, "/", ".", "-", "=" and "~" for any other.
SYMBOLS = 32
#: A model looks at up to this many characters before the predicted one, so its
#: table has at most SYMBOLS ** (CONTEXT + 1) rows, about a million: a proven bound for a broadcast.
CONTEXT = 3
#: Weight of the shorter context's estimate, in observations.
PRIOR = 4.0
#: Scores are binned this finely, between -20 and 20, to choose the threshold.
BIN = 0.01


def host_of(url: Column) -> Column:
    """What follows the first "://" up to "/", "?" or "#", with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to "?" or "#"; empty without "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Position in ``rules`` of the longest rule that fits, or null.

    A rule ``host/path`` fits its host and all subdomains when the path starts
    with the rule's.  Of rules of equal length the first in ``rules`` wins.
    """
    tests = []
    for i in sorted(range(len(rules)), key=lambda i: -len(rules[i][1])):
        name, slash, rest = rules[i][1].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        tests.append(F.when(fits, F.lit(i)))
    return F.coalesce(*tests, F.lit(None).cast("int"))


def character_windows(text: Column) -> Column:
    """Each character of ``text`` with the CONTEXT characters before it, in the models' symbols."""
    known = F.translate(F.lower(text), "123456789_?&", "000000000-==")
    padded = F.concat(F.lit("~" * CONTEXT), F.regexp_replace(known, r"(?s)[^a-z0/.=-]", "~"))
    letters = F.split(padded, "")
    places = F.sequence(F.lit(0), F.length(padded) - CONTEXT - 1)
    return F.when(F.length(text) > 0, F.transform(
        places, lambda i: F.concat(*(F.get(letters, i + k) for k in range(CONTEXT + 1)))))


def log_ratios(windows: DataFrame) -> DataFrame:
    """Table ``gram, log_ratio`` from windows with the columns ``gram, accepted, rejected`` (0 or 1).

    The probability of a character after k characters is its count there plus
    PRIOR times its probability after k - 1 characters, over the context's
    count plus PRIOR; the first estimate is uniform.  Grams that occur only in
    undecided addresses get a row too, from their shorter contexts.
    """
    grams = windows.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    columns = {}
    for side in ("accepted", "rejected"):
        chance = F.lit(1.0 / SYMBOLS)
        for k in range(CONTEXT + 1):
            seen = F.sum(side).over(Window.partitionBy(F.substring("gram", CONTEXT + 1 - k, k + 1)))
            if k:
                context = F.sum(side).over(Window.partitionBy(F.substring("gram", CONTEXT + 1 - k, k)))
            else:
                context = F.sum(side).over(Window.partitionBy(F.lit(0)))
            chance = (seen + PRIOR * chance) / (context + PRIOR)
        columns[side] = F.log(chance)
    return grams.select("gram", (columns["accepted"] - columns["rejected"]).alias("log_ratio"))


def threshold(scores: DataFrame) -> float:
    """The score that best separates rows by ``accepted``: largest sum of both classes' hit rates.

    It lies in the middle of the gap between the scores that it separates, and is 0 when
    either class is missing.  The window runs over score bins, never over rows.
    """
    bins = (scores.groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) / BIN).alias("bin"))
            .agg(F.sum(F.col("accepted").cast("long")).alias("good"),
                 F.sum((~F.col("accepted")).cast("long")).alias("bad")))
    above = Window.orderBy(F.desc("bin"))
    everything = Window.partitionBy(F.lit(0))
    best = (bins.withColumn("gain", F.sum("good").over(above) / F.sum("good").over(everything)
                            - F.sum("bad").over(above) / F.sum("bad").over(everything))
            .withColumn("below", F.coalesce(F.lead("bin").over(above), "bin"))
            .where("gain is not null").orderBy(F.desc("gain"), F.desc("bin")).first())
    return (best["bin"] + best["below"]) / 2 * BIN if best else 0.0


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by ``rules`` and the character models.

    ``rules`` are pairs of "allow" or "block" and ``host/path``.  Returns per
    row page_id, host, path, rule, verdict and score, the mean log-likelihood
    difference per character.  An address without characters (null or empty)
    scores 0, no evidence for either side, and is allowed unless a rule says
    otherwise.  Repeated rows and ids are judged row by row; without any
    accepted or any rejected address the threshold is 0.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    decided = F.array(*(F.lit(kind) for kind, _ in rules))
    spelled = F.array(*(F.lit(text) for _, text in rules))
    judged = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), url.alias("url"))
              .withColumn("rule_no", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("kind", F.get(decided, F.col("rule_no")))
              .withColumn("held_out", F.crc32(F.col("url").cast("binary")) % 5 == 0)
              .withColumn("text", F.when(F.col("host") != "", F.concat("host", "path")).otherwise(F.col("url"))))
    counted = ~F.col("held_out") & F.col("kind").isNotNull()
    windows = judged.select(
        F.explode(character_windows(F.col("text"))).alias("gram"),
        (counted & (F.col("kind") == "allow")).cast("long").alias("accepted"),
        (counted & (F.col("kind") == "block")).cast("long").alias("rejected"))
    ratios = staged(log_ratios(windows.na.fill(0)), "url-model")
    keys = ["row_no", "page_id", "host", "path", "rule_no", "kind", "held_out", "empty"]
    scored = staged(
        judged.withColumn("row_no", F.monotonically_increasing_id()).withColumn("empty", F.col("url") == "")
        .select(*keys, F.explode_outer(character_windows(F.col("text"))).alias("gram"))
        .join(F.broadcast(ratios), "gram", "left")
        .groupBy(*keys).agg(F.coalesce(F.avg("log_ratio"), F.lit(0.0)).alias("score")), "url-scores")
    least = threshold(scored.where("held_out and kind is not null")
                      .select("score", (F.col("kind") == "allow").alias("accepted")))
    by_model = F.when(F.col("empty") | (F.col("score") >= least), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", F.get(spelled, F.col("rule_no")).alias("rule"),
                         F.coalesce("kind", by_model).alias("verdict"), "score")
