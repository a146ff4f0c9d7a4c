"""Score the quality of texts with a kernel ridge classifier over document statistics.

Random Fourier features approximate a Gaussian kernel on the statistics, the
normal equations are summed in the tasks, and isotonic regression turns the
ridge score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from callscope.llm import hashing
from callscope.llm.staging import staged

#: Byte classes whose share of a text is a statistic of its own.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line": b"\n", "space": b" \t\r",
    "stop": b".", "comma": b",;:", "loud": b"!?", "bar": b"|/\\_=~^<>", "sign": b"#$%&*@+", "bracket": b"()[]{}\"'`-",
    "wide": bytes(range(128, 256)),
}
STATISTICS = [*BYTE_CLASSES, "bytes", "words", "bytes_per_word", "distinct_words", "same_as_last", "words_per_line"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all 0 for a null or empty one."""
    data, bounds = hashing.text_bytes(column)
    out = np.zeros((len(column), len(STATISTICS)))
    classes = np.full(256, len(BYTE_CLASSES), dtype=np.int64)
    for i, members in enumerate(BYTE_CLASSES.values()):
        classes[list(members)] = i
    for first, last in hashing.blocks(bounds, 1 << 20):
        part = data[bounds[first]:bounds[last]]
        words, places = hashing.word_hashes(part, bounds[first:last + 1] - bounds[first])
        again = np.zeros(len(words), dtype=bool)
        again[1:] = words[1:] == words[:-1]
        for row in range(first, last):
            size = bounds[row + 1] - bounds[row]
            if not size:
                continue
            counts = np.bincount(classes[data[bounds[row]:bounds[row + 1]]], minlength=len(BYTE_CLASSES) + 1)
            own = slice(places[row - first], places[row - first + 1])
            n = max(1, own.stop - own.start)
            out[row, :len(BYTE_CLASSES)] = np.sqrt(counts[:-1] / size)
            out[row, len(BYTE_CLASSES):] = (
                np.log1p(size), np.log1p(n), np.log(size / n), len(np.unique(words[own])) / n ** 0.9,
                again[own].sum() / n, np.log(n / (1 + counts[2])))
    return out


class QualityModel:
    """Scores texts from 0 to 1; higher means that label 1 is likelier."""

    def __init__(self, center: np.ndarray, scale: np.ndarray, features: int, seed: int):
        rng = np.random.default_rng(seed)
        self.center, self.scale = center, scale
        self.directions = rng.normal(size=(len(center), features)) / np.sqrt(len(center))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.levels, self.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def waves(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant column."""
        scaled = np.clip((rows - self.center) / self.scale, -8, 8)
        out = np.ones((len(rows), len(self.phases) + 1))
        np.cos(scaled @ self.directions + self.phases, out=out[:, :-1])
        return out

    def ridge(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.waves(rows[i:i + 2048]) @ self.weights for i in range(0, len(rows), 2048)]
                              or [np.zeros(0)])

    def score_rows(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(rows), self.levels, self.chances)

    def score(self, statistics: Column) -> Column:
        """Score a column of statistics made by ``statistics_of``."""
        model = self

        @F.arrow_udf(DoubleType())
        def quality_score(column: pa.Array) -> pa.Array:
            return pa.array(model.score_rows(_matrix(column, len(model.center))))

        return quality_score(statistics)


    def score_texts(self, text: Column, marked: Column) -> Column:
        """Score texts by their statistics and ``marked`` (see ``holds_mark``), in one pass of Python."""
        model = self

        @F.arrow_udf(DoubleType())
        def quality_score(texts: pa.Array, flags: pa.Array) -> pa.Array:
            return pa.array(model.score_rows(np.column_stack((text_statistics(texts), flags.to_numpy()))))

        return quality_score(text, marked)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@F.arrow_udf(ArrayType(DoubleType()))
def statistics_of(column: pa.Array) -> pa.Array:
    """The statistics of a text column, as an array column."""
    rows = text_statistics(column)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS), rows.ravel())


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[\s\p{Punct}]+")


def marked_words(docs: DataFrame, labels: DataFrame, least: int = 8, share: float = 0.99,
                 most: int = 1_000, most_rows: int = 200_000) -> list[str]:
    """Words that mark the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) calls toxic.

    Such a word has at least ``least`` different successors in toxic texts, so
    that copies of one text do not make its words marks.  The part of the toxic
    texts that hold it is at least ``share`` of the sum of that part and the
    same part of the other labelled texts.  Neither limit depends on the number
    of texts.  The ``most`` frequent ones are the vocabulary.  At most about
    ``most_rows`` labelled rows are used, a uniform sample where there are more;
    so they can be broadcast, and no text is shuffled.  Null texts have no
    words; without toxic texts there are no marks.
    """
    known = staged(labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxic-labels")
    total = known.count()
    if total > most_rows:
        known = known.where(F.abs(F.xxhash64("doc_id", F.lit("marks")) % 1_000_000) < 1_000_000 * most_rows // total)
    is_toxic, is_other = F.col("toxic") == 1, F.col("toxic") == 0
    toxic, other = (max(1, n) for n in known.agg(F.count_if(is_toxic), F.count_if(is_other)).first())
    texts = docs.join(F.broadcast(known), "doc_id").select("toxic", _words(F.col("text")).alias("words"))
    follows = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next"))
    marks = (texts.where("toxic = 1 and size(words) > 0").select(F.inline(follows).alias("word", "next")).distinct()
             .where("word != ''").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    parts = (texts.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
             .agg((F.count_if(is_toxic) / toxic).alias("part"), (F.count_if(is_other) / other).alias("others")))
    found = (marks.join(parts, "word").where(F.col("part") >= share * (F.col("part") + F.col("others")))
             .orderBy(F.desc("n"), "word").limit(most))
    return [row["word"] for row in found.collect()]


def holds_mark(text: Column, marks: list[str]) -> Column:
    """1.0 where the text holds one of ``marks``, else 0.0."""
    listed = F.array(*map(F.lit, marks)).cast("array<string>")
    return F.coalesce(F.arrays_overlap(_words(text), listed), F.lit(False)).cast("double")


def with_marks(text: Column, marks: list[str]) -> Column:
    """The statistics of a text column and, as one more, whether the text holds one of ``marks``."""
    return F.concat(statistics_of(text), F.array(holds_mark(text, marks)))


def isotonic(levels: np.ndarray, hits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours (in rising order of level) until hits / sizes never falls; returns centres and rates."""
    pools: list[list[float]] = []
    for level, hit, size in zip(levels, hits, sizes):
        pools.append([level * size, hit, size])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def fit_quality(rows: DataFrame, labels: DataFrame, features: int = 256, penalty: float = 1e-3,
                prior: float = 0.3, most_rows: int = 1_000_000, tasks: int = 32, seed: int = 7,
                width: int = len(STATISTICS)) -> QualityModel:
    """Fit on ``rows`` (``doc_id``, ``statistics``) that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    ``width`` is the length of each row's statistics.  The ridge penalty is
    ``prior``, which steadies a fit on few rows, and a share of their number.
    A quarter of the labelled rows, chosen by a hash of doc_id, is kept for the
    isotonic calibration.  At most about ``most_rows`` labelled rows are used,
    a uniform sample where there are more.  Only sums of fixed size reach the
    driver: one matrix from each of ``tasks`` tasks, and 512 score bins.
    Without a labelled row, or with one class only, every text scores that
    class's value (1 without any label).
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)")
             .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")))
    total = known.count()
    if total > most_rows:
        known = known.where(F.abs(F.xxhash64("doc_id", F.lit("sample")) % 1_000_000) < 1_000_000 * most_rows // total)
    marked = staged(rows.join(known, "doc_id").select(
        "statistics", "label", (F.xxhash64("doc_id", F.lit("calibrate")) % 4 == 0).alias("calibrate")), "quality-rows")
    n = width
    means = marked.agg(F.avg("label"), *(F.avg(F.get("statistics", F.lit(i))) for i in range(n)),
                       *(F.stddev_pop(F.get("statistics", F.lit(i))) for i in range(n))).first()
    if means[0] is None or means[0] in (0.0, 1.0):
        constant = QualityModel(np.zeros(n), np.ones(n), features, seed)
        constant.chances = np.full(2, 1.0 if means[0] is None else means[0])
        return constant
    model = QualityModel(np.array(means[1:n + 1]), np.array([s or 1.0 for s in means[n + 1:]]), features, seed)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            statistics, label = _matrix(batch["statistics"], n), batch["label"].to_numpy()
            for i in range(0, len(label), 2048):
                waves = model.waves(statistics[i:i + 2048])
                total += waves.T @ np.column_stack((waves, label[i:i + 2048]))
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    fitted = marked.where("not calibrate").repartition(tasks).mapInArrow(sums, "sums binary")
    gram = sum(np.frombuffer(r["sums"]).reshape(features + 1, features + 2) for r in fitted.toLocalIterator())
    ridge = prior + penalty * gram[-1, -2] / 100
    model.weights = np.linalg.solve(gram[:, :-1] + ridge * np.eye(features + 1), gram[:, -1])

    def ridge_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "level": pa.array(model.ridge(_matrix(batch["statistics"], n))), "label": batch["label"]})

    step = 1 / 256
    bins = (marked.where("calibrate").mapInArrow(ridge_of, "level double, label double")
            .groupBy(F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), "level")) / step).alias("bin"))
            .agg(F.avg("level").alias("level"), F.sum("label").alias("hits"), F.count("*").alias("size"))
            .orderBy("bin").collect())
    if bins:
        model.levels, model.chances = isotonic(*(np.array([r[c] for r in bins], dtype=float)
                                                 for c in ("level", "hits", "size")))
    return model


def score_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by a model learned from part of ``labels``.

    Rows with ``crc32(doc_id as text) mod 5 = 0`` are held out: their labels
    are never read.  Returns per row doc_id, held_out, score and predicted (1
    from a score of 0.3).  Null and empty texts are scored like any other;
    rows without doc_id are scored and not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    rows = staged(docs.select("doc_id", statistics_of(F.col("text")).alias("statistics")), "quality-statistics")
    model = fit_quality(rows.where(~held_out), labels.where(~held_out), **settings)
    scored = rows.select("doc_id", held_out.alias("held_out"), model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
