"""Remove byte strings that already occurred earlier in a corpus, by a depth-limited radix sort of its suffixes.

Suffixes are only ordered through their first ``width`` bytes, and equal groups
are exactly the repeated windows.  The sort runs most significant digit first,
and a suffix leaves it as soon as its group is settled:

1. Neighbouring windows share an anchor, some bytes picked by content.  The
   first digit of a window is its anchor; windows whose anchor occurs once are
   unique.
2. The second digit is the whole run of windows around an anchor.  Of equal runs
   all but the first are repeats.
3. Only where runs differ around equal anchors, at the edges of repeated
   passages, the last digit compares single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from callscope.llm import hashing
from callscope.llm.staging import staged

#: Texts hashed together, in bytes; a longer text is hashed on its own.
BLOCK_BYTES = 1 << 18
#: Documents that share an id are told apart by a hash of their text, kept above these bits of a byte's place.
PLACE_BITS = 40
#: Documents without doc_id get ids from here on by a hash of their text, before all others.
NO_ID, NO_ID_MASK = -(1 << 63), (1 << 62) - 1


def window_runs(data: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of ``width`` bytes into runs that share an anchor.

    The anchor of a window is its leftmost ``gram`` bytes of least hash, which
    depends on nothing outside the window; neighbouring windows mostly share
    theirs.  Returns for each run the first window's start, the number of
    windows, the hash of the anchor, and a hash of the whole run with its
    anchor's place in it.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < width:
        return empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    count, inverse = len(data) - width + 1, hashing.powers(len(data) + 1, inverse=True)
    sums = _byte_sums(data)
    grams = hashing.mix((sums[gram:] - sums[:-gram]) * inverse[:len(data) - gram + 1])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size, span = 1, width - gram + 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[span - size:span - size + count])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    steps = np.zeros(len(data) + 1, dtype=np.int64)
    wide = np.diff(bounds) >= width
    np.add.at(steps, bounds[:-1][wide], 1)
    np.add.at(steps, bounds[1:][wide] - width + 1, -1)
    inside = np.cumsum(steps)[:count] > 0
    change = np.ones(count + 1, dtype=bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(change[:-1] & inside)
    ends = np.flatnonzero(change[1:] & inside) + 1
    anchors = anchors[starts]
    whole = (sums[ends - 1 + width] - sums[starts]) * inverse[starts]
    shape = ((anchors - starts) * width + ends - starts).astype(np.uint64)
    return starts, ends - starts, grams[anchors], hashing.mix(whole ^ hashing.mix(shape + np.uint64(1)))


def _byte_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(hashing.BYTE_VALUES[data] * hashing.powers(len(data)), out=sums[1:])
    return sums


def _run_rows(batches: Iterator[pa.RecordBatch], width: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The runs of every text; repeats within a batch are settled here, so a copied text sends one row for each run."""
    for batch in batches:
        data, bounds = hashing.text_bytes(batch["text"])
        parts = []
        for first, last in hashing.blocks(bounds, BLOCK_BYTES):
            starts, counts, anchors, runs = window_runs(
                data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], width, gram)
            parts.append((starts + bounds[first], counts, anchors, runs))
        if not parts:
            continue
        starts, counts, anchors, runs = (np.concatenate(p) for p in zip(*parts))
        rows = np.searchsorted(bounds, starts, side="right") - 1
        ids = batch["id"].to_numpy()[rows]
        places = batch["base"].to_numpy()[rows] + starts - bounds[rows]
        both = hashing.mix(anchors + runs * np.uint64(hashing.BASE))
        order = np.lexsort((places, ids, both))
        same = both[order][1:] == both[order][:-1]
        leader = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(order)), 0))
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = (ids[order] != ids[order[leader]]) | (places[order] != places[order[leader]])
        follows = np.zeros(len(order), dtype=bool)  # a repeat right behind another one joins it
        follows[1:] = (repeated[1:] & repeated[:-1] & (rows[1:] == rows[:-1]) & (starts[1:] == starts[:-1] + counts[:-1]))
        heads = np.flatnonzero(~follows)
        yield pa.RecordBatch.from_pydict({
            "id": ids[heads], "place": places[heads],
            "n": np.add.reduceat(counts, heads) if len(heads) else counts, "anchor": anchors[heads].view(np.int64),
            "run": runs[heads].view(np.int64), "repeated": repeated[heads]})


def _window_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the unsettled runs of a text, with a hash of its bytes."""
    for batch in batches:
        for row in range(batch.num_rows):
            data, _ = hashing.text_bytes(batch["text"].slice(row, 1))
            runs = batch["runs"][row].values
            places, counts = (runs.field(c).to_numpy() for c in ("place", "n"))
            base = batch["base"][row].as_py()
            run = np.repeat(places, counts)
            starts = run + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) - base
            sums = _byte_sums(data)
            hashes = hashing.mix((sums[starts + width] - sums[starts]) * hashing.powers(len(data), inverse=True)[starts])
            yield pa.RecordBatch.from_pydict({
                "id": np.full(len(run), batch["id"][row].as_py()), "run": run, "place": starts + base,
                "window": hashes.view(np.int64)})


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``id`` and ``base``, which tell documents apart and order them."""
    own_hash = F.xxhash64("text")
    return (docs.withColumn("id", F.coalesce(F.col("doc_id"), F.lit(NO_ID) + own_hash.bitwiseAND(NO_ID_MASK)))
            .withColumn("base", F.shiftleft(own_hash.bitwiseAND(0x7F_FFFF), PLACE_BITS)))


def repeated_spans(docs: DataFrame, width: int, gram: int = 40) -> DataFrame:
    """Spans of bytes covered by strings of ``width`` bytes that start earlier too.

    Returns ``id, base, spans`` for documents with repeats, where spans are
    pairs of first and last place, may overlap, and count from ``base``.
    """
    texts = _keyed(docs).select("id", "base", "text")
    runs = texts.mapInArrow(lambda batches: _run_rows(batches, width, gram),
                            "id long, place long, n long, anchor long, run long, repeated boolean")
    equal_anchor = Window.partitionBy("anchor")
    equal_run = Window.partitionBy("anchor", "run").orderBy("id", "place")
    settled = staged(
        runs.repartition("anchor").withColumn("rank", F.rank().over(equal_run))
        .withColumn("rivals", F.min("run").over(equal_anchor) != F.max("run").over(equal_anchor))
        .where("repeated or rank > 1 or rivals")
        .select("id", "place", "n", (F.col("repeated") | (F.col("rank") > 1)).alias("repeated")), "repeat-runs")
    base = F.shiftleft(F.shiftright("place", PLACE_BITS), PLACE_BITS).alias("base")
    open_runs = (settled.where("not repeated").select("id", base, F.struct("place", "n").alias("run"))
                 .groupBy("id", "base").agg(F.collect_list("run").alias("runs")))
    windows = texts.join(open_runs, ["id", "base"]).mapInArrow(
        lambda batches: _window_rows(batches, width), "id long, run long, place long, window long")
    edges = (windows.withColumn("rank", F.rank().over(Window.partitionBy("window").orderBy("id", "place")))
             .where("rank > 1").groupBy("id", "run")
             .agg(F.min("place").alias("place"), F.max("place").alias("last")))  # all contain the anchor: one span
    spans = (settled.where("repeated").select("id", "place", (F.col("place") + F.col("n") - 1).alias("last"))
             .unionByName(edges.select("id", "place", "last")))
    return (spans.select("id", base, F.struct("place", (F.col("last") + width).alias("end")).alias("span"))
            .groupBy("id", "base").agg(F.collect_list("span").alias("spans")))


CUT = StructType([StructField("kept", BinaryType()), StructField("n_bytes", LongType()),
                  StructField("n_removed", LongType()), StructField("n_spans", LongType())])


def _cut(texts: pa.Array, spans: pa.Array, bases: pa.Array, whole_characters: bool) -> pa.Array:
    kept, sizes, removed, counts = [], [], [], []
    for text, found, base in zip(texts, spans, bases):
        data = (text.as_py() or "").encode()
        covered = np.zeros(len(data) + 2, dtype=np.int32)
        if found.is_valid:
            np.add.at(covered, found.values.field("place").to_numpy() - base.as_py() + 1, 1)
            np.add.at(covered, found.values.field("end").to_numpy() - base.as_py() + 1, -1)
        gone = np.cumsum(covered) > 0  # one place later than the bytes, so that the first has a predecessor
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        pairs = list(zip(edges[::2], edges[1::2]))
        if whole_characters:
            pairs = [(_next_character(data, a), _character_start(data, b)) for a, b in pairs]
        starts, ends = [0, *(b for _, b in pairs)], [*(a for a, _ in pairs), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(starts, ends)))
        sizes.append(len(data))
        removed.append(len(data) - len(kept[-1]))
        counts.append(len(pairs))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, counts))],
        names=CUT.fieldNames())


def _next_character(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def _character_start(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def cut_repeats(docs: DataFrame, width: int = 100, whole_characters: bool = False) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) each byte of a string of ``width`` bytes that starts earlier too.

    Earlier means in a document of smaller doc_id, or further left in the same
    one; strings are judged on the input, not on what is left.  Returns all
    columns of ``docs`` and a struct ``cut`` of kept (binary), n_bytes,
    n_removed and n_spans.  ``whole_characters`` keeps characters that a span
    covers in part.  Null and empty texts lose nothing.  Documents without
    doc_id come first; documents that share an id are ordered by a hash of
    their text, and rows that repeat both id and text count as one document.
    """
    # Called nondeterministic, else a filter on the result cuts every text a second time, in a second Python worker.
    cut = F.arrow_udf(lambda t, s, b: _cut(t, s, b, whole_characters), CUT).asNondeterministic()
    # Id and text travel as join columns only: the texts are then shuffled the same way here and for the
    # comparison of single windows, and Spark writes that shuffle once.
    own = {"doc_id": F.when(F.col("id") > NO_ID + NO_ID_MASK, F.col("id")), "text": F.col("text")}
    columns = [own.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns]
    keyed = _keyed(docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc")))
    return (keyed.select("id", "base", "text", "doc").join(repeated_spans(docs, width), ["id", "base"], "left")
            .select(*columns, cut(F.col("text"), F.col("spans"), F.col("base")).alias("cut")))


def cut_digests(cut: DataFrame) -> DataFrame:
    """Counts and a hash of what ``cut_repeats`` left of each document."""
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                      F.sha2("cut.kept", 256).alias("kept_sha256"))
