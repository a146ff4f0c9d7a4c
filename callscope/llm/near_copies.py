"""Group documents by the similarity of their word shingles, with a chosen-path similarity join.

A path starts at every document and follows selected coordinates of its
minwise signature; documents that agree on a coordinate go on together.  Small
nodes are compared exhaustively, large ones branch again.  Independent trees
repeat this, so that similar documents meet in at least one of them.  Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm import hashing
from callscope.llm.staging import staged

#: Coordinates of a signature.
COORDINATES = 64
#: Coordinates selected at each root.  At a similarity of 0.8 a pair misses all of them once in 10**8.
ROOTS = 12
#: Nodes of up to so many documents are compared exhaustively.
LEAF = 2_000
#: A pair is confirmed when its signatures agree on this share less than the wanted similarity (over four deviations).
SLACK = 0.22
#: Inner nodes branch up to this depth; what is still large then is compared block by block.
DEPTH = 2
#: Bits of the filter that picks the documents whose sets are read; more documents only make it less selective.
FILTER_BITS = 1 << 24

_RNG = np.random.default_rng(11)
_XORS = _RNG.integers(0, 1 << 32, COORDINATES, dtype=np.uint64).astype(np.uint32)
_FACTORS = (_RNG.integers(0, 1 << 31, COORDINATES, dtype=np.uint64) * 2 + 1).astype(np.uint32)


def distinct_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text's position, all distinct shingle hashes and their bounds."""
    data, bounds = hashing.text_bytes(column)
    for first, last in hashing.blocks(bounds, 1 << 19):
        words, places = hashing.word_hashes(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        shingles, places = hashing.shingle_hashes(words, places, size)
        sets = [np.unique(shingles[a:b]) for a, b in zip(places, places[1:])]
        yield first, np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, values, bounds in distinct_shingles(batch["text"], size):
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            signature = np.zeros((len(counts), COORDINATES), dtype=np.uint32)
            digest = np.zeros((2, len(counts)), dtype=np.uint64)
            if len(full):
                high = (values >> np.uint64(32)).astype(np.uint32)
                for i in range(COORDINATES):
                    signature[full, i] = np.minimum.reduceat((high ^ _XORS[i]) * _FACTORS[i], bounds[:-1][full])
                digest[0, full] = np.add.reduceat(values, bounds[:-1][full])
                digest[1, full] = np.add.reduceat(hashing.mix(values), bounds[:-1][full])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(first, len(counts)), "n_shingles": counts,
                "set_a": digest[0].view(np.int64), "set_b": digest[1].view(np.int64),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary())})


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)


def _agreeing(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree on a share of at least ``least``."""
    for batch in batches:
        alike = (_unpack(batch["signature"]) == _unpack(batch["other_signature"])).mean(axis=1) >= least
        yield batch.select(["a", "b"]).filter(pa.array(alike))


def _alike_members(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """From each pair of blocks, the members that look alike across components.

    Of two components one is not ``home``, so only members outside it look for partners.
    """
    for batch in batches:
        for pair, home, members, others in zip(*(batch[c] for c in ("pair", "home", "members", "others"))):
            members, others, home = members.values, others.values, home.as_py()
            parts, other_parts = members.field("component").to_numpy(), others.field("component").to_numpy()
            rows, other_rows = _unpack(members.field("signature")), _unpack(others.field("signature"))
            found, partners = np.zeros(len(parts), dtype=bool), np.zeros(len(other_parts), dtype=bool)
            for i in np.flatnonzero(parts != home):
                alike = ((other_rows == rows[i]).mean(axis=1) >= least) & (other_parts != parts[i])
                found[i] = alike.any()
                partners |= alike
            for side, block, chosen in ((0, members, found), (1, others, partners)):
                block = block.filter(pa.array(chosen))
                yield pa.RecordBatch.from_pydict({
                    "pair": np.full(len(block), pair.as_py()), "home": np.full(len(block), home),
                    "side": np.full(len(block), side), "id": block.field("id"), "component": block.field("component")})


def _link_members(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links on full sets between members of different components; a link in sight of others joins their components."""
    for batch in batches:
        for home, members in zip(batch["home"], batch["members"]):
            members, home = members.values, home.as_py()
            ids, parts, sides = (members.field(c).to_numpy() for c in ("id", "component", "side"))
            parts = parts.copy()
            sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in members.field("shingles")]
            others = np.flatnonzero(sides == 1)
            if not len(others):
                continue
            sizes = np.array([len(sets[j]) for j in others])
            values, starts = np.concatenate([sets[j] for j in others]), np.cumsum(sizes) - sizes
            links = []
            for i in np.flatnonzero((sides == 0) & (parts != home)):
                places = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
                both = np.add.reduceat((sets[i][places] == values).astype(np.int64), starts)
                linked = others[100 * both >= percent * (sizes + len(sets[i]) - both)]
                for j in linked[parts[linked] != parts[i]]:
                    if parts[j] != parts[i]:
                        links.append((ids[i], ids[j]))
                        parts[parts == parts[j]] = parts[i]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_pydict({"a": np.array(a), "b": np.array(b)})


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, values, bounds in distinct_shingles(batch["text"], size):
            yield pa.RecordBatch.from_pydict({
                "id": batch["doc_id"].slice(first, len(bounds) - 1),
                "shingles": pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(batch["shingles"], batch["other_shingles"]):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def shingle_sets(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id, shingles`` for at least the documents in ``ids`` (``id``).

    Only texts that a bit filter of fixed size lets through are read closely;
    it takes at most FILTER_BITS / 64 broadcast rows.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).alias("slot")

    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    wanted = (ids.select(slot("id")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")))
    return (texts.select("doc_id", "text", slot("doc_id"))
            .join(F.broadcast(wanted), F.shiftright("slot", 6) == F.col("word"))
            .where(bit.bitwiseAND(F.col("bits")) != 0).select("doc_id", "text")
            .mapInArrow(lambda batches: _sets(batches, size), "id long, shingles binary").dropDuplicates(["id"]))


def confirm_links(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets have 100 * intersection >= percent * union."""
    sets = staged(shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), size), "shingle-sets")
    return (pairs.join(sets.withColumnRenamed("id", "a"), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other_shingles")), "b")
            .select("a", "b", "shingles", "other_shingles")
            .mapInArrow(lambda batches: _confirmed(batches, percent), "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every linked document but the smallest of each component: the smallest id reachable.

    Alternates two steps until each document has one link, to one that has none
    itself: each node links its larger neighbours to its smallest one, then its
    smaller neighbours and itself.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
                   .distinct(), "links")
    while True:
        ends = (edges.select("id", F.lit(1).alias("up"), F.lit(0).alias("down"))
                .unionByName(edges.select(F.col("to").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
        open_ends = (ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                     .where("up > 0 and up + down > 1"))
        if open_ends.isEmpty():
            return edges.withColumnRenamed("to", "component")
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.min("to").alias("least")).withColumn("least", F.least("id", "least"))
        large = (both.join(least, "id").where("to > id")
                 .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = (large.join(least, "id").where("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
                 .unionByName(least.withColumnRenamed("least", "to")).distinct())
        edges = staged(small, "links")


def merge_components(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after further ``links`` (``a``, ``b``); only links between known components take more steps."""
    if components is None:
        return connected_components(links)
    for end in ("a", "b"):
        known = components.select(F.col("id").alias(end), "component")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = connected_components(links)
    if joined.isEmpty():
        return components
    moved = joined.select(F.col("id").alias("component"), F.col("component").alias("now"))
    return staged(components.join(moved, "component", "left").select("id", F.coalesce("now", "component").alias("component"))
                  .unionByName(joined), "components")


def _branch(rows: DataFrame, depth: int) -> DataFrame:
    """Follow one more coordinate, chosen by the node, from every row ``id, node, signature``."""
    place = F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(COORDINATES)).cast("int")
    return rows.select("id", F.xxhash64("node", F.substring(F.col("signature"), place * 4 + 1, F.lit(4))).alias("node"))


def _compare_blocks(texts: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links across the components of each node, ``home`` being its largest.

    Blocks of about LEAF members meet blocks of members outside ``home``; a pair
    of different components always has one of those.
    """
    blocks = F.ceil(F.col("n") / LEAF).cast("int")
    placed = (rows.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    member = F.collect_list(F.struct("id", "component", "signature"))
    left = (placed.where("component != home").groupBy(F.xxhash64("node", "own", "other").alias("pair"), "home")
            .agg(member.alias("members")))
    right = placed.groupBy(F.xxhash64("node", "other", "own").alias("pair")).agg(member.alias("others"))
    alike = staged(left.join(right, "pair").mapInArrow(
        lambda batches: _alike_members(batches, percent / 100 - SLACK),
        "pair long, home long, side long, id long, component long"), "alike-members")
    return (alike.join(shingle_sets(texts, alike.select("id"), size), "id").groupBy("pair", "home")
            .agg(F.collect_list(F.struct("side", "id", "component", "shingles")).alias("members"))
            .mapInArrow(lambda batches: _link_members(batches, percent), "a long, b long"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by links of at least ``percent`` similarity.

    A document's set holds the distinct runs of ``size`` words, A-Z
    lower-cased; a shorter text is one run, and a text without words, empty or
    null, has an empty set and no links.  Returns per row doc_id, n_shingles,
    component_id (the smallest doc_id that links reach) and kept (whether that
    is its own).  Rows without doc_id stay on their own, with a null
    component, and are kept; rows that repeat a doc_id share its component.
    """
    texts = docs.select("doc_id", "text")
    sketches = staged(texts.mapInArrow(
        lambda batches: _signatures(batches, size),
        "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = staged(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(same_set)
                     .agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "set-classes")
    signatures = classes.select("id", "signature")
    least = percent / 100 - SLACK
    nodes = staged(signatures.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(ROOTS - 1)), lambda i: F.substring(F.col("signature"), i * 20 + 1, F.lit(4)))))
        .select("id", F.xxhash64("pos", "col").alias("node")), "nodes")
    components, fresh = None, []

    def labelled(rows: DataFrame) -> DataFrame:
        """Add each row's component by all links found so far."""
        nonlocal components
        if fresh:
            components = merge_components(components, reduce(DataFrame.unionByName, fresh))
            fresh.clear()
        return rows.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))

    for depth in range(DEPTH + 1):
        pivots = staged(nodes.groupBy("node").agg(F.min("id").alias("pivot"), F.count("*").alias("n"))
                        .where("n > 1"), "pivots")
        first = (nodes.join(pivots, "node").where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
                 .distinct().join(signatures.withColumnRenamed("id", "a"), "a")
                 .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("other_signature")), "b"))
        likely = staged(first.mapInArrow(lambda batches: _agreeing(batches, least), "a long, b long"), "pairs")
        fresh.append(confirm_links(texts, likely, size, percent))

        # What is left are nodes of several components.
        parts = staged(labelled(nodes.join(pivots.select("node", "n"), "node")), "node-members")
        mixed = (parts.groupBy("node", "component").agg(F.count("*").alias("size"))
                 .groupBy("node").agg(F.max_by("component", "size").alias("home"), F.count("*").alias("parts"))
                 .where("parts > 1").select("node", "home"))
        rows = staged(parts.join(mixed, "node").join(signatures, "id"), "open-members")
        here = rows if depth == DEPTH else rows.where(F.col("n") <= LEAF)
        fresh.append(_compare_blocks(texts, here, size, percent))
        nodes = staged(_branch(rows.where(F.col("n") > LEAF), depth), "nodes")
        if depth == DEPTH or nodes.isEmpty():
            break
    found = labelled(classes.select(*same_set, "id")).select(*same_set, "component")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id"))
    return (sketches.drop("signature").join(found, same_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
