"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

A query walks the tree best bin first: a priority queue holds the branches not
yet taken, and leaves are visited in the order that it yields them.  The number
of visits is calibrated until the recall against an exact search is reached.
Visits go in rounds, each over more leaves than all before it.  A round returns
only rows that can still be among the nearest, so that the rows returned for a
query hardly depend on the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.staging import staged

#: The tree is fitted on about this many vectors at most; every vector is indexed.
SAMPLE = 20_000
#: Children of a node, rows wanted in a leaf, and the least sample rows for a split.
CHILDREN, LEAF_ROWS, LEAST_SAMPLE = 8, 1_000, 64
#: Queries whose exact neighbours calibrate the visits.
PROBES = 200
#: Vectors and queries compared at once in a task.
BLOCK = 2_048
#: Leaves of the first round; with every further round four times as many have been visited.
FIRST_LEAVES, MORE_LEAVES = 4, 4


class Tree:
    """Centres of a hierarchical k-means; children are lists of node numbers, leaves have none."""

    def __init__(self, sample: np.ndarray, rows: int, seed: int = 5):
        self.centers, self.children = [sample.mean(axis=0)], [[]]
        share, rng, todo = rows / len(sample), np.random.default_rng(seed), [(0, sample)]
        while todo:
            node, members = todo.pop()
            if len(members) * share <= LEAF_ROWS or len(members) < LEAST_SAMPLE:
                continue
            centers = members[rng.choice(len(members), CHILDREN, replace=False)]
            for _ in range(12):
                nearest = self._nearest(members, centers)
                centers = np.array([members[nearest == i].mean(axis=0) if (nearest == i).any() else c
                                    for i, c in enumerate(centers)])
            nearest = self._nearest(members, centers)
            groups = [i for i in range(CHILDREN) if (nearest == i).any()]
            if len(groups) < 2:  # equal vectors
                continue
            for i in groups:
                self.children[node].append(len(self.centers))
                todo.append((len(self.centers), members[nearest == i]))
                self.centers.append(centers[i])
                self.children.append([])
        self.centers = np.array(self.centers)

    @staticmethod
    def _nearest(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
        return (rows @ centers.T - (centers ** 2).sum(axis=1) / 2).argmax(axis=1)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, from the root down to the nearest centre."""
        at, open_nodes = np.zeros(len(rows), dtype=np.int64), [0]
        while open_nodes:
            node = open_nodes.pop()
            members = np.flatnonzero(at == node)
            if self.children[node] and len(members):
                children = np.array(self.children[node])
                at[members] = children[self._nearest(rows[members], self.centers[children])]
                open_nodes += self.children[node]
        return at

    def leaves_for(self, query: np.ndarray, visits: int, held: dict[int, int] | None = None,
                   least: int = 0) -> list[int]:
        """The first ``visits`` leaves, best bin first, and more until they hold ``least`` rows.

        ``held`` has the number of rows of each leaf that is not empty.
        """
        likeness, queue, found, rows = self.centers @ query, [(0.0, 0)], [], 0
        while queue and (len(found) < visits or rows < least):
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-likeness[child], child))
            else:
                found.append(node)
                rows += held.get(node, 0) if held else 0
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                  floors: np.ndarray | None = None) -> list[tuple]:
    """``query_id, vec_id, score`` of the k largest inner products of each query; ties go to the smaller id.

    Scores below a query's value in ``floors`` are left out.
    """
    out = []
    floors = np.full(len(queries), -np.inf) if floors is None else floors
    for query, own, floor, rough in zip(queries, query_ids, floors, queries @ rows.T):
        rough[ids == own] = -np.inf
        near = np.flatnonzero((rough > -np.inf) & (rough >= floor - 1e-9 * (1 + abs(floor)) if floor > -np.inf else True))
        if len(near) > k:
            least = np.partition(rough, len(rough) - k)[len(rough) - k]
            near = np.flatnonzero(rough >= least - 1e-9 * (1 + abs(least)))
        scores = (rows[near] * query).sum(axis=1)  # summed in one order, so equal vectors score the same
        order = np.lexsort((ids[near], -scores))[:k]
        order = order[scores[order] >= floor]
        out += zip([int(own)] * len(order), ids[near][order].tolist(), scores[order].tolist())
    return out


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 3
    return pa.RecordBatch.from_pydict({"query_id": pa.array(columns[0], pa.int64()),
                                       "vec_id": pa.array(columns[1], pa.int64()),
                                       "score": pa.array(columns[2], pa.float64())})


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without null, zero and non-finite vectors.

    Only vectors of the most common length take part, and one row (the
    smallest vector) of those that repeat a vec_id.
    """
    plain = F.col("embedding").cast("array<double>")
    finite = F.forall(plain, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", plain.alias("embedding")).where("vec_id is not null")
            .where(finite & F.exists(plain, lambda x: x != 0)))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (rows.where(F.size("embedding") == (common.n if common else 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors of largest inner product for each row of ``vectors`` (``vec_id``, ``embedding``) that is a query.

    ``is_query`` is an SQL condition on vec_id.  Candidates are all rows but the
    query's own.  Returns ``query_id, rank, vec_id, score``, ties by smaller
    vec_id.  Visits grow until the mean recall of ``PROBES`` queries against an
    exact search of the whole table reaches ``recall``.  A query with fewer
    candidates in the visited leaves takes more leaves, so that it gets ``k``
    rows wherever the table has them.
    """
    rows = staged(usable_vectors(vectors), "vectors")
    spark, total = rows.sparkSession, rows.count()
    result = "query_id long, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000))
    sample = _matrix(rows.where(part <= 1_000_000 * SAMPLE // total).select("embedding").toArrow()["embedding"]
                     .combine_chunks())
    tree = Tree(sample if len(sample) else np.ones((1, len(rows.first().embedding))), total)

    queries = rows.where(is_query)
    probes = queries.orderBy(F.xxhash64("vec_id")).limit(PROBES).toArrow().combine_chunks()
    visits = 1
    if probes.num_rows:
        probe_rows = _matrix(probes["embedding"].combine_chunks())
        probe_ids = probes["vec_id"].to_numpy()

        def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _pairs(best_in_block(probe_rows, probe_ids, _matrix(batch["embedding"]),
                                           batch["vec_id"].to_numpy(), k))

        truth = (_best(rows.mapInArrow(exact, result), k).join(rows, "vec_id")
                 .select("query_id", "embedding").toArrow().combine_chunks())
        homes = tree.leaf_of(_matrix(truth["embedding"].combine_chunks())) if truth.num_rows else []
        orders = {q: {leaf: i for i, leaf in enumerate(tree.leaves_for(v, len(tree.centers)))}
                  for q, v in zip(probe_ids.tolist(), probe_rows)}
        needed = sorted(orders[q][leaf] + 1 for q, leaf in zip(truth["query_id"].to_pylist(), homes))
        visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch["embedding"]))))

    placed = staged(rows.mapInArrow(place, "vec_id long, embedding array<double>, leaf long"), "placed-vectors")
    held = {r["leaf"]: r["n"] for r in placed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.leaves_for(q, visits, held, k + 1) for q in _matrix(batch["embedding"])]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(batch["queries"], batch["members"]):
                own, others = own.values, others.values
                yield _pairs(best_in_block(_matrix(own.field("embedding")), own.field("vec_id").to_numpy(),
                                           _matrix(others.field("embedding")), others.field("vec_id").to_numpy(), k,
                                           own.field("floor").to_numpy()))

    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Blocks of fixed size, so that a leaf of many equal vectors is spread over tasks.
    blocks = staged(placed.join(F.broadcast(sizes), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
                    .groupBy("leaf", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("members")),
                    "vector-blocks")
    routed = staged(queries.mapInArrow(route, "vec_id long, embedding array<double>, leaves array<long>"), "routes")
    most = routed.agg(F.max(F.size("leaves"))).first()[0] or 0
    best, begin, end = spark.createDataFrame([], result + ", rank int"), 0, FIRST_LEAVES
    while begin < most:
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
        asked = (routed.join(floors, "vec_id", "left")
                 .select("vec_id", "embedding", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
                         F.explode(F.slice("leaves", begin + 1, end - begin)).alias("leaf"))
                 .groupBy("leaf", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total // 20 // BLOCK))).alias("slice"))
                 .agg(F.collect_list(F.struct("vec_id", "embedding", "floor")).alias("queries")))
        found = blocks.join(asked, "leaf").select("queries", "members").mapInArrow(compare, result)
        best = staged(_best(found.unionByName(best.drop("rank")), k), "nearest")
        begin, end = end, end * MORE_LEAVES
    return best.select("query_id", "rank", "vec_id", "score")
