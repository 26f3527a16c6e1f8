"""Exact top-k search by inner product, with a ball tree in every shard.

Vectors are spread over shards of bounded size. A group of queries meets each shard in
one task, which builds the shard's ball tree and visits its leaves in order of their
upper bound for a query, until no bound reaches the query's kth score. Each group first
searches one shard; the kth scores found there are shared with the searches of all other
shards, which start pruning from them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.llm.stages import staged
from mercato.llm.vectors import matrix

SHARD_VECTORS = 4096
GROUP_QUERIES = 4096
LEAF_VECTORS = 64
EXACT = 1 << 53


class BallTree:
    """Balls around halves of halves of a set of vectors, each with centre and radius."""

    def __init__(self, vectors: np.ndarray):
        self.leaves: list[np.ndarray] = []
        centres, radii, parents, leaf_nodes = [], [], [], []
        todo = [(np.arange(len(vectors)), -1)]
        while todo:
            rows, parent = todo.pop()
            inside = vectors[rows]
            centre = inside.mean(axis=0)
            node = len(centres)
            centres.append(centre)
            radii.append(np.sqrt(((inside - centre) ** 2).sum(axis=1).max()))
            parents.append(parent)
            if len(rows) <= LEAF_VECTORS:
                leaf_nodes.append(node)
                self.leaves.append(rows)
                continue
            spread = inside[:, np.argmax(inside.var(axis=0))]
            order = np.argpartition(spread, len(rows) // 2)
            todo += [(rows[order[: len(rows) // 2]], node), (rows[order[len(rows) // 2 :]], node)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.parents, self.leaf_nodes = parents, np.array(leaf_nodes)

    def leaf_bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector of a leaf has a higher inner product with a query than this."""
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        bounds = queries @ self.centres.T + lengths * self.radii
        for node, parent in enumerate(self.parents):
            if parent >= 0:
                np.minimum(bounds[:, node], bounds[:, parent], out=bounds[:, node])
        # Room for rounding; scores are whole numbers.
        return bounds[:, self.leaf_nodes] * (1 + 1e-9 * np.sign(bounds[:, self.leaf_nodes])) + 0.5


def search(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best ``k`` vectors that reach its ``floor``.

    Places without a hit have id -1. Ties go to the smaller id; a query never meets the
    vector of its own id.
    """
    tree = BallTree(vectors.astype(np.float64))
    bounds = tree.leaf_bounds(queries.astype(np.float64))
    # Products of whole numbers are exact as doubles below 2 ** 53, and much faster.
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if size < EXACT else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    order = np.argsort(-bounds, axis=1)
    lowest = np.iinfo(np.int64).min
    best = np.full((len(queries), k), lowest)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(tree.leaves)):
        leaf = order[active, step]
        reach = bounds[active, leaf] >= np.maximum(best[active, -1], floor[active])
        active, leaf = active[reach], leaf[reach]
        if not len(active):
            break
        for one in np.unique(leaf):
            mine, rows = active[leaf == one], tree.leaves[one]
            scores = (queries[mine] @ vectors[rows].T).astype(np.int64)
            there = np.broadcast_to(ids[rows], scores.shape)
            out = (there == query_ids[mine, None]) | (scores < floor[mine, None])
            scores = np.concatenate([best[mine], np.where(out, lowest, scores)], axis=1)
            there = np.concatenate([names[mine], np.where(out, np.iinfo(np.int64).max, there)], axis=1)
            top = np.lexsort((there, -scores.astype(np.float64) if kind is np.float64 else ~scores), axis=1)[:, :k]
            best[mine] = np.take_along_axis(scores, top, axis=1)
            names[mine] = np.take_along_axis(there, top, axis=1)
    return best, np.where(names == np.iinfo(np.int64).max, -1, names)


def _search_shard(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        kinds = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
        if not queries.num_rows or not vectors.num_rows:
            return pa.schema(kinds).empty_table()
        width = max(1, *(max(len(x) for x in t.column("vector")) for t in (queries, vectors)))
        ids = queries.column("query_id").to_numpy()
        floor = queries.column("floor").to_numpy()
        scores, names = search(
            matrix(queries.column("vector"), width), ids, floor,
            matrix(vectors.column("vector"), width), vectors.column("vec_id").to_numpy(), k,
        )
        hit = names >= 0
        who = np.broadcast_to(ids[:, None], names.shape)
        return pa.table({"query_id": who[hit], "vec_id": names[hit], "score": scores[hit]}, schema=pa.schema(kinds))

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products between each query and all other vectors.

    ``vectors`` has vec_id (long, unique, not negative) and vector (array of long). Rows
    with ``is_query`` are the queries; ties go to the smaller vec_id. Returns (query_id,
    rank, vec_id, score). Shorter vectors count as followed by zeros. Scores must fit a
    long.
    """
    vectors = staged(vectors, "vectors")
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    asked = vectors.where(is_query)
    groups = max(1, -(-asked.count() // GROUP_QUERIES))
    pile = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    queries = asked.select(
        F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).alias("pile")
    )
    every = F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")
    # Columns of their own, as the queries come from the same table.
    renamed = [F.col(c).alias(c) for c in ("vec_id", "vector")]
    stored = vectors.select(*renamed, pile, F.explode(every).alias("pile"))
    home = F.pmod(F.col("pile"), F.lit(shards))
    schema = "query_id long, vec_id long, score long"

    def meet(asking: DataFrame, held: DataFrame) -> DataFrame:
        return asking.groupBy("shard", "pile").cogroup(held.groupBy("shard", "pile")).applyInArrow(_search_shard(k), schema)

    lowest = F.lit(-(2**63)).cast("long")
    first = staged(meet(queries.select("*", home.alias("shard"), lowest.alias("floor")), stored.where(F.col("shard") == home)), "first")
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    known = queries.join(kth, "query_id", "left").withColumn(
        "floor", F.when(F.col("n") == k, F.col("least")).otherwise(lowest)
    )
    shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard")
    others = known.select("query_id", "vector", "pile", "floor", shard).where(F.col("shard") != home)
    found = first.union(meet(others, stored.where(F.col("shard") != home)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
