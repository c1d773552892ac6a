"""Exact search for the vectors with the highest inner product.

Candidates are dealt into shards, and each shard gets a KD-tree: median splits
on the widest dimension, with a tight bounding box at every node. A query walks
a tree best first, by the highest inner product that a box allows, and stops
when no box can beat its k-th best score. That score is passed on: queries are
first answered from one shard each, and search all other shards with the bound
they found there.

Queries travel in blocks and are compared with every shard, which is what an
exact search of a stated query set needs. Memory per task is one tree and one
block of queries.

Defined results: vectors that are null or hold null or non-finite components
take no part. Vectors are compared with vectors of their own length only; an
empty vector has none. Ties go to the smaller id. Rows that repeat an id are
separate candidates, and a query never finds rows of its own id. Other columns
are ignored.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 128
BLOCK_QUERIES = 256
# Floating-point products are exact below this size.
EXACT = 2**53


def quantized(vector: str, scale: int = 256) -> Column:
    """Components as floor(scale * x), x taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


class Tree:
    """KD-tree over the rows of one shard; rows of a node lie side by side."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.spans, self.children, low, high, least = [], [], [], [], []
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], rows[order]
        place = np.arange(len(ids))
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            part = rows[place[start:end]]
            node = len(self.spans)
            self.spans.append((start, end))
            self.children.append([])
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            least.append(ids[place[start:end]].min())
            if parent is not None:
                self.children[parent].append(node)
            if end - start > LEAF_ROWS:
                widest = int(np.argmax(high[-1] - low[-1]))
                # A stable sort keeps equal rows in the order of their ids.
                place[start:end] = place[start:end][np.argsort(part[:, widest], kind="stable")]
                middle = (start + end) // 2
                todo += [(middle, end, node), (start, middle, node)]
        self.ids, self.rows = ids[place], rows[place]
        self.low, self.high, self.least = np.array(low), np.array(high), np.array(least).tolist()

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product of each query with any point of each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, bounds: list, k: int, kth: tuple) -> list[tuple]:
        """Up to ``k`` (score, -id) pairs above ``kth``, best first."""
        best: list[tuple] = []
        todo = [(-bounds[0], self.least[0], 0)]
        while todo:
            bound, least, node = heapq.heappop(todo)
            if (-bound, -least) <= kth:
                if -bound < kth[0]:
                    break
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(todo, (-bounds[child], self.least[child], child))
                continue
            start, end = self.spans[node]
            scores = self.rows[start:end] @ query
            good = np.flatnonzero(scores >= kth[0])
            for score, i in zip(scores[good].tolist(), self.ids[start:end][good].tolist()):
                if i != own_id and (score, -i) > kth:
                    (heapq.heappushpop if len(best) == k else heapq.heappush)(best, (score, -i))
                    if len(best) == k:
                        kth = max(kth, best[0])
        return sorted(best, reverse=True)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _one_row(key: tuple[pa.Scalar, ...], number: str, name: str, value: object) -> pa.Table:
    size, part = (pa.array([k.as_py()], pa.int32()) for k in key)
    return pa.table({"size": size, number: part, name: pa.array([pickle.dumps(value)], pa.binary())})


def _trees(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
    vectors = shard.column("vector").combine_chunks()
    tree = Tree(shard.column("vec_id").to_numpy(), _matrix(vectors))
    return _one_row(key, "shard", "tree", tree)


def _blocks(key: tuple[pa.Scalar, ...], queries: pa.Table) -> pa.Table:
    vectors = queries.column("vector").combine_chunks()
    return _one_row(key, "block", "queries", (queries.column("vec_id").to_numpy(), _matrix(vectors)))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            tree = pickle.loads(batch.column("tree")[row].as_py())
            ids, queries = pickle.loads(batch.column("queries")[row].as_py())
            kths = {x["query_id"]: (x["score"], -x["vec_id"]) for x in batch.column("kths")[row].as_py() or []}
            largest = int(np.abs(tree.rows).max()) * int(np.abs(queries).max()) * queries.shape[1]
            if largest < EXACT:
                tree.rows, tree.low, tree.high, queries = (x.astype(np.float64) for x in (tree.rows, tree.low, tree.high, queries))
            for i, query, bounds in zip(ids.tolist(), queries, tree.bounds(queries).tolist()):
                for score, minus_id in tree.search(query, i, bounds, k, kths.get(i, (-(2**63), 0))):
                    found.append((i, -minus_id, int(score)))
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best answers of each query, as one sorted array per query."""
    order = F.struct((-F.col("score")).alias("minus_score"), "vec_id")
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k).alias("best"))


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products.

    ``vectors`` holds whole numbers; ``queries`` is a condition on its rows that
    picks the queries. Every row is a candidate for every other row's id.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).alias("vector"),
        F.size(vector_col).alias("size"),
        queries.alias("asks"),
    ).where("vec_id is not null").checkpoint()
    sizes = {r["size"]: (r["rows"], r["asked"]) for r in rows.groupBy("size").agg(F.count("*").alias("rows"), F.count_if("asks").alias("asked")).collect()}
    shards = -(-max((n for n, _ in sizes.values()), default=1) // SHARD_ROWS)
    blocks = -(-max((n for _, n in sizes.values()), default=1) // BLOCK_QUERIES) or 1

    spread = F.xxhash64("vec_id", F.lit("shard"))
    trees = (
        rows.withColumn("shard", F.pmod(spread, F.lit(shards)).cast("int"))
        .groupBy("size", "shard")
        .applyInArrow(_trees, "size int, shard int, tree binary")
        .checkpoint()
    )
    asked = (
        rows.where("asks")
        .withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))
        .groupBy("size", "block")
        .applyInArrow(_blocks, "size int, block int, queries binary")
        .checkpoint()
    )
    found_schema = "query_id long, vec_id long, score long"
    kths_type = "array<struct<query_id:bigint,score:bigint,vec_id:bigint>>"
    home = F.pmod(F.col("block"), F.lit(shards))

    first = (
        asked.withColumn("shard", home)
        .join(trees, ["size", "shard"])
        .select("tree", "queries", F.lit(None).cast(kths_type).alias("kths"))
        .mapInArrow(lambda batches: _search(batches, k), found_schema)
        .checkpoint()
    )
    # The k-th best answer so far of each query, gathered for its block.
    reached = _best(first, k).where(F.size("best") == k).select("query_id", F.element_at("best", k).alias("kth"))
    kths = (
        reached.join(rows.where("asks").select(F.col("vec_id").alias("query_id"), "size").distinct(), "query_id")
        .withColumn("block", F.pmod(F.xxhash64("query_id", F.lit("shard")), F.lit(blocks)).cast("int"))
        .groupBy("size", "block")
        .agg(F.collect_list(F.struct("query_id", (-F.col("kth.minus_score")).alias("score"), F.col("kth.vec_id").alias("vec_id"))).alias("kths"))
    )
    rest = (
        asked.join(kths, ["size", "block"], "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where(F.col("shard") != home)
        .join(trees, ["size", "shard"])
        .select("tree", "queries", "kths")
        .mapInArrow(lambda batches: _search(batches, k), found_schema)
    )
    return _best(first.unionByName(rest), k).select(
        "query_id", F.posexplode("best").alias("place", "answer")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("answer.vec_id").alias("vec_id"),
        (-F.col("answer.minus_score")).alias("score"),
    )
