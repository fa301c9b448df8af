"""Nearest neighbours by inner product with a vantage-point tree in each shard.

Vectors get one more component that makes them equally long, so that the largest
inner product is the smallest distance. Every shard holds a bounded number of
vectors and is indexed by one tree: each node splits its vectors in half by their
distance to a vantage point and keeps both halves' distance ranges. A search visits
the nearer half first and skips the other one if the triangle inequality shows that
it holds nothing nearer. A relaxation factor above 1 skips more; factor 1 is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import run_folder

SHARD_ROWS = 16_384
QUERY_BLOCK = 2_048
LEAF_ROWS = 512
BLOCKS_AT_ONCE = 32  # query blocks for which a shard travels once
RELAXATION = 1.0  # exact; higher factors skip more, but on vectors of many dimensions only at a loss


@dataclass
class Node:
    """A vantage point's halves with the range of their distances to it, or a leaf's rows."""

    point: np.ndarray | None = None
    halves: tuple = ()
    rows: np.ndarray | None = None


def build_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Tree over ``points[rows]``; equal points stay in the order of their rows."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows=rows)
    # The row farthest from the mean splits better than a random one.
    middle = points[rows].mean(axis=0)
    point = points[rows[np.square(points[rows] - middle).sum(axis=1).argmax()]]
    distances = np.sqrt(np.square(points[rows] - point).sum(axis=1))
    order = np.argsort(distances, kind="stable")
    halves = []
    for part in np.array_split(order, 2):
        halves.append((distances[part[0]], distances[part[-1]], build_tree(points, rows[part])))
    return Node(point=point, halves=tuple(halves))


class ShardSearch:
    """The best ``k`` rows of one shard for a block of queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int, factor: float):
        # Equal vectors count as one point; only the smallest k + 1 ids can be found.
        order = np.lexsort((ids, *vectors.T))
        vectors, ids = vectors[order], ids[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        self.vectors = vectors[new]
        self.copies = [part[: k + 1] for part in np.split(ids, np.flatnonzero(new)[1:])]
        self.first_ids = np.array([part[0] for part in self.copies])
        self.k, self.factor = k, factor
        lengths = np.square(self.vectors).sum(axis=1)
        self.longest = lengths.max()
        last = np.sqrt(np.maximum(0.0, self.longest - lengths))
        self.points = np.column_stack([self.vectors, last])
        self.root = build_tree(self.points, np.arange(len(self.points)))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and point numbers, one row for each query, best first; -1 where there are fewer."""
        keep = self.k + 1  # one may be the query itself
        self.queries = queries
        self.lifted = np.column_stack([queries, np.zeros(len(queries))])
        self.scores = np.full((len(queries), keep), -np.inf)
        self.found = np.full((len(queries), keep), -1)
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.found

    def _visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.rows is not None:
            # einsum adds in one order for every pair, so equal vectors tie exactly.
            scores = np.einsum("qd,nd->qn", self.queries[active], self.vectors[node.rows])
            scores = np.concatenate([self.scores[active], scores], axis=1)
            found = np.concatenate([self.found[active], np.broadcast_to(node.rows, (len(active), len(node.rows)))], axis=1)
            ids = np.where(found < 0, np.iinfo(np.int64).max, self.first_ids[found])
            best = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
            self.scores[active] = np.take_along_axis(scores, best, 1)
            self.found[active] = np.take_along_axis(found, best, 1)
            return
        distances = np.sqrt(np.square(self.lifted[active] - node.point).sum(axis=1))
        (_, inner, near), (outer, _, far) = node.halves
        inside = distances <= (inner + outer) / 2
        self._visit(near, active[inside])
        self._visit(far, active[~inside])
        for half, others in ((far, inside), (near, ~inside)):
            rest, away = active[others], distances[others]
            gap = outer - away if half is far else away - inner
            self._visit(half, rest[gap * self.factor <= self._reach(rest)])

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Distance of each query's worst kept point; rounding errors only widen it."""
        squares = np.square(self.queries[active]).sum(axis=1) + self.longest - 2 * self.scores[active, -1]
        return np.sqrt(np.maximum(0.0, squares)) * (1 + 1e-12) + 1e-9


def _usable(vector: Column) -> Column:
    """Nonempty, not zero, and no component null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, factor: float = RELAXATION) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on it.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. A query is not its own neighbour. Null, empty and zero vectors
    and those with null or non-finite components take no part, nor do vectors of
    another length than most. Each block of queries meets each shard once; with the default
    ``factor`` the result is exact.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vectors")
    rows = vectors.where(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda x: x.cast("double")).alias("embedding"),
        queries.alias("asks"),
        F.size("embedding").alias("width"),
    )
    sizes = rows.groupBy("width").agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"))
    size = sizes.orderBy(F.desc("n"), "width").first()
    if size is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.col("width") == size["width"])
    shards, blocks = -(-size["n"] // SHARD_ROWS), max(1, -(-size["asks"] // QUERY_BLOCK))

    def packed(part: DataFrame, groups: int, name: str) -> DataFrame:
        """One row for each of ``groups`` hash groups of vectors."""
        group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias(name)
        part.groupBy(group).agg(F.collect_list(F.struct("vec_id", "embedding")).alias(f"{name}_rows")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    width = size["width"]

    def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        items = column.flatten()
        return items.field("vec_id").to_numpy(), items.field("embedding").flatten().to_numpy().reshape(-1, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, points = unpack(row.column("rows"))
                if row.column("block")[0].as_py() < 0:
                    index = ShardSearch(points, ids, k, factor)
                    continue
                scores, found = index.search(points)
                yield pa.RecordBatch.from_pandas(_ranked(ids, scores, found, index.copies, k), preserve_index=False)

    # A shard comes first in its group of query blocks, which are smaller and visit every shard.
    groups = -(-blocks // BLOCKS_AT_ONCE)
    held = packed(rows, shards, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(-1).alias("block"), F.col("shard_rows").alias("rows")
    )
    asked = packed(rows.where("asks"), blocks, "block").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.floor(F.col("block") / BLOCKS_AT_ONCE).cast("int").alias("group"),
        "block", F.col("block_rows").alias("rows"),
    )
    ordered = held.unionByName(asked).repartition("shard", "group").sortWithinPartitions("shard", "group", "block")
    found = ordered.select("block", "rows").mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _ranked(asking: np.ndarray, scores: np.ndarray, found: np.ndarray, copies: list[np.ndarray], k: int) -> pd.DataFrame:
    """A shard's best ``k`` rows for each query, copies of a vector written out."""
    query, place = np.nonzero(found >= 0)
    ids = [copies[i] for i in found[query, place]]
    counts = [len(part) for part in ids]
    rows = pd.DataFrame(
        {
            "query_id": np.repeat(asking[query], counts),
            "vec_id": np.concatenate(ids) if ids else np.zeros(0, np.int64),
            "score": np.repeat(scores[query, place], counts),
        }
    )
    rows = rows[rows["query_id"] != rows["vec_id"]]
    rows = rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return rows.groupby("query_id").head(k)
