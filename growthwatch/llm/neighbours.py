"""Nearest neighbours with a forest of sorted hash strings.

Each tree hashes a vector to a string of bits, one for the side of a random hyperplane it
lies on, and keeps the strings sorted. Vectors that share a prefix with the query's string
form one stretch of that order. A search starts at the longest prefixes of all trees and
shortens them together, one bit at a time, until enough candidates are in reach; those are
compared exactly. The vectors are dealt over blocks that each hold a forest of their own,
so no hash value, however common, gathers in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scalar

TREES, DEPTH = 32, 24
#: Vectors of a block, and queries that meet a block in one task.
BLOCK_ROWS = 8192


class Forest:
    """Sorted hash strings of ``vectors`` under every tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.planes = draw.normal(size=(vectors.shape[1], trees * depth))
        self.depth, self.trees = depth, trees
        self.middle = np.median(vectors @ self.planes, axis=0)
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > self.middle).reshape(len(vectors), self.trees, self.depth)
        return sides @ (1 << np.arange(self.depth - 1, -1, -1))

    def candidates(self, queries: np.ndarray, wanted: int, least: int, itself: Callable[[int], np.ndarray]):
        """For each query the rows that share its prefixes, as long as they can be to give ``wanted`` hits.

        The rows that are the query ``itself`` are left out, and the prefixes shortened until ``least`` others
        are in reach, or all.
        """
        codes = self._codes(queries)
        low = np.zeros((self.depth + 1, self.trees, len(queries)), np.int64)
        high = np.zeros_like(low)
        for level in range(self.depth + 1):
            open_bits = (1 << (self.depth - level)) - 1
            for t in range(self.trees):
                low[level, t] = np.searchsorted(self.codes[:, t], codes[:, t] & ~open_bits)
                high[level, t] = np.searchsorted(self.codes[:, t], codes[:, t] | open_bits, "right")
        enough = (high - low).sum(1) >= wanted
        enough[0] = True
        deepest = self.depth - np.argmax(enough[::-1], axis=0)
        for q, level in enumerate(deepest):
            others, near = ~itself(q), np.zeros(len(self.codes), bool)
            for longest in range(level, -1, -1):
                for t in range(self.trees):
                    near[self.order[low[longest, t, q]:high[longest, t, q], t]] = True
                if (near & others).sum() >= least:
                    break
            yield np.flatnonzero(near & others)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
            vector: str = "embedding", reach: float = 1.25, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, nearest first.

    score is the Euclidean distance in double precision; ties go to the smaller id, and a
    query never finds its own id. ``reach`` is how many hits over all trees end a search,
    as a multiple of a block's rows: more finds more and takes longer. Even vectors without
    any structure, the hardest case, keep a recall over 0.9 at 1.25.

    Vectors that are NULL, all zero, or hold NULL or non-finite numbers take no part, nor do
    NULL ids; vectors of another length than the query's aren't its candidates. A query id
    given twice is searched once. Other columns are ignored.
    """
    def ready(df: DataFrame) -> DataFrame:
        found = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return found.where(F.col("id").isNotNull() & _usable(F.col("v"))).withColumn("size", F.size("v"))

    rows, asked = ready(vectors), ready(queries).dropDuplicates(["id"])
    shards, turns = (max(1, math.ceil(scalar(df.agg(F.count(F.lit(1)).alias("n")))["n"] / block_rows))
                     for df in (rows, asked))

    def block(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.withColumn("shard", block(shards, 1)).withColumn("turn", every(turns))
    asked = asked.withColumn("turn", block(turns, 2)).withColumn("shard", every(shards))

    def search(index: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(index) and len(wanted):
            ids, x = index.column("id").to_numpy(), _matrix(index)
            own, q = wanted.column("id").to_numpy(), _matrix(wanted)
            search = Forest(x).candidates(q, int(reach * len(x)), 4 * k, lambda i: ids == own[i])
            for i, near in enumerate(search):
                apart = np.sqrt(((x[near] - q[i]) ** 2).sum(1))
                best = np.lexsort((ids[near], apart))[:k]
                found[0] += [own[i]] * len(best)
                found[1] += ids[near][best].tolist()
                found[2] += apart[best].tolist()
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    key = ["shard", "turn", "size"]
    found = (rows.groupBy(*key).cogroup(asked.groupBy(*key))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("v").combine_chunks()
    return column.flatten().to_numpy().reshape(len(table), -1)
