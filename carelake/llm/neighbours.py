"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree hashes a vector to a string of bits, one per random hyperplane, and keeps
the strings in a sorted array. Vectors that share a prefix with a query lie side by
side in it. A search descends to the longest shared prefixes and then ascends all
trees in step, one bit at a time. The candidates found so far bound the angle to the
k-th neighbour, and the angle gives the chance that such a neighbour shares a prefix
in at least one tree; the ascent ends where that chance is high enough. Clustered
vectors need few candidates, vectors without structure many, at the same recall.

Rows are dealt over shards with a forest each, so that many equal vectors are no
burden to one task, and each query's best are merged over the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored

TREES, BITS, FIRST = 32, 24, 200
SHARD, BLOCK = 8_000, 4_000


class Forest:
    """Sorted hash strings of a shard's vectors, and search among them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0):
        self.ids, self.vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        # One more component makes all vectors equally long: then the largest product is the smallest angle.
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - norms ** 2))
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((TREES, vectors.shape[1] + 1, BITS))
        codes = [self._hash(np.column_stack([vectors, rest]), p) for p in self.planes]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.order)]

    @staticmethod
    def _hash(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """For each prefix length, tree and query: where the sorted strings share the prefix."""
        q = np.column_stack([queries, np.zeros(len(queries))])
        out = np.zeros((BITS + 1, TREES, 2, len(q)), np.int64)
        for t, (codes, planes) in enumerate(zip(self.codes, self.planes)):
            own = self._hash(q, planes)
            for length in range(BITS + 1):
                low = own >> BITS - length << BITS - length
                out[length, t] = np.searchsorted(codes, low), np.searchsorted(codes, low + (1 << BITS - length))
        return out

    def _candidates(self, ranges: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self.ids), bool)
        for order, (a, b) in zip(self.order, ranges):
            found[order[a:b]] = True
        return np.flatnonzero(found)

    def _best(self, at: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[at] @ query
        if len(at) > k:
            least = np.partition(scores, len(at) - k)[len(at) - k]
            at = at[scores >= least - 1e-9 * abs(least)]
        scores = (self.vectors[at] * query).sum(axis=1)  # the same for equal vectors, unlike a matrix product
        top = np.lexsort((self.ids[at], -scores))[:k]
        return at[top], scores[top]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, recall: float) -> pd.DataFrame:
        """The best k rows for each query, its own row left out."""
        ranges, out = self.ranges(queries), []
        sizes = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1)
        lengths = np.arange(BITS + 1)
        for i, (id_, query) in enumerate(zip(own, queries)):
            length = max(np.flatnonzero(sizes[:, i] >= min(FIRST, sizes[0, i])), default=0)
            while True:
                at = self._candidates(ranges[length, :, :, i])
                at, scores = self._best(at[self.ids[at] != id_], query, k)
                if not length:
                    break
                if len(at) == k:
                    cosine = scores[-1] / (self.longest * np.linalg.norm(query))
                    same = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
                    enough = np.flatnonzero(1 - (1 - same ** lengths) ** TREES >= recall).max()
                    if enough >= length:
                        break
                    # A better k-th neighbour may turn up on the way and end the ascent early.
                    length = max(enough, length - 3)
                else:
                    length -= 1
            out.append(pd.DataFrame({"query_id": id_, "vec_id": self.ids[at], "score": scores}))
        return pd.concat(out)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: not null, not zero and all components finite."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where("vec_id is not null").where(F.size("embedding") > 0).where(finite).where(
        F.exists("embedding", lambda v: v != 0)).select(F.col("vec_id").cast("long"), x.alias("embedding"))


def of_usual_length(rows: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both without vectors of another length than most of ``rows`` have: products with
    those are not defined."""
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    same = F.size("embedding") == (usual["n"] if usual else 0)
    return rows.where(same), queries.where(same)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The k rows of ``vectors`` (vec_id, embedding) with the largest inner product for
    each of ``queries``, which has the same columns and may be a part of ``vectors``.

    Returns query_id, rank from 1, vec_id and score; equal scores are ranked by vec_id.
    ``recall`` is the chance aimed at for finding each neighbour. A row with the
    query's own id is no neighbour. Repeated rows are searched and found once."""
    rows, asked = of_usual_length(usable(vectors), usable(queries))
    rows, asked = stored(rows.dropDuplicates(["vec_id"]), "vectors"), asked.dropDuplicates(["vec_id"])
    shards, blocks = rows.count() // SHARD + 1, asked.count() // BLOCK + 1
    hashed = F.xxhash64("vec_id")
    index = (rows.withColumn("shard", F.pmod(hashed, F.lit(shards)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (asked.withColumn("block", F.pmod(hashed, F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if data.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        forest = Forest(data["vec_id"].to_numpy(), np.stack(data["embedding"]))
        return forest.search(wanted["vec_id"].to_numpy(), np.stack(wanted["embedding"]), k, recall)

    found = asked.groupBy("block", "shard").cogroup(index.groupBy("block", "shard")).applyInPandas(
        lambda wanted, data: search(data, wanted), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of ``<folder>/embeddings.parquet``."""
    rows = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
