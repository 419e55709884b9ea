"""Clustering around centroids, with Orchard's search for the nearest one.

Every centroid has a list of the others, nearest first. A vector starts at some centroid
and walks its list. At a centroid closer than the best so far, it goes on with that
one's list. It stops where the list gets strictly beyond twice the distance to the best:
by the triangle inequality none behind can be closer, or as close. Centroids met before
are not measured again.

Components are whole numbers, so that distances, sums and means are exact and a result
does not depend on how Spark deals out the rows. Tasks add up their vectors by cluster;
only these sums reach the driver, which are as many as the centroids have components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored

#: Vectors that walk the lists together.
TOGETHER = 4_096


class NearestCentroid:
    """Finds the nearest of a few centroids, the one with the smaller number if two are as near."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``vectors``: number of the nearest centroid and squared distance to it."""
        best = np.zeros(len(vectors), np.int64)
        least = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        met = np.zeros((len(vectors), len(self.centroids)), bool)
        met[:, 0] = True
        at, walking = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        while len(walking):
            own = best[walking]
            there = self.lists[own, at[walking]]
            on = self.apart[own, there] <= 4 * least[walking]
            walking, there = walking[on], there[on]
            at[walking] += 1
            new = ~met[walking, there]
            rows, to = walking[new], there[new]
            met[rows, to] = True
            distance = ((vectors[rows] - self.centroids[to]) ** 2).sum(axis=1)
            closer = (distance < least[rows]) | ((distance == least[rows]) & (to < best[rows]))
            rows = rows[closer]
            best[rows], least[rows], at[rows] = to[closer], distance[closer], 0
            walking = walking[at[walking] < len(self.centroids)]
        return best, least


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding) with as many components as ``dimensions``,
    none null or not finite. Each component x becomes the whole number floor(scale * x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.size("embedding") == dimensions).where(finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _searched(rows: DataFrame, centroids: np.ndarray, out: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Runs ``out(batch, vectors, clusters, distances)`` on parts of ``rows`` (vec_id, vector)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            for i in range(0, len(batch), TOGETHER):
                part = batch.iloc[i:i + TOGETHER]
                vectors = np.stack(part["vector"])
                yield out(part, vectors, *nearest(vectors))

    return rows.mapInPandas(run, schema)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of its vectors, rounded down. One
    without vectors stays."""
    def sums(_: pd.DataFrame, vectors: np.ndarray, clusters: np.ndarray, __: np.ndarray) -> pd.DataFrame:
        found = np.unique(clusters)
        return pd.DataFrame({"cluster": found, "n": [int((clusters == c).sum()) for c in found],
                             "sums": [vectors[clusters == c].sum(axis=0) for c in found]})

    parts = _searched(rows.select("vector"), centroids, sums, "cluster int, n long, sums array<long>")
    total = (parts.select("cluster", "n", F.posexplode("sums").alias("component", "x"))
             .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")))
    out = centroids.copy()
    for r in total.collect():  # a row per component of a centroid
        out[r["cluster"], r["component"]] = int(r["x"]) // r["n"]
    return out


def cluster(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 256,
            seed: int = 0) -> DataFrame:
    """Clusters ``vectors`` (vec_id, embedding) in ``rounds`` rounds, then assigns them once more.

    The first centroids are the vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256.
    Vectors that whole_vectors() leaves out take no part. Returns vec_id, cluster,
    distance (squared) and centroid, the final one as an array of whole numbers. With fewer
    vectors than ``clusters``, each is a centroid; no vectors give no rows. Repeated rows
    count each time; a row without vec_id is clustered but starts no centroid while others can.
    Distances are exact while scaled components stay below 2**27 in amount."""
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()  # as many as there are clusters
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, centroid array<long>")
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = moved(rows, centroids)
    named = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    # Ids may be null, which pandas can't hold among whole numbers.
    found = _searched(rows.select(F.col("vec_id").cast("string"), "vector"), centroids, lambda part, _, best, least: pd.DataFrame(
        {"vec_id": part["vec_id"], "cluster": best, "distance": least}), "vec_id string, cluster int, distance long")
    return found.withColumn("vec_id", F.col("vec_id").cast("long")).join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the 64-component vectors of ``<folder>/embeddings.parquet``, with the
    summed squared distances of each cluster and of all, and a digest of each centroid."""
    found = cluster(read_table(spark, folder, "embeddings", "vec_id", "embedding"), 40, 5, 64, seed=2)
    found = stored(found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256))
                   .drop("centroid"), "clusters")
    own = found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()  # a row per cluster
    total = sum(r["n"] for r in own)
    sums = spark.createDataFrame([(*r, total) for r in own], "cluster int, cluster_inertia long, inertia long")
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
