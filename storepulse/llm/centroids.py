"""Clusters of vectors around centroids, in whole numbers.

Components are scaled and cut to integers once, so that distances, sums and new
centroids are exact and do not depend on how rows are dealt to tasks. Distances are
column expressions over literal centroid arrays; a round is one aggregation, of which
one row per cluster reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import checkpoint_root

# Scaled components up to this size have squares that add up within a long.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, size: int, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down.

    Vectors of another length, null ones and those with null, non-finite or too large
    components (``LARGEST``) are left out."""
    component = lambda v: F.floor(v.cast("double") * F.lit(float(scale)))
    fits = lambda v: F.coalesce(F.abs(v.cast("double") * F.lit(float(scale))) < LARGEST, F.lit(False)) & ~F.isnan(F.coalesce(v, F.lit(0.0)))
    usable = (F.size("embedding") == size) & F.forall("embedding", fits)
    values = F.transform(F.when(usable, F.col("embedding")), component)
    return vectors.where(usable).select("vec_id", values.cast("array<long>").alias("x"))


def first_centroids(whole: DataFrame, count: int, seed: int) -> list[list[int]]:
    """``count`` vectors (fewer if there are no more) that a hash of their vec_id picks."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = whole.select("x", order.alias("hash")).orderBy("hash", "x").limit(count)
    return [list(row["x"]) for row in chosen.collect()]


def nearest(x: Column, centroids: list[list[int]]) -> Column:
    """Struct of the squared ``distance`` to the nearest centroid and its number, ``cluster``."""
    given = F.array(*[F.array(*[F.lit(v).cast("long") for v in centroid]) for centroid in centroids])

    def reached(centroid: Column, number: Column) -> Column:
        squares = F.zip_with(x, centroid, lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0).cast("long"), lambda total, v: total + v).alias("distance"), number.alias("cluster"))

    return F.array_min(F.transform(given, reached))


def moved(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round: each the mean of its vectors, rounded down; those
    without vectors stay."""
    assigned = whole.select("x", nearest(F.col("x"), centroids)["cluster"].alias("cluster"))
    size = len(centroids[0])
    sums = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(size)])
    after = list(centroids)
    for row in sums.collect():
        after[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return after


def clustered(vectors: DataFrame, size: int, count: int, rounds: int, seed: int = 0) -> DataFrame:
    """Per vector: ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, its sum over
    the cluster (``cluster_inertia``) and over all vectors (``inertia``), and ``centroid_sha256`` of the
    centroid's components joined by commas.

    Ties go to the centroid with the smaller number. Repeated rows count each time. Vectors that
    :func:`whole_vectors` leaves out have no row; without any vector the result is empty."""
    checkpoint_root(vectors.sparkSession)
    whole = whole_vectors(vectors, size).checkpoint()
    centroids = first_centroids(whole, count, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(whole, centroids)
    near = nearest(F.col("x"), centroids or [[0] * size])
    found = whole.select("vec_id", near.alias("near")).select("vec_id", "near.cluster", "near.distance").checkpoint()
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    sums = F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in range(len(names))] or [F.lit(0).cast("long")])
    return found.select(
        "vec_id", "cluster", "distance", F.get(sums, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*[F.lit(x) for x in names or [""]]), F.col("cluster")).alias("centroid_sha256"),
    )
