"""K-means clustering of clients by label mix, with fixed initial centroids.

MLlib's k-means does not accept initial centroids, and here they define what each cluster means.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from tallyweir.functions.labels import LABELS
from tallyweir.session import materialize

# (by3, by5, by15) shares for a default producer, one stuck on each label, and one with no matches.
INITIAL_CENTROIDS = (
    (4 / 15, 2 / 15, 1 / 15),
    (1, 0, 0),
    (0, 1, 0),
    (0, 0, 1),
    (0, 0, 0),
)

# Squared distances within this tolerance are ties, resolved to the lowest-numbered centroid.
_TIE_TOLERANCE = 1e-12
# Centroid movement below this tolerance is floating-point rounding error.
_CONVERGENCE_TOLERANCE = 1e-15


def cluster_clients(
    label_counts: DataFrame,
    initial_centroids: Sequence[Sequence[float]] = INITIAL_CENTROIDS,
    max_iterations: int = 20,
) -> DataFrame:
    """Return each client's ``cluster_no`` and final centroid, given ``compute_label_mix`` counts.

    Each iteration runs one aggregation over the clients and collects one row per centroid.
    """
    total_count = sum(col(name) for name in (*LABELS, "unmatched"))
    points = materialize(
        label_counts.select(
            "client_name", *((col(n) / total_count).alias(n) for n in LABELS)
        )
    )
    means = [avg(label) for label in LABELS]

    centroids = new_centroids = np.array(initial_centroids, dtype=float)
    for _ in range(max_iterations):
        centroids, new_centroids = new_centroids, new_centroids.copy()
        clusters = _assign_clusters(points, centroids).groupBy("cluster_no").agg(*means)
        for cluster_no, *mean in clusters.collect():
            new_centroids[cluster_no] = mean
        if np.abs(new_centroids - centroids).max() < _CONVERGENCE_TOLERANCE:
            break

    centroid_cols = (
        lit(new_centroids[:, axis].copy())[col("cluster_no")].alias(f"centre_{label}")
        for axis, label in enumerate(LABELS)
    )
    return _assign_clusters(points, centroids).select(
        "client_name", "cluster_no", *centroid_cols
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_no`` of each point's nearest centroid.

    Centroids are passed as a single array literal so every iteration reuses the same generated code.
    """

    def squared_distance_sql(cluster_no: int) -> str:
        deltas = (
            f"({label} - centres[{index}])"
            for index, label in enumerate(LABELS, cluster_no * len(LABELS))
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    cluster_ids = range(len(centroids))
    cases = (
        f"WHEN away[{n}] <= array_min(away) + {_TIE_TOLERANCE} THEN {n}"
        for n in cluster_ids
    )
    return (
        points.withColumn("centres", lit(centroids.ravel()))
        .withColumn(
            "away", expr(f"array({', '.join(map(squared_distance_sql, cluster_ids))})")
        )
        .withColumn("cluster_no", expr(f"CASE {' '.join(cases)} END"))
    )
