"""K-means clustering of patients by their mean vitals.

A few patients with a failed sensor are extreme outliers, so a single run often converges to a poor local optimum.
MLlib's initialization also depends on partitioning. This module fits many runs at once over all patients. Each
iteration is a single aggregation across all runs, and only the centroids are collected to the driver.
"""

import json
import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from wardlight.models.forest import is_complete
from wardlight.models.scaling import compute_z_scores
from wardlight.schema import MEAN_COLUMNS
from wardlight.workspace import materialize

logger = logging.getLogger(__name__)

# Maps each run id to its centroids.
CentroidsByRun = dict[int, list[list[float]]]
_CENTROIDS_SCHEMA = "array<struct<start: int, centres: array<array<double>>>>"

_SCALED_FEATURES = tuple(f"z_{vital}" for vital in MEAN_COLUMNS)

# A run has converged once every centroid moves less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3

# Profiles closer than this differ only by floating-point error.
_SAME_POINT_TOLERANCE = 1e-9


def cluster_patients(
    readings: DataFrame,
    num_clusters: int = 4,
    num_runs: int = 16,
    max_iterations: int = 300,
    seed: int = 42,
) -> DataFrame:
    """Return each patient's mean vitals, ``cluster_id`` and ``distance`` to the cluster's standardized mean.

    Patients with a missing or non-finite mean are excluded. Fewer than ``num_clusters`` clusters are returned only
    if there are fewer distinct profiles. The run with the lowest sum of squared distances is selected. A warning is
    logged if any run has not converged after ``max_iterations``.
    """
    mean_columns = list(MEAN_COLUMNS.values())
    profiles = materialize(
        readings.groupBy("patient_id")
        .agg(
            *(
                avg(vital).alias(mean_column)
                for vital, mean_column in MEAN_COLUMNS.items()
            )
        )
        .filter(is_complete(mean_columns))
    )
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    points = profiles.withColumns(
        dict(
            zip(_SCALED_FEATURES, compute_z_scores(profiles, mean_columns), strict=True)
        )
    )

    active_runs: CentroidsByRun = {run_id: [] for run_id in range(num_runs)}
    results = {}
    for _ in range(max_iterations):
        runs = _seed_missing_centroids(points, active_runs, num_clusters, seed)
        active_runs = {}
        for run_id, (cost, used_centroids, cluster_means) in _run_lloyd_iteration(
            points, runs, num_clusters
        ).items():
            # Round the cost: its last digits depend on summation order and must not break ties between equal fits.
            results[run_id] = (
                float(f"{cost:.9e}"),
                run_id,
                used_centroids,
                cluster_means,
            )
            if (
                used_centroids != runs[run_id]
                or max(map(math.dist, used_centroids, cluster_means))
                >= _CONVERGENCE_TOLERANCE
            ):
                active_runs[run_id] = cluster_means
        if not active_runs:
            break
    else:
        logger.warning(
            "%d of %d k-means starts had not settled after %d passes",
            len(active_runs),
            num_runs,
            max_iterations,
        )

    _, run_id, centroids, cluster_means = min(results.values())
    cluster_means, centroids = zip(
        *sorted(zip(cluster_means, centroids, strict=True)), strict=True
    )
    assigned = _with_nearest_centroid(points, {run_id: centroids}, num_clusters).select(
        *points.columns, col("nearest").alias("own")
    )
    return _with_nearest_centroid(
        assigned, {run_id: cluster_means}, num_clusters
    ).selectExpr(
        *profiles.columns, "own AS cluster_id", "sqrt(squares[own]) AS distance"
    )


def _with_nearest_centroid(
    points: DataFrame, runs: CentroidsByRun, num_clusters: int
) -> DataFrame:
    """Return one row per point and run (``start``), with the index of the ``nearest`` centroid.

    ``squares`` holds the squared distance to each centroid, and ``least`` is their minimum.
    """
    # Pass the centroids as a single literal so they can change between iterations without triggering codegen.
    centroids_json = json.dumps(
        [{"start": run_id, "centres": centroids} for run_id, centroids in runs.items()]
    )
    squared_distances = (
        " + ".join(
            f"pow({feature} - get(centres, {cluster_id})[{index}], 2)"
            for index, feature in enumerate(_SCALED_FEATURES)
        )
        for cluster_id in range(num_clusters)
    )
    return (
        points.selectExpr(
            "*", f"inline(from_json('{centroids_json}', '{_CENTROIDS_SCHEMA}'))"
        )
        .selectExpr("*", f"array({', '.join(squared_distances)}) AS squares")
        .selectExpr(
            "*",
            "array_min(squares) AS least",
            "int(array_position(squares, least)) - 1 AS nearest",
        )
    )


def _seed_missing_centroids(
    points: DataFrame, runs: CentroidsByRun, num_clusters: int, seed: int
) -> CentroidsByRun:
    """Sample missing centroids weighted by squared distance (k-means++: Arthur and Vassilvitskii, SODA 2007)."""
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed}, start, size(centres), patient_id), 11) + 1) / pow(2, 53)"
    # Weighted sampling: each exponential variable is the minimum with probability proportional to its rate.
    weighted_sample = expr(
        f"min_by(array({', '.join(_SCALED_FEATURES)}), -ln({uniform_sql}) / coalesce(least, 1))"
    )
    runs, pending_ids = dict(runs), list(runs)
    while pending_ids := [
        run_id for run_id in pending_ids if len(runs[run_id]) < num_clusters
    ]:
        candidates = _with_nearest_centroid(
            points, {run_id: runs[run_id] for run_id in pending_ids}, num_clusters
        )
        new_centroids = dict(
            candidates.filter(f"coalesce(least, 1) > {_SAME_POINT_TOLERANCE**2}")
            .groupBy("start")
            .agg(weighted_sample)
            .collect()
        )
        runs |= {
            run_id: [*runs[run_id], centroid]
            for run_id, centroid in new_centroids.items()
        }
        pending_ids = list(new_centroids)
    return runs


def _run_lloyd_iteration(
    points: DataFrame, runs: CentroidsByRun, num_clusters: int
) -> dict[int, tuple[float, list, list]]:
    """Run one Lloyd iteration. Return each run's cost, and the centroids and means of its non-empty clusters."""
    variance_sql = " + ".join(f"var_pop({feature})" for feature in _SCALED_FEATURES)
    means_sql = ", ".join(f"avg({feature})" for feature in _SCALED_FEATURES)
    cluster_stats = (
        _with_nearest_centroid(points, runs, num_clusters)
        .groupBy("start", "nearest")
        .agg(
            expr(f"count(*) * ({variance_sql}) AS cost"),
            expr(f"array({means_sql}) AS mean"),
        )
        .collect()
    )
    stats_by_run = {
        run_id: sorted(row for row in cluster_stats if row.start == run_id)
        for run_id in runs
    }
    return {
        run_id: (
            sum(row.cost for row in stats),
            [runs[run_id][row.nearest] for row in stats],
            [row.mean for row in stats],
        )
        for run_id, stats in stats_by_run.items()
    }
