"""Isolation Forests over window summaries, fitted globally or per group.

Each tree is trained on a few hundred rows sampled from all windows (see `lottery`), and rows are scored in their
partitions. The fitted forest does not depend on row order or partitioning. Splits are uniform between a feature's
minimum and maximum, so feature scaling has no effect and the forest works in the original units.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    expr,
    get,
    isnan,
    lit,
    nanvl,
    percentile,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from wardlight.models.lottery import (
    select_sample_indices,
    is_sample_candidate,
    window_sampling_hash,
)
from wardlight.models.trees import LEAF, Trees
from wardlight.operators.keyed import exact_quantile, null_safe_join, with_join_hint
from wardlight.schema import FEATURES, build_schema
from wardlight.settings import DEFAULT_FOREST_SETTINGS, ForestSettings
from wardlight.sources.parquet import read_or_empty
from wardlight.workspace import (
    Materializer,
    limit_partition_size,
    materialize,
    scratch,
    get_shuffle_partitions,
)

# Maximum number of rows from one group that a single task scores or sorts.
ROWS_PER_TASK = 250_000
# Number of rows converted to NumPy and scored at a time.
_ROWS_PER_CHUNK = 10_000

# Scores lie in [-1, 0), so a histogram with this bucket width has at most 65,536 rows.
_SCORE_BUCKET_WIDTH = 2.0**-16

# A saved forest has one row per node. The last five columns hold forest-level metadata, and score_counts is
# populated only on the first tree's root.
NODE_SCHEMA = build_schema(
    tree_id=IntegerType(),
    depth=IntegerType(),
    position=LongType(),
    size=IntegerType(),
    feature=StringType(),
    split=DoubleType(),
    features=ArrayType(StringType()),
    training_windows=LongType(),
    sample_size=IntegerType(),
    score_cut=DoubleType(),
    score_counts=ArrayType(LongType()),
)
_HEAP_SCHEMA = "position long, size int, feature tinyint, split double"


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Return a non-null boolean column that is true when every feature is finite."""
    return expr(
        " AND ".join(f"(abs({name}) < double('Infinity')) IS TRUE" for name in features)
    )


def _to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def _filter_by_flag(
    rows: pa.Table, flag_column: str, columns: Sequence[str]
) -> pa.Table:
    """Select ``columns`` from the rows where ``flag_column`` is true. Zero-copy if all rows match."""
    return (
        rows.select(columns)
        if pc.all(rows[flag_column]).as_py()
        else rows.select(columns).filter(rows[flag_column])
    )


def _build_trees(
    candidates: pa.Table, tree_ids: np.ndarray, settings: ForestSettings
) -> Trees:
    """Build the given trees from ``candidates``, which must include their samples and may contain duplicates."""
    window_hashes, first_indices = np.unique(
        candidates["draw"].to_numpy(), return_index=True
    )
    sample_indices = select_sample_indices(
        window_hashes, tree_ids, settings.sample_size
    )
    unique_indices, inverse_indices = np.unique(sample_indices, return_inverse=True)
    feature_matrix = _to_feature_matrix(
        candidates.select(FEATURES).take(first_indices[unique_indices]).columns
    )
    return Trees.grow(
        feature_matrix,
        inverse_indices.reshape(sample_indices.shape),
        tree_ids,
        settings.trees,
        settings.seed,
    )


def _to_heap(trees: Trees) -> pa.Table:
    position = np.flatnonzero(trees.size)
    node_arrays = {"size": trees.size, "feature": trees.feature, "split": trees.split}
    return pa.table(
        {
            "position": position,
            **{name: values[position] for name, values in node_arrays.items()},
        }
    )


def _from_heap(heap: pa.Table) -> Trees:
    position, size, feature, split = (column.to_numpy() for column in heap.columns)
    trees = Trees.empty(count=int(position.min()), sample_size=int(size.max()))
    trees.size[position], trees.feature[position], trees.split[position] = (
        size,
        feature,
        split,
    )
    return trees


@dataclass(frozen=True)
class Forest:
    """A fitted Isolation Forest. Its size is bounded by `ForestSettings`, to under a megabyte by default.

    ``score_counts`` is the histogram of training scores, used as the baseline for measuring drift.
    """

    trees: Trees
    training_windows: int
    features: Sequence[str] = FEATURES
    score_cut: float | None = None
    score_counts: Sequence[int] = ()

    def score(self, input_columns: Sequence[Column | str] | None = None) -> Column:
        """Score each row's features, or ``input_columns`` if given. The score is 0.0 unless all inputs are finite."""
        trees = self.trees

        @arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            points = _to_feature_matrix(columns)
            is_finite = np.isfinite(points).all(axis=1)
            scores = np.zeros(len(points))
            scores[is_finite] = trees.scores(points[is_finite])
            return pa.array(scores)

        return isolation_score(*(input_columns or self.features))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as a new Parquet table with `NODE_SCHEMA`."""
        heap = _to_heap(self.trees)
        depth = self.trees.depth_of(heap["position"].to_numpy())
        features = lit(list(self.features))
        is_internal = col("feature") != LEAF
        derived_columns = {
            "tree_id": expr(f"int(shiftright(position, depth) - {self.trees.count})"),
            "feature": get(features, "feature"),
            "split": when(is_internal, col("split")),
            "features": features,
            "training_windows": lit(self.training_windows).cast("long"),
            "sample_size": lit(self.trees.sample_size),
            "score_cut": lit(self.score_cut).cast("double"),
            "score_counts": when(
                col("position") == self.trees.count,
                lit(np.array(self.score_counts, np.int64)),
            ),
        }
        nodes = spark.createDataFrame(heap.append_column("depth", [depth])).coalesce(1)
        nodes.withColumns(derived_columns).select(*NODE_SCHEMA.names).write.parquet(
            path
        )


def load_forest(spark: SparkSession, path: str) -> Forest | None:
    """Load the forest saved at ``path``, or return ``None`` if there is none."""
    nodes = read_or_empty(spark, path, NODE_SCHEMA)
    metadata = nodes.where("tree_id = 0 AND depth = 0").first()
    if metadata is None:
        return None
    heap = nodes.selectExpr(
        "position",
        "size",
        f"coalesce(array_position(features, feature) - 1, {LEAF}) AS feature",
        "coalesce(split, double('Infinity')) AS split",
    )
    trees = _from_heap(heap.toArrow())
    score_counts = tuple(metadata.score_counts or ())
    return Forest(
        trees,
        metadata.training_windows,
        tuple(metadata.features),
        metadata.score_cut,
        score_counts,
    )


def describe_forest(spark: SparkSession, path: str) -> DataFrame:
    """Return the size, depth and root split of each tree saved at ``path``."""
    return (
        read_or_empty(spark, path, NODE_SCHEMA)
        .groupBy("tree_id", "training_windows", "sample_size")
        .agg(
            expr("int(count(*)) AS node_count"),
            expr("int(count_if(feature IS NULL)) AS leaf_count"),
            expr("max(depth) AS max_depth"),
            expr("min_by(feature, depth) AS root_feature"),
            expr("min_by(split, depth) AS root_split"),
        )
    )


def fit_forest(
    summary: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> Forest | None:
    """Fit a forest on the complete windows, or return ``None`` if there are too few. Scans ``summary`` twice."""
    complete_windows = summary.where(is_complete())
    num_windows = complete_windows.count()
    if num_windows < settings.min_rows:
        return None

    def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            candidates = pa.Table.from_batches(batches)
            yield from _to_heap(
                _build_trees(candidates, np.unique(candidates["tree_id"]), settings)
            ).to_batches()

    heap = (
        complete_windows.select(
            window_sampling_hash(settings.seed).alias("draw"), *FEATURES
        )
        .withColumn("tree_id", expr(f"explode(sequence(0L, {settings.trees - 1}L))"))
        .where(is_sample_candidate(col("tree_id"), num_windows, settings.sample_size))
        .repartition("tree_id")
        .mapInArrow(grow_trees, _HEAP_SCHEMA)
    )
    return Forest(_from_heap(heap.toArrow()), num_windows)


def with_anomaly_scores(summary: DataFrame, forest: Forest | None) -> DataFrame:
    """Add ``is_scored`` and ``anomaly_score``. The score is 0.0 for incomplete windows or if there is no forest."""
    if forest is None:
        return summary.withColumns({"is_scored": lit(False), "anomaly_score": lit(0.0)})
    return summary.withColumns(
        {"is_scored": is_complete(forest.features), "anomaly_score": forest.score()}
    )


def with_anomaly_flags(scored: DataFrame, forest: Forest | None) -> DataFrame:
    """Add ``is_ml_anomaly``, which is true when the score is strictly below the forest's threshold."""
    threshold = lit(forest and forest.score_cut)
    return scored.withColumn(
        "is_ml_anomaly", coalesce(col("anomaly_score") < threshold, lit(False))
    )


def fit_and_score(
    summary: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    keep: Materializer = materialize,
) -> tuple[Forest | None, DataFrame]:
    """Return a fitted forest and the scored windows. The threshold is the scores' exact contamination quantile."""
    summary = keep(summary)
    forest = fit_forest(summary, settings)
    if forest is None:
        return None, with_anomaly_scores(summary, None)
    scored = keep(with_anomaly_scores(summary, forest))
    scores = scored.where("is_scored").selectExpr(
        "anomaly_score AS value", "1 AS count"
    )
    if forest.training_windows <= ROWS_PER_TASK:
        threshold = scores.agg(percentile("value", settings.contamination))
    else:
        threshold = exact_quantile(
            scores, [], settings.contamination, _SCORE_BUCKET_WIDTH, keep
        )
    return replace(forest, score_cut=threshold.first()[0]), scored


def detect_anomalies(
    summary: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    keep: Materializer = materialize,
) -> DataFrame:
    """Fit a forest on ``summary`` and add ``is_scored``, ``anomaly_score`` and ``is_ml_anomaly``.

    The flags are relative: roughly the contamination fraction is flagged even if every patient is healthy.
    """
    forest, scored = fit_and_score(summary, settings, keep)
    return with_anomaly_flags(scored, forest)


def detect_anomalies_by_group(
    summary: DataFrame,
    group_keys: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    shard_size: int = ROWS_PER_TASK,
) -> DataFrame:
    """Like `detect_anomalies`, but with a separate forest per group. Supports any number and size of groups.

    A small group's forest is larger than its data, so forests are never shuffled. Each group is split into random
    shards of about ``shard_size`` rows, the sample candidates are replicated to every shard, and each task builds
    identical trees from them. Only multi-shard groups need a second pass to compute their threshold.
    """
    with limit_partition_size(summary.sparkSession), scratch(
        summary.sparkSession
    ) as keep:
        return materialize(
            _detect_in_shards(keep(summary), group_keys, settings, shard_size, keep)
        )


def _detect_in_shards(
    summary: DataFrame,
    group_keys: Sequence[str],
    settings: ForestSettings,
    shard_size: int,
    keep: Materializer,
) -> DataFrame:
    group_sizes = keep(
        summary.groupBy(*group_keys).agg(count_if(is_complete()).alias("group_size"))
    )
    summary_with_sizes = null_safe_join(
        summary, with_join_hint(group_sizes), group_keys
    )
    is_scored = is_complete() & (col("group_size") >= settings.min_rows)
    columns = summary.columns
    schema = build_schema(summary.schema, anomaly_score=DoubleType(), cut=DoubleType())
    arrow_schema = to_arrow_schema(schema)

    def score_shard(rows: pa.Table) -> pa.Table:
        trees = _build_trees(
            _filter_by_flag(rows, "is_candidate", ["draw", *FEATURES]),
            np.arange(settings.trees),
            settings,
        )
        assigned_rows = _filter_by_flag(rows, "is_own", columns)
        batches = assigned_rows.select(FEATURES).to_batches(_ROWS_PER_CHUNK)
        scores = np.concatenate(
            [
                np.empty(0),
                *(trees.scores(_to_feature_matrix(batch.columns)) for batch in batches),
            ]
        )
        is_whole_group = len(scores) == rows["group_size"][0].as_py()
        threshold = (
            np.quantile(scores, settings.contamination) if is_whole_group else np.nan
        )
        return pa.table(
            [*assigned_rows.columns, scores, np.full(len(scores), threshold)],
            schema=arrow_schema,
        )

    total_rows, max_group_size = (
        group_sizes.agg(F.sum("group_size"), F.max("group_size")).fillna(0).first()
    )
    # Building trees is expensive relative to the input size, so set the partition count instead of relying on AQE.
    num_partitions = max(
        get_shuffle_partitions(summary.sparkSession), math.ceil(total_rows / shard_size)
    )
    is_candidate = (col("group_size") <= shard_size) | exists(
        expr(f"sequence(0, {settings.trees - 1})"),
        lambda tree_id: is_sample_candidate(
            tree_id, col("group_size"), settings.sample_size
        ),
    )
    target_shards_sql = (
        f"if(is_candidate, sequence(0, (group_size - 1) div {shard_size}), array(home))"
    )
    scored = (
        summary_with_sizes.where(is_scored)
        .withColumn("draw", window_sampling_hash(settings.seed))
        .withColumns(
            {
                "is_candidate": is_candidate,
                "home": expr(f"pmod(draw, group_size) div {shard_size}"),
            }
        )
        .withColumn("shard", explode(expr(target_shards_sql)))
        .withColumn("is_own", expr("shard = home"))
        .repartition(num_partitions, *group_keys, "shard")
        .groupBy(*group_keys, "shard")
        .applyInArrow(score_shard, schema)
    )
    if max_group_size > shard_size:
        scored = keep(scored)
        scores = scored.where(isnan("cut")).selectExpr(
            *group_keys, "anomaly_score AS value", "1 AS count"
        )
        thresholds = keep(
            exact_quantile(
                scores, group_keys, settings.contamination, _SCORE_BUCKET_WIDTH, keep
            )
        )
        scored = null_safe_join(
            scored, with_join_hint(thresholds), group_keys, "left"
        ).withColumn("cut", nanvl("cut", "quantile"))
    unscored = with_anomaly_flags(
        with_anomaly_scores(
            summary_with_sizes.where(~is_scored).select(*columns), None
        ),
        None,
    )
    return unscored.unionByName(
        scored.selectExpr(
            *columns,
            "true AS is_scored",
            "anomaly_score",
            "anomaly_score < cut AS is_ml_anomaly",
        )
    )
