"""Feature standardisation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from wardlight.functions.values import has_variance


def compute_z_scores(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return each feature's z-score over ``df``, using the population standard deviation; 0 if it is constant.

    Statistics are computed in one pass and inlined as literals. MLlib's scaler would use the sample standard deviation.
    """
    stats = df.agg(
        *(
            struct(
                avg(name), stddev_pop(name), has_variance(avg(name), stddev_pop(name))
            )
            for name in features
        )
    ).first()
    return [
        (col(name) - mean) / stddev if is_non_constant else lit(0.0)
        for name, (mean, stddev, is_non_constant) in zip(features, stats, strict=True)
    ]
