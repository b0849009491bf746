"""Column helpers for null, NaN and infinite doubles, and for expensive expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, nanvl, when

# Means of equal values can differ by floating-point error, so a relative deviation this small is treated as zero.
_ROUNDING_TOLERANCE = 1e-13


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def has_variance(mean: Column, stddev: Column) -> Column:
    """Check whether ``stddev`` exceeds the floating-point tolerance relative to ``mean``."""
    return stddev > F.abs(mean) * _ROUNDING_TOLERANCE


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR."""
    return reduce(operator.or_, conditions, lit(False))


def weighted_count_if(condition: Column) -> Column:
    """Build an aggregate that counts rows matching ``condition``, weighted by the ``count`` column."""
    return F.sum(when(condition, col("count")).otherwise(0))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown.

    Spark pushes a filter on a derived column below the projection by inlining the expression, which
    parses every input twice. The output of a single-element generator is evaluated only once.
    """
    return explode(array(value))
