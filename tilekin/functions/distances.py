"""Norms and distances for array columns of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, sqrt, when, zip_with

DISTANCE_EPSILON = 1e-9


def zero_below(value: Column, epsilon: float) -> Column:
    """Replace magnitudes below `epsilon` with exactly 0 to suppress floating-point error."""
    return when(F.abs(value) < epsilon, 0.0).otherwise(value)


def norm(values: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def euclidean(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance, rounding near-zero values to 0 so that identical tiles tie exactly."""
    return aggregate(
        zip_with(left, right, lambda a, b: a - b),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
        lambda acc: zero_below(sqrt(acc), DISTANCE_EPSILON),
    )
