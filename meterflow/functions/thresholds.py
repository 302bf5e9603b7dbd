"""Threshold tests with a tolerance.

Volumes are whole litres, so many computed values (percentages, fences, sums)
land exactly on a threshold, where floating-point noise would decide the result.
A computed value within ``TOLERANCE`` of its threshold never passes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def exceeds(value: Column, bound: Column | float, tol: float = TOLERANCE) -> Column:
    """``value > bound`` that is false within ``tol`` of the bound (null if either is null)."""
    return (value - bound) > tol


def falls_below(value: Column, bound: Column | float, tol: float = TOLERANCE) -> Column:
    """``value < bound`` that is false within ``tol`` of the bound (null if either is null)."""
    return (bound - value) > tol


def population_std(value: Column) -> Column:
    """Aggregate: population standard deviation, exactly 0 where all values are equal.

    Merging partial aggregates can leave a tiny remainder for equal values, which would turn a
    steady flow into outliers.
    """
    return F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(F.stddev_pop(value))
