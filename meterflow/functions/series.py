"""Helpers for working per series: null-safe joins on the series key.

A series key may be null (a message without device name is its own series), so
joins on the key use null-safe equality. Joins replace ``Window.partitionBy(key)``
over whole series: an aggregate per series joined back keeps partial aggregation
before the shuffle, and adaptive execution can split a hot series across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key column")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def series_list(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series with readings, and its reading count."""
    return readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("readings"))


def dealt_by_series(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows dealt by series to as many tasks as the session shuffles to.

    A series' model takes far longer to fit than its few points to read. Adaptive execution merges
    partitions by their bytes and would leave the fits of a whole fleet to a handful of tasks.
    """
    return points.repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def keep_where(df: DataFrame, condition, columns: Sequence | None = None) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns`` (``(name, column)`` pairs).

    Written as an explode of a zero- or one-element array rather than a filter.
    The optimizer pushes a filter below the projections that compute its
    inputs and repeats their expressions there; for costly expressions (a
    staged decode, array aggregates) that doubles the work, while a generator
    consumes the computed columns as they are.
    """
    if columns is None:
        columns = [(c, F.col(c)) for c in df.columns]
    fields = [c.alias(n) for n, c in columns]
    kept = df.select(F.explode(F.when(condition, F.array(F.struct(*fields))).otherwise(F.array())).alias("__row"))
    return kept.select(*[F.col(f"__row.{n}").alias(n) for n, _ in columns])
