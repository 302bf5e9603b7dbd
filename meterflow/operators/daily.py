"""Daily consumption statistics and days far above a meter's usual use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS
from meterflow.functions.series import join_on
from meterflow.functions.thresholds import exceeds

DAY_IQR_MULTIPLIER = 1.5


def daily_stats(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Sum, mean, sample std, max and count of volume per series and written date."""
    return readings.groupBy(*keys, "date").agg(
        F.sum(F.col("volume_m3")).alias("daily_total"),
        F.avg(F.col("volume_m3")).alias("daily_mean"),
        F.stddev_samp(F.col("volume_m3")).alias("daily_std"),
        F.max(F.col("volume_m3")).alias("daily_max"),
        F.count(F.lit(1)).alias("hour_count"),
    )


def daily_totals(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Total volume per series and date (the daily consumption chart table)."""
    return readings.groupBy(*keys, "date").agg(F.sum(F.col("volume_m3")).alias("total_volume"))


def high_consumption_days(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Days whose total exceeds ``p75 + 1.5 * IQR`` of the series' daily totals."""
    days = daily_stats(readings, keys)
    q = days.groupBy(*keys).agg(F.percentile("daily_total", [0.25, 0.75]).alias("q"))
    bound = q.select(
        *keys,
        (F.col("q")[1] + DAY_IQR_MULTIPLIER * (F.col("q")[1] - F.col("q")[0])).alias("threshold"),
    )
    return join_on(days, bound, keys).where(exceeds(F.col("daily_total"), F.col("threshold")))
