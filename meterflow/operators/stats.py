"""Whole-series statistics and the statistical detectors (z-score and IQR outliers).

Series statistics are aggregates with map-side partial aggregation, joined back
to the readings on the series key; no window spans a whole series, so a meter
holding a third of all rows is still spread over many tasks. Exact quantiles use
``percentile``, whose buffer is a map from distinct value to count: its size
follows the number of distinct litre values, not the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS
from meterflow.functions.series import join_on
from meterflow.functions.thresholds import exceeds, falls_below, population_std

Z_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5
APPROX_ACCURACY = 1000
"""Sketch accuracy of the approximate quartiles: rank error at most n / 1000."""



def consumption_stats(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mean, exact median and sample standard deviation of each series' volumes."""
    return readings.groupBy(*keys).agg(
        F.avg(F.col("volume_m3")).alias("mean_volume"),
        F.median(F.col("volume_m3")).alias("median_volume"),
        F.stddev_samp(F.col("volume_m3")).alias("std_volume"),
    )


def overall_stats(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Reading count, time range, total, mean, median and largest volume of each series."""
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.sum(F.col("volume_m3")).alias("total_volume"),
        F.avg(F.col("volume_m3")).alias("mean_volume"),
        F.median(F.col("volume_m3")).alias("median_volume"),
        F.max(F.col("volume_m3")).alias("max_volume"),
    )


def series_moments(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Population mean and standard deviation of volume, as the z-score uses them."""
    return readings.groupBy(*keys).agg(
        F.avg(F.col("volume_m3")).alias("series_mean"), population_std(F.col("volume_m3")).alias("series_std")
    )


def with_zscores(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Readings plus ``z_score = |v - mean| / std`` (null where std is 0) and ``is_outlier``."""
    z = F.try_divide(F.abs(F.col("volume_m3") - F.col("series_mean")), F.when(F.col("series_std") > 0, F.col("series_std")))
    joined = join_on(readings, series_moments(readings, keys), keys)
    return joined.withColumn("z_score", z).withColumn(
        "is_outlier", F.coalesce(exceeds(F.col("z_score"), Z_THRESHOLD), F.lit(False))
    )


def zscore_outliers(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Readings more than three population standard deviations from their series mean."""
    return with_zscores(readings, keys).where("is_outlier").drop("series_mean", "series_std", "is_outlier")


def series_with_outliers(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Every reading with a flag for z-score outliers (the time-series chart table)."""
    return with_zscores(readings, keys).drop("series_mean", "series_std", "z_score")


def iqr_fences(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Exact linearly interpolated quartiles and the fences 1.5 IQR beyond them."""
    q = readings.groupBy(*keys).agg(F.percentile(F.col("volume_m3"), [0.25, 0.75]).alias("q"))
    return _fences(q.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")), keys)


def approx_iqr_fences(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (bounded rank error, bounded memory)."""
    q = readings.groupBy(*keys).agg(F.percentile_approx(F.col("volume_m3"), [0.25, 0.75], accuracy).alias("q"))
    return _fences(q.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")), keys)


def _fences(quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        *keys,
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - IQR_MULTIPLIER * iqr).alias("lower_fence"),
        (F.col("q3") + IQR_MULTIPLIER * iqr).alias("upper_fence"),
    )


def with_iqr_flags(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    joined = join_on(readings, iqr_fences(readings, keys), keys)
    outside = falls_below(F.col("volume_m3"), F.col("lower_fence")) | exceeds(F.col("volume_m3"), F.col("upper_fence"))
    return joined.withColumn("is_iqr_outlier", outside)


def iqr_outliers(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Readings strictly outside their series' interquartile fences."""
    return with_iqr_flags(readings, keys).where("is_iqr_outlier")
