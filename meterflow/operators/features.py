"""The feature space of both anomaly models: standardised volume, hour and weekday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS
from meterflow.functions.series import join_on
from meterflow.functions.thresholds import population_std

FEATURES = (("volume_m3", "volume_z"), ("hour", "hour_z"), ("day_of_week", "weekday_z"))


def _standard(x: Column, mean: Column, std: Column) -> Column:
    """``(x - mean) / std`` with the population std; 0 where that std is 0."""
    return F.when(std > 0, (x - mean) / std).otherwise(F.lit(0.0))


def standardize_features(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Readings plus ``volume_z``, ``hour_z`` and ``weekday_z``, standardised within each series.

    Means and deviations are one aggregate per series joined back, so no task
    has to hold a whole series.
    """
    aggs = []
    for src, dst in FEATURES:
        aggs += [F.avg(F.col(src).cast("double")).alias(f"__m_{dst}"), population_std(F.col(src).cast("double")).alias(f"__s_{dst}")]
    moments = readings.groupBy(*keys).agg(*aggs)
    joined = join_on(readings, moments, keys)
    out = joined
    for src, dst in FEATURES:
        out = out.withColumn(dst, _standard(F.col(src).cast("double"), F.col(f"__m_{dst}"), F.col(f"__s_{dst}")))
    return out.drop(*[f"__{p}_{dst}" for _, dst in FEATURES for p in ("m", "s")])

