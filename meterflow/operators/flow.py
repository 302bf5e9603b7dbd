"""Continuous-flow periods: a meter that never stops is the main sign of a running leak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS, UPLINK_TIES
from meterflow.functions.series import join_on, series_list
from meterflow.operators.ordered import flow_period_summaries, flow_run_totals


def flow_periods(
    readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, ties: Sequence[str] = UPLINK_TIES, **params
) -> DataFrame:
    """Start, end, length in readings (not hours), volume, mean and peak of each period.

    Summarised from per-segment sums and peaks, without joining back to the rows.
    """
    return flow_period_summaries(readings, keys, ties, **params)


def summarize_periods(periods: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series: number of periods, their summed volume (0 if none) and mean length."""
    agg = periods.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("duration_hours").alias("mean_duration"),
    )
    out = join_on(series.select(*keys), agg, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("periods"), F.lit(0)).cast("bigint").alias("periods"),
        F.coalesce(F.col("total_volume"), F.lit(0.0)).alias("total_volume"),
        "mean_duration",
    )


def flow_totals(
    readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, ties: Sequence[str] = UPLINK_TIES, **params
) -> DataFrame:
    """Per series with readings: period count, leaked volume and mean period length."""
    return summarize_periods(flow_run_totals(readings, keys, ties, **params), series_list(readings, keys), keys)
