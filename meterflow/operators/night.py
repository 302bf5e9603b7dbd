"""Night-time consumption: a meter that keeps flowing at night points to a leak.

Night is hours 23 and 0-5 of the meter's written clock (seven hours); a night is
grouped by calendar date, so one date joins its early hours with its own 23:00.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS
from meterflow.functions.thresholds import exceeds

NIGHT_HOURS = (23, 0, 1, 2, 3, 4, 5)
NIGHT_FLOW_THRESHOLD = 0.01
"""m3 per hour above which a night reading is a leak event (ten litres)."""
HIGH_NIGHT_HOURS = 3
"""A night is high when its total exceeds this many hours at the threshold."""



def is_night():
    """True for readings in the seven night hours of the written clock."""
    return F.col("hour").isin(*NIGHT_HOURS)


def day_period(hour=None):
    """``Nighttime`` for the seven night hours, else ``Daytime``."""
    h = F.col("hour") if hour is None else hour
    return F.when(h.isin(*NIGHT_HOURS), F.lit("Nighttime")).otherwise(F.lit("Daytime"))


def night_day_ratio(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Night mean over day mean; 0 without a positive day mean, null without night rows."""
    agg = readings.groupBy(*keys).agg(
        F.count_if(is_night()).alias("night_readings"),
        F.count_if(~is_night()).alias("day_readings"),
        F.avg(F.when(is_night(), F.col("volume_m3"))).alias("night_avg"),
        F.avg(F.when(~is_night(), F.col("volume_m3"))).alias("day_avg"),
    )
    day = F.col("day_avg")
    ratio = F.when(day.isNull() | (day <= 0), F.lit(0.0)).otherwise(F.try_divide(F.col("night_avg"), day))
    return agg.withColumn("ratio", ratio)


def night_flow_readings(readings: DataFrame) -> DataFrame:
    """Night readings above ten litres an hour: the night leak events."""
    return readings.where(is_night() & (F.col("volume_m3") > NIGHT_FLOW_THRESHOLD))


def nightly_totals(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Total and mean night-time volume per series and calendar date."""
    return (
        readings.where(is_night())
        .groupBy(*keys, "date")
        .agg(
            F.sum(F.col("volume_m3")).alias("total_volume"),
            F.avg(F.col("volume_m3")).alias("avg_volume"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .withColumn("hour_count", F.col("record_count"))
    )


def high_consumption_nights(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Dates whose night total exceeds thirty litres (the sum is tested, not each hour)."""
    bound = NIGHT_FLOW_THRESHOLD * HIGH_NIGHT_HOURS
    return nightly_totals(readings, keys).where(exceeds(F.col("total_volume"), F.lit(bound)))


def period_means(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mean hourly volume by night and by day (the night/day bar chart table)."""
    return (
        readings.groupBy(*keys, day_period().alias("period"))
        .agg(F.avg(F.col("volume_m3")).alias("avg_volume"), F.count(F.lit(1)).alias("readings"))
    )
