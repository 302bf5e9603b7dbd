"""Fleet-wide views: the daily water balance, spellings of meter names, and meters that fell silent."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import DEFAULT_KEYS, UPLINK_TIES
from meterflow.operators.ordered import flow_period_members
from meterflow.plans.fleet import fleet_readings
from meterflow.plans.windows import LOOKBACK_DAYS
from meterflow.sources import read_check_requests, read_register_exports, read_report_runs, read_uplinks

K = list(DEFAULT_KEYS)

# the characters that Unicode calls white space
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def water_balance(readings: DataFrame) -> DataFrame:
    """Per date: meters and volume of all metered hours, and of those in continuous-flow periods.

    An hour that a meter reported several times counts once, with its largest volume.
    """
    hour = [*K, "date", "timestamp"]
    flowing = flow_period_members(readings, K, UPLINK_TIES, columns=[*hour, "volume_m3"]).drop("period_id").withColumn("leaks", F.lit(True))
    hours = (
        readings.select(*hour, "volume_m3", F.lit(False).alias("leaks"))
        .union(flowing)
        .groupBy(*hour)
        .agg(F.max("volume_m3").alias("volume"), F.max("leaks").alias("leaks"))
    )
    meters = hours.groupBy("date", *K).agg(
        F.sum("volume").alias("volume"),
        F.sum(F.when(F.col("leaks"), F.col("volume")).otherwise(0.0)).alias("leaked"),
        F.max("leaks").alias("leaks"),
    )
    days = meters.groupBy("date").agg(
        F.count(F.lit(1)).alias("meters"),
        F.sum("volume").alias("total_volume"),
        F.count_if("leaks").alias("leaking_meters"),
        F.sum("leaked").alias("leak_volume"),
    )
    return days.withColumn("leak_pct", F.when(F.col("total_volume") > 0, 100 * F.col("leak_volume") / F.col("total_volume")))


def fleet_daily_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much water the fleet used each day, and how much of it ran without a break."""
    return water_balance(fleet_readings(spark, data_dir))


@F.pandas_udf(T.StringType())
def meter_of(names: pd.Series) -> pd.Series:
    """One spelling for each meter: compatible letters replaced, outer white space cut, upper case."""
    return names.map(lambda name: unicodedata.normalize("NFKC", name).strip(WHITE_SPACE).upper(), na_action="ignore")


def meter_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a meter's name, how many rows use it, and whether the meter ever sent a message."""
    tables = {"uplinks": read_uplinks, "exports": read_register_exports, "requests": read_check_requests}
    named = None
    for table, reader in tables.items():
        rows = reader(spark, data_dir).where("device_name is not null").select("device_name", F.lit(table).alias("table"))
        named = rows if named is None else named.union(rows)
    counts = named.groupBy("device_name").agg(*[F.count_if(F.col("table") == t).alias(t) for t in tables])
    known = F.max(F.col("uplinks") > 0).over(Window.partitionBy("meter"))  # a meter has a few spellings
    return counts.withColumn("meter", meter_of("device_name")).select("device_name", "meter", *tables, known.alias("known"))


def silences(messages: DataFrame, runs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Runs (``run_id``, ``as_of``) and the meters with messages before the run's window but none in it.

    Messages are reduced to the first and last one of each meter and day. Only a pause longer
    than the window can hold a run, so just the days of such pauses meet the runs.
    """
    named = messages.where("device_name is not null and message_date is not null").select("device_name", "message_date")
    daily = named.groupBy("device_name", F.to_date("message_date").alias("day")).agg(
        F.min("message_date").alias("first"), F.max("message_date").alias("last")
    )
    meters = daily.withColumn("meter", meter_of("device_name")).groupBy("meter", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pauses = meters.select("meter", "last", F.lead("first").over(Window.partitionBy("meter").orderBy("day")).alias("next"))
    end = runs.agg(F.max("as_of").alias("end"))  # one row
    final = pauses.join(F.broadcast(end), F.lit(True)).withColumn("until", F.coalesce("next", "end"))
    first_day = F.date_add(F.to_date("last"), days)
    long = final.where(F.to_date("until") >= first_day).withColumn("day", F.explode(F.sequence(first_day, F.to_date("until"))))
    start = F.date_trunc("second", F.col("as_of") - F.make_dt_interval(F.lit(days)))
    silent = (F.col("last") < start) & (F.col("next").isNull() | (F.col("next") > F.col("as_of")))
    return long.join(runs.withColumn("day", F.to_date("as_of")), "day").where(silent).select(
        "run_id", "as_of", "meter", F.col("last").alias("last_message"),
        ((F.unix_micros("as_of") - F.unix_micros("last")) / F.lit(3.6e9)).alias("silent_hours"),
    )


def silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters that drop out of a nightly report because they sent nothing in its seven days."""
    return silences(read_uplinks(spark, data_dir), read_report_runs(spark, data_dir))
