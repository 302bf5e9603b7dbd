"""From uplink messages and text exports to hourly readings, with data-quality tables.

Decoding is a narrow transformation (``posexplode`` plus built-in expressions):
no shuffle, and it scales with the number of messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS
from meterflow.functions.series import keep_where
from meterflow.functions.decode import (
    export_message_time,
    parse_stages,
    quoted_entries,
    quoted_instant,
    quoted_volume,
    wall_fields,
)

READING_COLUMNS = [
    "uplink_id",
    "pos",
    "device_name",
    "message_date",
    "timestamp",
    "volume_m3",
    "hour",
    "day_of_week",
    "date",
]


def register_entries(uplinks: DataFrame) -> DataFrame:
    """Every element of every register list with its decode (null or empty lists give nothing)."""
    exploded = uplinks.select(
        "uplink_id",
        "device_name",
        "message_date",
        F.posexplode("message_volume_registers").alias("pos", "entry"),
    )
    return parse_stages(exploded)


def hourly_readings(uplinks: DataFrame) -> DataFrame:
    """One reading per decodable register entry; repeats of hours and messages all stay."""
    entries = register_entries(uplinks)
    wall = wall_fields(F.col("clock"))
    columns = [
        ("uplink_id", F.col("uplink_id")),
        ("pos", F.col("pos").cast("int")),
        ("device_name", F.col("device_name")),
        ("message_date", F.col("message_date")),
        ("timestamp", F.col("timestamp")),
        ("volume_m3", F.col("volume_m3")),
        ("hour", wall["hour"]),
        ("day_of_week", wall["day_of_week"]),
        ("date", wall["date"]),
    ]
    return keep_where(entries, F.col("reason").isNull(), columns)


def register_decode_rejects(uplinks: DataFrame) -> DataFrame:
    """Register entries that do not decode, with the reason, for tracing bad firmware."""
    columns = [
        ("uplink_id", F.col("uplink_id")),
        ("pos", F.col("pos").cast("int")),
        ("device_name", F.col("device_name")),
        ("entry", F.col("entry")),
        ("reason", F.col("reason")),
    ]
    return keep_where(register_entries(uplinks), F.col("reason").isNotNull(), columns)


def uplink_quality(uplinks: DataFrame) -> DataFrame:
    """Per message: registers carried, decoded and rejected, and the time range covered.

    Entries are exploded (keeping messages without registers) and decoded in
    stages, then counted per message; a message's rows sit in one partition, so
    partial aggregation reduces them to one row before the shuffle.
    """
    exploded = uplinks.select(
        "uplink_id",
        "device_name",
        "message_date",
        F.col("message_volume_registers").isNotNull().alias("has_registers"),
        F.posexplode_outer("message_volume_registers").alias("pos", "entry"),
    )
    parsed = parse_stages(exploded)
    is_entry = F.col("pos").isNotNull()
    ok = is_entry & F.col("reason").isNull()
    per_message = parsed.groupBy("uplink_id").agg(
        F.first("device_name").alias("device_name"),
        F.first("message_date").alias("message_date"),
        F.first("has_registers").alias("has_registers"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(ok).alias("decoded"),
        F.min(F.when(ok, F.col("timestamp"))).alias("first_reading"),
        F.max(F.when(ok, F.col("timestamp"))).alias("last_reading"),
    )
    return per_message.select(
        "uplink_id",
        "device_name",
        "message_date",
        "has_registers",
        F.col("entries").cast("int").alias("entries"),
        F.col("decoded").cast("int").alias("decoded"),
        (F.col("entries") - F.col("decoded")).cast("int").alias("rejected"),
        "first_reading",
        "last_reading",
        ((F.unix_micros("message_date") - F.unix_micros("last_reading")) / F.lit(3.6e9)).alias("delay_hours"),
    )


def duplicate_register_hours(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Instants a series reported more than once, and whether the copies agree."""
    return (
        readings.groupBy(*keys, "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("uplink_id").alias("messages"),
            F.min("volume_m3").alias("min_volume"),
            F.max("volume_m3").alias("max_volume"),
        )
        .where(F.col("copies") >= 2)
    )


FOREST_MIN_READINGS = 10
DBSCAN_MIN_READINGS = 20
BASELINE_MIN_READINGS = 24


def detector_eligibility(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Which detectors have enough readings to run for each series."""
    n = F.col("readings")
    return (
        readings.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("readings"))
        .select(
            *keys,
            "readings",
            (n >= FOREST_MIN_READINGS).alias("forest_eligible"),
            (n >= DBSCAN_MIN_READINGS).alias("dbscan_eligible"),
            (n >= BASELINE_MIN_READINGS).alias("baseline_eligible"),
        )
    )


def export_readings(exports: DataFrame) -> DataFrame:
    """Hourly readings of a text export: only well-formed quoted entries with an offset.

    Keeps ``row_pos`` (the row's position in the export) for ordering ties.
    """
    exploded = exports.select(
        "device_name",
        export_message_time(F.col("message_date")).alias("message_date"),
        "row_pos",
        F.posexplode(quoted_entries(F.col("message_volume_registers"))).alias("pos", "m"),
    )
    with_values = exploded.select(
        "*",
        quoted_instant(F.col("m.clock")).alias("timestamp"),
        quoted_volume(F.col("m.volume_text")).alias("volume_m3"),
    ).where(F.col("timestamp").isNotNull() & F.col("volume_m3").isNotNull())
    wall = wall_fields(F.col("m.clock"))
    return with_values.select(
        "device_name",
        "message_date",
        "row_pos",
        F.col("pos").cast("int").alias("pos"),
        "timestamp",
        "volume_m3",
        wall["hour"].alias("hour"),
        wall["day_of_week"].alias("day_of_week"),
        wall["date"].alias("date"),
    )


def readable_entries(registers: Column) -> Column:
    """How many readings an export's register text holds."""
    matches = F.filter(
        quoted_entries(registers),
        lambda m: quoted_instant(m["clock"]).isNotNull() & quoted_volume(m["volume_text"]).isNotNull(),
    )
    return F.coalesce(F.size(matches), F.lit(0)).cast("int")


def register_text(registers: Column) -> Column:
    """A register list as an export writes it: quoted entries in braces, with backslashes before quotes and backslashes."""
    quoted = F.transform(registers, lambda e: F.concat(F.lit('"'), F.regexp_replace(e, r'(["\\])', r"\\$1"), F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(quoted, ",", "NULL"), F.lit("}"))


def typed_exports(exports: DataFrame) -> DataFrame:
    """The export with a parsed message time; a bad time becomes null instead of failing the read."""
    return exports.select(
        "device_name",
        export_message_time(F.col("message_date")).alias("message_date"),
        F.col("message_date").alias("message_date_text"),
        "message_volume_registers",
        readable_entries(F.col("message_volume_registers")).alias("entries"),
    )
