"""The command-line path: analyse a text export of meter messages.

The export stores every column as text; register lists are array literals of
quoted entries, of which only well-formed ones with an offset are decoded.
Readings that share a timestamp are ordered by their row's position in the
export, then by entry position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS, EXPORT_TIES
from meterflow.operators import readings as rd
from meterflow.operators import risk as rk
from meterflow.plans.fleet import INDICATOR_COLUMNS, VERDICT_COLUMNS, indicators_of
from meterflow.session import new_run_folder, stored
from meterflow.sources import read_export_csv, read_register_exports, read_uplinks
from meterflow.sources.tables import read_csv, write_csv

K = list(DEFAULT_KEYS)


def typed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.typed_exports(read_register_exports(spark, data_dir))


def export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.export_readings(read_register_exports(spark, data_dir)).select(
        "device_name", "message_date", "pos", "timestamp", "volume_m3", "hour", "day_of_week", "date"
    )


def analyse_export(exports: DataFrame) -> DataFrame:
    """Verdict and report risk level of every meter in an export (with ``row_pos``)."""
    inputs = rk.verdict_inputs(stored(rd.export_readings(exports)), K, EXPORT_TIES)
    scored = rk.risk_assessment(rk.score_verdict(inputs, K), K)
    return scored.select(*K, *VERDICT_COLUMNS, "report_score", "risk_level")


def export_leak_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each meter of the export table with verdict and report risk level."""
    return analyse_export(read_register_exports(spark, data_dir))


def export_csv_leak_analysis(spark: SparkSession, csv_path: str) -> DataFrame:
    """The same analysis read straight from an export CSV file with a header."""
    return analyse_export(read_export_csv(spark, csv_path))


def export_leak_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leak indicator report computed from the text export."""
    readings = stored(rd.export_readings(read_register_exports(spark, data_dir)))
    return indicators_of(readings, K, EXPORT_TIES).select(*INDICATOR_COLUMNS)


def uplink_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the uplink table over as CSV files in the form of a text export, and show what arrives.

    The rows come from the written files; ``decoded`` counts the readings that the text form keeps.
    """
    folder = new_run_folder(spark, "uplink_csv_export")
    registers = F.col("message_volume_registers")
    write_csv(read_uplinks(spark, data_dir).withColumn("message_volume_registers", rd.register_text(registers)), folder)
    schema = "uplink_id bigint, device_name string, message_date timestamp, message_volume_registers string"
    return read_csv(spark, folder, schema).withColumn("decoded", rd.readable_entries(registers))
