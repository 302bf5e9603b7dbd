"""Scans of the four meter tables.

Each reader selects only the columns the jobs use, so Parquet scans prune the
rest, and casts to the documented types. The export readers attach ``row_pos``,
the row's position in the export, which orders readings that share a timestamp.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCAN_PARTITIONS_CONF = "meterflow.scan.partitions"

UPLINK_SCHEMA = T.StructType(
    [
        T.StructField("uplink_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("message_date", T.TimestampType()),
        T.StructField("message_volume_registers", T.ArrayType(T.StringType())),
    ]
)

EXPORT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("device_name", T.StringType()),
        T.StructField("message_date", T.StringType()),
        T.StructField("message_volume_registers", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan to as many tasks as ``meterflow.scan.partitions`` says; unset, leave it as stored.

    Decoding registers costs far more per row than reading them, so a table
    stored as a single row group would otherwise decode in one task.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(wanted)) if wanted else df


def read_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uplink messages: one row per message with its packed hourly registers."""
    return spread(spark.read.schema(UPLINK_SCHEMA).parquet(table_path(data_dir, "uplinks")))


def read_check_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "check_requests")).select(
        F.col("request_id").cast("bigint"),
        F.col("device_name").cast("string"),
        F.col("requested_at").cast("timestamp"),
    )


def read_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "report_runs")).select(
        F.col("run_id").cast("bigint"), F.col("as_of").cast("timestamp")
    )


def _file_row_position() -> Column:
    """Position of a row in its export, stable under any split size or file order."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_register_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export stored as a Parquet table: all columns text, plus ``row_pos``."""
    raw = spark.read.schema(EXPORT_TEXT_SCHEMA).parquet(table_path(data_dir, "register_exports"))
    return spread(raw.select(*EXPORT_TEXT_SCHEMA.fieldNames(), _file_row_position().alias("row_pos")))


CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
"""How this library writes and reads CSV: quotes are doubled, and blanks at either end of a text stay."""
CSV_FILE_ROWS = 100_000
"""Most rows of a CSV file. Texts may hold line breaks, so one task must read a whole file."""


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV files that ``write_csv`` wrote; texts may hold line breaks, and an empty text isn't null.

    Spark turns every field equal to ``nullValue`` into null, so that is a text that no file holds.
    """
    reader = spark.read.schema(schema).options(multiLine=True, timestampFormat=CSV_TIME, **CSV_OPTIONS)
    return reader.option("nullValue", uuid.uuid4().hex).csv(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new folder of CSV files that ``read_csv`` gives back unchanged."""
    writer = df.write.mode("errorifexists").options(timestampFormat=CSV_TIME, maxRecordsPerFile=CSV_FILE_ROWS, **CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The text export as a CSV file with a header, all columns as text.

    ``escape='"'`` is required: register fields quote every entry, and with the
    default escape character a doubled quote silently swallows the next entry.
    Blanks around values are kept: a leading blank makes a different meter name.
    CSV has no row index, so ``row_pos`` is the increasing id given at read,
    which follows file order within each file.
    """
    raw = (
        spark.read.schema(EXPORT_TEXT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(
        *EXPORT_TEXT_SCHEMA.fieldNames(),
        F.struct(
            F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")
        ).alias("row_pos"),
    )


def as_utc(moment: datetime) -> datetime:
    """An aware UTC datetime; a naive one is read as local time, as PySpark returns them."""
    return moment.astimezone(timezone.utc)


def lookback_start(as_of: datetime, days: int) -> datetime:
    """Start of the window: ``as_of`` minus ``days``, truncated to the whole second."""
    return (as_utc(as_of) - timedelta(days=days)).replace(microsecond=0)


def lookback_uplinks(uplinks: DataFrame, as_of: datetime, days: int = 7, device: str | None = None) -> DataFrame:
    """Messages with ``as_of - days`` (whole second) <= message_date <= ``as_of``.

    Both bounds are literals, so the filter reaches the Parquet scan as pushed
    filters (row groups outside the window are skipped). ``device`` must match
    exactly: case, blanks and Unicode matter. Null message dates never qualify.
    """
    cond = (F.col("message_date") >= F.lit(lookback_start(as_of, days))) & (
        F.col("message_date") <= F.lit(as_utc(as_of))
    )
    if device is not None:
        cond = cond & (F.col("device_name") == F.lit(device))
    return uplinks.where(cond)
