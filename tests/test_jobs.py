"""Jobs end to end: streaming restarts, the nightly CSV report, indicator laws, backfills."""

from __future__ import annotations

import glob
import tempfile
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS
from meterflow.plans import fleet
from meterflow.sources.tables import table_path
from tests.frames import assert_same_rows

K = list(DEFAULT_KEYS)


def staged_source(small_dir: str, parts: int = 3):
    """Split the uplink table into ``parts`` files, oldest ids first."""
    table = pq.read_table(table_path(small_dir, "uplinks")).sort_by("uplink_id")
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def test_analyze_returns_every_report_and_rejects_empty_input(spark, small_dir):
    import pytest

    results = fleet.analyze(fleet.decoded_readings(spark, small_dir))
    assert {"verdict", "leak_indicators", "dbscan_labels", "detector_details"} <= set(results)
    verdict = results["verdict"].toPandas()
    direct = fleet.fleet_leak_verdict(spark, small_dir).toPandas()
    cols = list(direct.columns)
    assert_same_rows(verdict[cols], direct, cols)
    with pytest.raises(ValueError):
        fleet.analyze(fleet.decoded_readings(spark, small_dir).limit(0))


def test_export_csv_round_trip_gives_the_same_analysis(spark, small_dir):
    from meterflow.plans import exports
    from meterflow.sources import read_register_exports

    folder = tempfile.mkdtemp(prefix="export-csv-")
    source = read_register_exports(spark, small_dir).drop("row_pos")
    (
        source.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/csv")
    )
    from_csv = exports.export_csv_leak_analysis(spark, f"{folder}/csv").toPandas()
    from_table = exports.export_leak_analysis(spark, small_dir).toPandas()
    cols = list(from_table.columns)
    assert_same_rows(from_csv[cols], from_table, cols)
