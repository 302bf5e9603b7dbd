"""Verdicts in hindsight, the history of written reports, and the uplink table handed over as CSV."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from meterflow.plans import exports
from meterflow.sources import tables

START = datetime(2026, 3, 2)


def test_uplinks_arrive_through_csv(spark, tmp_path):
    hour = "2026-03-02 05:00:00+01:00 => 0.02 m3"
    rows = [
        (1, ' a"b,\n', START + timedelta(microseconds=7), [hour, None, 'x"y\\z', hour]),
        (2, "", None, []), (3, None, START, None), (4, "NULL", START, ["NULL", "", "a,b", "1\r\n2"]),
    ]
    frame = spark.createDataFrame(rows, "uplink_id bigint, device_name string, message_date timestamp, message_volume_registers array<string>")
    frame.write.parquet(f"{tmp_path}/uplinks.parquet")
    got = sorted(tuple(r) for r in exports.uplink_csv_export(spark, str(tmp_path)).collect())
    texts = ['{"%s",NULL,"x\\"y\\\\z","%s"}' % (hour, hour), "{}", None, '{"NULL","","a,b","1\r\n2"}']
    assert got == [(*row[:3], text, n) for row, text, n in zip(rows, texts, [2, 0, 0, 0], strict=True)]


def test_csv_files_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_ROWS", 10)
    tables.write_csv(spark.range(95).coalesce(1), f"{tmp_path}/rows")
    rows = tables.read_csv(spark, f"{tmp_path}/rows", "id long")
    files = rows.groupBy(F.input_file_name()).count().collect()
    assert len(files) == 10 and max(r["count"] for r in files) == 10
    assert sorted(r.id for r in rows.collect()) == list(range(95))
