"""Known answers of model summaries, detector details, leak checks and fleet-wide views on small made-up series."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from meterflow import DEFAULT_KEYS
from meterflow.plans import coverage, fleet
from meterflow.sources import read_report_runs, read_uplinks
from tests.frames import assert_same_rows

K = list(DEFAULT_KEYS)
START = datetime(2026, 3, 2)  # a Monday
SCHEMA = (
    "uplink_id bigint, pos int, device_name string, message_date timestamp, timestamp timestamp, "
    "volume_m3 double, hour int, day_of_week int, date date"
)


def reading(number: int, device: str | None, hours: int, volume: float):
    t = START + timedelta(hours=hours)
    return (number, 0, device, t, t, volume, t.hour, t.weekday(), t.date())


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_details_of_a_steady_leak_and_a_short_series(spark):
    rows = [reading(i, "leak", i, 0.02) for i in range(168)] + [reading(500 + i, "new", 12 + i, 0.0) for i in range(5)]
    got = {r.device_name: r for r in fleet.detector_details_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    leak, new = got["leak"], got["new"]
    assert tuple(leak.method1_statistical) == (0, "NORMAL")
    assert (leak.method2_nighttime.ratio, leak.method2_nighttime.status) == (1.0, "CRITICAL")
    assert tuple(leak.method3_continuous_flow) == (1, 3.36, "LEAK")
    assert tuple(leak.method5_baseline) == tuple(leak.method6_pattern) == tuple(leak.method7_dbscan) == (0, "NORMAL")
    assert tuple(new.method3_continuous_flow) == (0, 0.0, "NORMAL")
    assert new.method4_isolation_forest is new.method5_baseline is new.method7_dbscan is None


def test_detectors_scan_only_their_columns(spark, small_dir):
    assert "ReadSchema: struct<device_name:string,volume_m3:double,hour:int>" in physical(fleet.hourly_baseline(spark, small_dir))
    assert "day_of_week" not in physical(fleet.zscore_outliers(spark, small_dir))


def test_hourly_summaries_are_never_broadcast(spark, small_dir):
    for job in (fleet.reading_deltas, fleet.rolling_stats):
        plan = physical(job(spark, small_dir))
        assert "SortMergeJoin [__series" in plan and "Broadcast" not in plan


def test_water_balance(spark):
    flow = [reading(i, "a", i, 0.01) for i in range(4)] + [reading(9, "a", 3, 0.03), reading(10, "a", 30, 0.5)]
    rest = [reading(20, None, 0, 0.0), reading(21, "b", 1, 0.05), reading(22, "b", 49, 0.0)]
    got = {r.date.day: tuple(r)[1:] for r in coverage.water_balance(spark.createDataFrame(flow + rest, SCHEMA)).collect()}
    rounded = {d: tuple(None if x is None else round(x, 9) for x in v) for d, v in got.items()}
    assert rounded == {2: (3, 0.11, 1, 0.06, round(100 * 0.06 / 0.11, 9)), 3: (1, 0.5, 0, 0.0, 0.0), 4: (1, 0.0, 0, 0.0, None)}


def test_names_of_one_meter(spark, small_dir):
    names = [" WM-1", "wm-1　", "ＷＭ-1", "WM 1", "", None]
    frame = spark.createDataFrame([(n,) for n in names], "name string").select(coverage.meter_of("name"))
    assert [r[0] for r in frame.collect()] == ["WM-1", "WM-1", "WM-1", "WM 1", "", None]
    found = coverage.meter_name_map(spark, small_dir)
    assert found.agg(F.sum("uplinks")).first()[0] == read_uplinks(spark, small_dir).where("device_name is not null").count()
    assert found.count() == found.select("device_name").distinct().count()


def test_silent_meters_match_a_scan_of_every_run(spark, small_dir):
    messages = read_uplinks(spark, small_dir).where("device_name is not null and message_date is not null")
    sent = messages.select(coverage.meter_of("device_name").alias("meter"), "message_date").toPandas()
    want = []
    for run in read_report_runs(spark, small_dir).toPandas().itertuples():
        start = (run.as_of - pd.Timedelta(days=7)).floor("s")
        before = sent[sent.message_date < start].groupby("meter").message_date.max()
        during = set(sent[(sent.message_date >= start) & (sent.message_date <= run.as_of)].meter)
        want += [(run.run_id, m, t, (run.as_of - t) / pd.Timedelta(hours=1)) for m, t in before.items() if m not in during]
    columns = ["run_id", "meter", "last_message", "silent_hours"]
    got = coverage.silent_meters(spark, small_dir).select(*columns).toPandas()
    assert len(want) > 0
    assert_same_rows(got, pd.DataFrame(want, columns=columns), columns)
