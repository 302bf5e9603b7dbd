"""Ordered operators that scan even parts equal a plain sequential scan of each series.

Inputs are random and made up for the test, with many copies of the same hour,
mixed high and low volumes, equal tie values and null message dates. Parts are
kept apart, so that they cut series, hours and flow runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow import UPLINK_TIES
from meterflow.operators import ordered

K = ["device_name"]
SCHEMA = (
    "uplink_id bigint, pos int, device_name string, message_date timestamp, timestamp timestamp, "
    "volume_m3 double, hour int, day_of_week int, date date"
)


@pytest.fixture(autouse=True)
def many_parts(spark):
    """Small inputs would otherwise share one part."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_readings(seed: int, n: int = 160):
    rng = np.random.default_rng(seed)
    base = datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        ts = base + timedelta(hours=int(rng.choice([0, 1, 2, 3, 5, 6, 9, 10, 11])))
        md = None if rng.random() < 0.1 else base + timedelta(hours=int(rng.integers(0, 40)))
        v = float(rng.choice([0.0, 0.003, 0.005, 0.006, 0.02]))
        device = [None, "a", "b"][int(rng.integers(0, 3))]
        rows.append((int(rng.integers(0, 30)), i, device, md, ts, v, ts.hour, ts.weekday(), ts.date()))
    return rows


def ordered_groups(rows):
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    df["md_key"] = df.message_date.map(lambda t: (0, datetime.min) if t is None or pd.isna(t) else (1, t))
    df["dev_key"] = df.device_name.fillna("\x00")
    df = df.sort_values(["dev_key", "timestamp", "md_key", "uplink_id", "pos"], kind="stable")
    return df.groupby("dev_key", sort=False)


def brute_members(rows, threshold=0.005, gap=2.0, min_len=3):
    out = {}
    for _, g in ordered_groups(rows):
        run, period, prev = [], 0, None
        runs = []
        for r in g.itertuples():
            high = r.volume_m3 > threshold
            joined = high and prev is not None and prev[1] and (r.timestamp - prev[0]).total_seconds() <= gap * 3600
            if not joined and run:
                runs.append(run)
                run = []
            if high:
                run.append((r.uplink_id, r.pos))
            prev = (r.timestamp, high)
        if run:
            runs.append(run)
        for members in runs:
            if len(members) >= min_len:
                period += 1
                for m in members:
                    out[m] = period
    return out


def brute_rolling(rows, window=6, include_current=True):
    out = {}
    for _, g in ordered_groups(rows):
        vals = g.volume_m3.tolist()
        for i, r in enumerate(g.itertuples()):
            end = i + 1 if include_current else i
            frame = np.array(vals[max(0, end - window) : end])
            std = float(np.std(frame, ddof=1)) if len(frame) > 1 else None
            out[(r.uplink_id, r.pos)] = (float(frame.mean()) if len(frame) else None, std)
    return out


def brute_deltas(rows):
    out = {}
    for _, g in ordered_groups(rows):
        prev = None
        for r in g.itertuples():
            if prev is None:
                out[(r.uplink_id, r.pos)] = (None, None)
            else:
                out[(r.uplink_id, r.pos)] = ((r.timestamp - prev[0]).total_seconds() / 3600, r.volume_m3 - prev[1])
            prev = (r.timestamp, r.volume_m3)
    return out


@pytest.mark.parametrize("seed", range(6))
def test_flow_members_match_sequential_scan(spark, seed):
    rows = random_readings(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.uplink_id, r.pos): r.period_id for r in ordered.flow_period_members(df, K, UPLINK_TIES).collect()}
    assert got == brute_members(rows)


@pytest.mark.parametrize("seed", range(6))
def test_rolling_and_deltas_match_sequential_scan(spark, seed):
    rows = random_readings(100 + seed)
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_rolling(rows)
    for r in ordered.rolling_stats(df, K, UPLINK_TIES).collect():
        mean, std = want[(r.uplink_id, r.pos)]
        assert abs(r.rolling_mean - mean) < 1e-12
        assert (r.rolling_std is None) == (std is None)
        if std is not None:
            assert abs(r.rolling_std - std) < 1e-12
    deltas = brute_deltas(rows)
    for r in ordered.reading_deltas(df, K, UPLINK_TIES).collect():
        hours, dv = deltas[(r.uplink_id, r.pos)]
        assert (r.time_diff_hours is None) == (hours is None)
        if hours is not None:
            assert abs(r.time_diff_hours - hours) < 1e-12 and abs(r.volume_diff - dv) < 1e-12


@pytest.mark.parametrize("window", [1, 2, 6, 40])
def test_rolling_over_earlier_readings_only(spark, window):
    rows = random_readings(window)
    want = brute_rolling(rows, window, include_current=False)
    for r in ordered.rolling_stats(spark.createDataFrame(rows, SCHEMA), K, UPLINK_TIES, window, include_current=False).collect():
        assert (r.rolling_mean, r.rolling_std) == pytest.approx(want[(r.uplink_id, r.pos)], abs=1e-12)


def test_default_window_fires_without_the_current_reading(spark):
    base = datetime(2026, 3, 2)
    volumes = [0.01, 0.012, 0.011, 0.01, 0.012, 0.011, 0.5, 0.01]
    rows = [(i, 0, "a", base, base + timedelta(hours=i), v, i, 0, base.date()) for i, v in enumerate(volumes)]
    readings = spark.createDataFrame(rows, SCHEMA)
    assert ordered.rolling_spikes(readings).count() == 0
    assert [r.uplink_id for r in ordered.rolling_spikes(readings, include_current=False).collect()] == [6]


def test_a_series_with_one_hour_spreads_over_all_tasks(spark):
    base = datetime(2026, 3, 2)
    rng = np.random.default_rng(5)
    rows = [(i, 0, "a", base, base, float(rng.choice([0.0, 0.02, 0.03, 0.04, 0.05])), 0, 0, base.date()) for i in range(4000)]
    readings = spark.createDataFrame(rows, SCHEMA)
    placed = ordered.in_parts(readings, ["device_name", "timestamp", *UPLINK_TIES])
    sizes = [r["count"] for r in placed.groupBy(ordered.part_of(placed["__place"])).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    got = {(r.uplink_id, r.pos): r.period_id for r in ordered.flow_period_members(readings, K, UPLINK_TIES).collect()}
    assert got == brute_members(rows) and len(got) > 2000


def test_numbered_log(spark):
    rows = random_readings(9)
    order = ["timestamp", *UPLINK_TIES]
    log = ordered.numbered_log(spark.createDataFrame(rows, SCHEMA), order).collect()
    assert [r.position for r in log] == list(range(len(rows)))
    key = lambda r: (r[4], r[3] is not None, r[3] or r[4], r[0], r[1])
    assert [(r.uplink_id, r.pos) for r in log] == [(r[0], r[1]) for r in sorted(rows, key=key)]
    assert ordered.numbered_log(spark.createDataFrame([], SCHEMA), order).count() == 0


def test_long_series_are_windowed_in_bounded_parts(spark, monkeypatch):
    # Readings are made up for the test: one meter flows without a break.
    monkeypatch.setattr(ordered, "PART_ROWS", 64)
    rows = spark.range(0, 1000, 1, 2).selectExpr(
        "id uplink_id", "0 pos", "'m' device_name", "timestamp_seconds(id * 3600) message_date", "timestamp_seconds(id * 3600) timestamp", "0.02D volume_m3"
    )
    parts, _ = ordered.flow_pieces(rows, ["device_name"], UPLINK_TIES)
    assert max(r["count"] for r in parts.groupBy("__series", "__part").count().collect()) <= 64
    (period,) = ordered.flow_period_summaries(rows, ["device_name"], UPLINK_TIES).collect()
    assert period.duration_hours == 1000 and period.period_id == 1
    assert ordered.flow_period_members(rows, ["device_name"], UPLINK_TIES).count() == 1000


def test_flow_pieces_are_found_without_shuffling_sorted_readings_again(spark):
    rows, _ = ordered.flow_pieces(spark.createDataFrame(random_readings(4), SCHEMA), K, UPLINK_TIES)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_flow_totals_store_no_more_than_the_pieces(spark):
    readings = spark.createDataFrame(random_readings(4), SCHEMA)
    rows, pieces = ordered.flow_pieces(readings, K, UPLINK_TIES, keep=["__series"], returned="none")
    assert rows.count() == pieces.count() < readings.count()


def test_flow_members_carry_only_the_columns_asked_for(spark):
    readings = spark.createDataFrame(random_readings(4), SCHEMA)
    members = ordered.flow_period_members(readings, K, UPLINK_TIES, columns=["pos", "device_name"])
    whole = ordered.flow_period_members(readings, K, UPLINK_TIES).select("pos", "device_name", "period_id")
    assert members.columns == whole.columns and sorted(members.collect(), key=str) == sorted(whole.collect(), key=str)


def test_runs_of_short_series_are_numbered_after_one_shuffle(spark):
    readings = spark.createDataFrame(random_readings(5), SCHEMA)
    runs = [
        ordered.flow_pieces(readings, K, UPLINK_TIES, short_series=short)[1].groupBy("__series", "__run").agg(F.sum("__n").alias("n"))
        for short in (True, False)
    ]
    assert runs[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(runs[0].collect(), key=str) == sorted(runs[1].collect(), key=str)
