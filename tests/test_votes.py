"""Votes of the detectors on single readings, on a meter whose odd hours are known."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterflow.plans import fleet


def test_votes_on_known_readings(spark):
    start = datetime(2026, 3, 2)
    volume = lambda h: 0.5 if h == 194 else 0.02 if h in (100, 101, 102, 103) else 0.0 if h % 2 else 0.004  # 194 is two o'clock at night
    rows = [(h, 0, "m", start + timedelta(hours=h), volume(h), h % 24, (h // 24) % 7, (start + timedelta(hours=h)).date(), start) for h in range(240)]
    rows += [(1000 + h, 0, None, start + timedelta(hours=h), 0.02, h, 0, start.date(), start) for h in range(5)]
    schema = "uplink_id long, pos int, device_name string, timestamp timestamp, volume_m3 double, hour int, day_of_week int, date date, message_date timestamp"
    got = {r.uplink_id: r for r in fleet.votes_of(fleet.stored(spark.createDataFrame(rows, schema))).collect()}
    assert len(got) == 245
    names = ["statistical", "nighttime", "continuous_flow", "isolation_forest", "baseline", "pattern", "dbscan"]
    assert all(r.votes == sum(bool(r[n]) for n in names) for r in got.values())
    assert (got[194].statistical, got[194].nighttime, got[194].continuous_flow, got[194].baseline) == (True, True, False, True)
    assert [h for h, r in got.items() if r.continuous_flow and h < 1000] and all(got[h].continuous_flow == (h in (100, 101, 102, 103)) for h in range(240))
    assert all((r.isolation_forest, r.baseline, r.dbscan, r.continuous_flow) == (None, None, None, True) for h, r in got.items() if h >= 1000)
    assert sum(bool(r.isolation_forest) for r in got.values()) <= 24
