"""Hand-built boundary cases for decoding, thresholds, runs and scores.

All meter names, times and volumes here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterflow import UPLINK_TIES
from meterflow.operators import flow, night, ordered, readings, stats
from meterflow.sources.tables import UPLINK_SCHEMA

T = "2025-12-03 16:00:00"


def uplinks(spark, registers, device="m1", when=datetime(2025, 12, 3, 18)):
    return spark.createDataFrame([(1, device, when, registers)], UPLINK_SCHEMA)


@pytest.mark.parametrize(
    "entry,volume,utc_hour,hour",
    [
        (f"{T}+00:00 => 0.012 m3", 0.012, 16, 16),
        (f"{T}+00:00 => -0.5 m3", -0.5, 16, 16),
        (f"{T}+00:00 => 1e-3 m3", 0.001, 16, 16),
        (f"{T}+00:00 => 0.5", 0.5, 16, 16),
        (f"{T} => 0.5 m3", 0.5, 16, 16),
        (f"{T}-05:00 => 0.5 m3", 0.5, 21, 16),
        (f"{T}+01:00 => 0.5 m3", 0.5, 15, 16),
        (f"  {T}+00:00   =>   0.5 m3 ", 0.5, 16, 16),
    ],
)
def test_decodes_array_entries(spark, entry, volume, utc_hour, hour):
    out = readings.hourly_readings(uplinks(spark, [entry])).collect()
    assert len(out) == 1
    row = out[0]
    assert row.volume_m3 == volume
    assert row.hour == hour and row.day_of_week == 2
    assert row.timestamp.astimezone().astimezone(tz=None).hour is not None
    utc = spark.createDataFrame([row]).select(F.hour(F.col("timestamp")).alias("h")).first().h
    assert utc == utc_hour


@pytest.mark.parametrize(
    "entry,reason",
    [
        (f"{T}+00:00 0.5 m3", "no_separator"),
        (None, "no_separator"),
        ("", "no_separator"),
        ("2025-13-03 16:00:00+00:00 => 0.5 m3", "bad_time"),
        ("2025-04-31 16:00:00+00:00 => 0.5 m3", "bad_time"),
        (f"{T}+00:00 => 1.2.3 m3", "bad_volume"),
        (f"{T}+00:00 => nan m3", "bad_volume"),
        (f"{T}+00:00 => inf m3", "bad_volume"),
        (f"{T}+00:00 => 1d m3", "bad_volume"),
        (f"{T}+00:00 => 1e999 m3", "bad_volume"),
    ],
)
def test_rejects_with_reason(spark, entry, reason):
    up = uplinks(spark, [entry])
    assert readings.hourly_readings(up).count() == 0
    rejects = readings.register_decode_rejects(up).collect()
    assert [(r.pos, r.entry, r.reason) for r in rejects] == [(0, entry, reason)]


def test_null_and_empty_lists_give_nothing(spark):
    df = spark.createDataFrame([(1, "m1", None, None), (2, "m1", None, [])], UPLINK_SCHEMA)
    assert readings.hourly_readings(df).count() == 0
    assert readings.register_decode_rejects(df).count() == 0
    q = {r.uplink_id: r for r in readings.uplink_quality(df).collect()}
    assert not q[1].has_registers and q[1].entries == 0
    assert q[2].has_registers and q[2].entries == 0 and q[2].first_reading is None


def test_export_text_takes_only_quoted_entries_with_offset(spark):
    text = '{"%s+00:00 => 0.012 m3","%s => 0.5 m3",NULL,"%s-05:00 => 1.2.3 m3","%s+01:00 => 0.5 m3"}' % (T, T, T, T)
    exports = spark.createDataFrame(
        [(" m1", "2025-12-03 18:00:00+00", text, (("f", 0)))],
        "device_name string, message_date string, message_volume_registers string, row_pos struct<file:string,row:bigint>",
    )
    out = readings.export_readings(exports).orderBy("pos").collect()
    assert [(r.pos, r.volume_m3, r.hour) for r in out] == [(0, 0.012, 16), (2, 0.5, 16)]
    assert out[0].device_name == " m1"
    typed = readings.typed_exports(exports).first()
    assert typed.entries == 2 and typed.message_date is not None


@pytest.mark.parametrize(
    "text,valid",
    [
        ("2026-03-02 01:05:01+00", True),
        ("2026-03-02 01:05:01.421305+00", True),
        ("2026-03-02T01:05:01Z", True),
        ("2026-03-02 01:05:01-05:00", True),
        ("2026-04-31 01:05:01+00", False),
        ("N/A", False),
        ("", False),
        ("2026-03-02 01:05:01", False),
    ],
)
def test_export_message_times(spark, text, valid):
    from meterflow.functions.decode import export_message_time

    value = spark.createDataFrame([(text,)], "t string").select(export_message_time(F.col("t")).alias("v")).first().v
    assert (value is not None) == valid


def hourly(spark, spec, device="m1", start=datetime(2025, 12, 1)):
    """Readings from ``[(hour_offset, litres), ...]``; each gets its own message."""
    rows = []
    for i, (h, litres) in enumerate(spec):
        t = start + timedelta(hours=h)
        rows.append((100 + i, 0, device, t + timedelta(minutes=5), t, litres / 1000.0, t.hour, t.weekday(), t.date()))
    schema = (
        "uplink_id bigint, pos int, device_name string, message_date timestamp, timestamp timestamp, "
        "volume_m3 double, hour int, day_of_week int, date date"
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    "spec,periods,duration",
    [
        ([(0, 6), (1, 6), (2, 6)], 1, 3),
        ([(0, 6), (1, 6)], 0, None),
        ([(0, 6), (1, 5), (2, 6), (3, 6)], 0, None),
        ([(0, 6), (2, 6), (4, 6)], 1, 3),
        ([(0, 6), (1, 6), (4, 6), (5, 6)], 0, None),
        ([(0, 6), (1, 6), (2, 0), (3, 6)], 0, None),
        ([(0, 6), (0, 6), (0, 6)], 1, 3),
    ],
)
def test_flow_period_cases(spark, spec, periods, duration):
    out = flow.flow_periods(hourly(spark, spec), ["device_name"], UPLINK_TIES).collect()
    assert len(out) == periods
    if periods:
        assert out[0].duration_hours == duration


def week_of(spark, volume_at):
    return hourly(spark, [(h, volume_at(h % 24, h) * 1000) for h in range(168)])


def test_quartiles_interpolate(spark):
    r = hourly(spark, [(0, 1000), (1, 2000), (2, 3000), (3, 10000)])
    f = stats.iqr_fences(r).first()
    assert (f.q1, f.q3, f.upper_fence) == (1.75, 4.75, 9.25)
    assert [x.volume_m3 for x in stats.iqr_outliers(r).collect()] == [10.0]


def test_zscore_uses_population_std(spark):
    r = hourly(spark, [(0, 1000)] + [(h, 0) for h in range(1, 11)])
    out = stats.zscore_outliers(r).collect()
    assert len(out) == 1 and abs(out[0].z_score - 3.1622776601683795) < 1e-12


def test_spikes_need_a_longer_window(spark):
    r = hourly(spark, [(h, 0) for h in range(20)] + [(20, 5000)])
    assert ordered.rolling_spikes(r).count() == 0
    assert ordered.rolling_spikes(r, window=12).count() == 1


def test_night_ratio_without_night_rows_is_null_and_without_day_is_zero(spark):
    only_day = night.night_day_ratio(hourly(spark, [(12, 5)])).first()
    assert only_day.ratio is None
    only_night = night.night_day_ratio(hourly(spark, [(1, 5)])).first()
    assert only_night.ratio == 0.0


def test_series_never_merge_across_devices(spark):
    a = hourly(spark, [(0, 6), (1, 6), (2, 6)], device="m1")
    b = hourly(spark, [(0, 6), (1, 6), (2, 6)], device="m2")
    c = hourly(spark, [(0, 6), (1, 6), (2, 6)], device=None)
    out = flow.flow_periods(a.unionByName(b).unionByName(c), ["device_name"], UPLINK_TIES).collect()
    assert sorted((x.device_name or "", x.duration_hours) for x in out) == [("", 3), ("m1", 3), ("m2", 3)]
