"""The list of running leaks doesn't depend on how messages arrive; the messages are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterflow import UPLINK_TIES
from meterflow.operators import ordered
from meterflow.operators.readings import hourly_readings
from meterflow.streaming import running
from tests.frames import assert_same_rows

START = datetime(2026, 3, 2)
SCHEMA = "uplink_id bigint, device_name string, message_date timestamp, message_volume_registers array<string>"


def messages(draw):
    """Meters that run without end, with breaks, or not at all, in overlapping messages with ties and without times."""
    chance = {"leak": 1.0, "tap": 0.9, None: 0.8, "dry": 0.0, "": 0.95}
    rows = []
    for i in range(260):
        meter, first = draw.choice(list(chance)), draw.randrange(60)
        volumes = [0.02 if draw.random() < chance[meter] else 0.001 for _ in range(draw.randrange(5))]
        registers = [f"{START + timedelta(hours=first + k):%Y-%m-%d %H:%M:%S}+00:00 => {v} m3" for k, v in enumerate(volumes)]
        rows.append((i, meter, None if draw.random() < 0.1 else START + timedelta(hours=draw.randrange(70)), registers))
    return rows


def expected(readings):
    """The period of each series' last reading, from all readings at once."""
    place = F.struct("timestamp", *UPLINK_TIES)
    members = {(r.uplink_id, r.pos): (r.device_name, r.period_id) for r in ordered.flow_period_members(readings).collect()}
    last = readings.groupBy("device_name").agg(F.max_by(F.struct("uplink_id", "pos"), place).alias("last")).collect()
    running_now = {members[tuple(r["last"])] for r in last if tuple(r["last"]) in members}
    periods = ordered.flow_period_summaries(readings).toPandas()
    chosen = [(None if d != d else d, p) in running_now for d, p in zip(periods.device_name, periods.period_id, strict=True)]
    names = {"start_time": "since", "end_time": "latest", "duration_hours": "readings", "total_volume": "volume"}
    return periods[chosen].rename(columns=names)


def test_arrival_and_restarts_change_nothing(spark, tmp_path):
    draw = random.Random(4)
    rows = messages(draw)
    draw.shuffle(rows)
    source, folder = f"{tmp_path}/in", f"{tmp_path}/out"
    for part in range(4):
        spark.createDataFrame(rows[part::4], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if part:  # two files wait for the first start, then one for each restart
            running.follow_running_leaks(spark, source, folder, max_files_per_trigger=1)
            sent = hourly_readings(spark.read.schema(SCHEMA).parquet(source))
            got = running.running_leaks(spark, folder).toPandas()
            assert len(got)
            assert_same_rows(got, expected(sent), ["device_name", "since", "latest", "readings", "volume"])


def test_a_late_low_reading_ends_the_flow(spark):
    hours = [(i, 0, "a", START, START + timedelta(hours=i), 0.02) for i in range(6)]
    schema = "uplink_id bigint, pos int, device_name string, message_date timestamp, timestamp timestamp, volume_m3 double"
    flow = lambda rows: [(r.since, r.readings) for r in running.running_flow(spark.createDataFrame(rows, schema)).collect()]
    assert flow(hours) == [(START, 6)]
    late = lambda hour: (9, 0, "a", START, START + timedelta(hours=hour), 0.0)
    assert flow([*hours, late(2)]) == [(START + timedelta(hours=3), 3)]
    assert flow([*hours, late(4)]) == flow([*hours, late(5)]) == flow([]) == []
