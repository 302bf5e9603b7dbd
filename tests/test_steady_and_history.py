"""Steady meters, exact names in reports, whole-series samples, leak history and incomplete tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators.features import standardize_features
from meterflow.operators.forest import grow_forest, isolation_scores
from meterflow.operators.stats import zscore_outliers
from meterflow.sources.tables import read_csv, write_csv

START = datetime(2026, 3, 2)
SCHEMA = (
    "uplink_id bigint, pos int, device_name string, message_date timestamp, timestamp timestamp, "
    "volume_m3 double, hour int, day_of_week int, date date"
)


def hourly(device, volumes, first_id=0):
    times = [START + timedelta(hours=i) for i in range(len(volumes))]
    return [(first_id + i, 0, device, t, t, float(v), t.hour, t.weekday(), t.date()) for i, (t, v) in enumerate(zip(times, volumes, strict=True))]


def test_every_tree_draws_from_the_whole_series(spark):
    # 12,000 readings; the rarest tenth of a per cent must still reach some trees
    values = np.array([[0.0], [1.0], [2.0]])
    weight = np.array([11_976, 12, 12])
    forest = grow_forest(values, np.random.default_rng(1), weight=weight)
    assert 20 < (forest["feature"][forest["roots"]] >= 0).sum() < 60  # 1 - (1 - 0.002) ** 256 = 40 %
    rng = np.random.default_rng(2)
    readings = spark.createDataFrame(hourly("big", np.round(rng.exponential(0.02, 12_000), 3)), SCHEMA)
    one = {r.uplink_id: r.anomaly_score for r in isolation_scores(readings.coalesce(1)).collect()}
    two = {r.uplink_id: r.anomaly_score for r in isolation_scores(readings.repartition(9)).collect()}
    assert one == two
    assert 0 < sum(s < 0 for s in one.values()) <= 1200


def test_csv_keeps_texts_exact(spark, tmp_path):
    names = ["WM-1", " WM-1", "WM-1 ", 'a"b', "a,b", "", None, "two\nlines", "two\r\nlines", "\r", '\\"', "\\", '"', "#", "\u3000\u00e9\U0001f4a7", "NULL", "\t"]
    rows = [(i, name, START + timedelta(microseconds=i)) for i, name in enumerate(names)]
    schema = "i int, device_name string, sent timestamp"
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), f"{tmp_path}/report")
    assert sorted(tuple(r) for r in read_csv(spark, f"{tmp_path}/report", schema).collect()) == rows
