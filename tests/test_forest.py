"""Isolation forest: planted anomalies, flagged share, repeatability and independence of layout."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from meterflow.operators import forest
from meterflow.operators.forest import average_path_length, grow_forest, isolation_scores, mean_path_length, weighted_quantile
from meterflow.operators.readings import READING_COLUMNS

SCHEMA = (
    "uplink_id bigint, pos int, device_name string, message_date timestamp, timestamp timestamp, "
    "volume_m3 double, hour int, day_of_week int, date date"
)


def week(device, volumes, start=datetime(2025, 12, 1)):
    rows = []
    for i, v in enumerate(volumes):
        t = start + timedelta(hours=i)
        rows.append((1000 + i, 0, device, t, t, float(v), t.hour, t.weekday(), t.date()))
    return rows


def test_average_path_length_known_values():
    assert list(average_path_length(np.array([0, 1, 2]))) == [0.0, 0.0, 1.0]
    assert abs(average_path_length(np.array([256]))[0] - 10.244770920116851) < 1e-9


def test_planted_outliers_score_lowest():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3))
    x[:4] += 9.0
    forest = grow_forest(x, np.random.default_rng(1))
    depth = mean_path_length(forest, x)
    assert set(np.argsort(depth)[:4]) == {0, 1, 2, 3}


def test_weighted_quantile_matches_repeated_values():
    values = np.array([3.0, 1.0, 2.0, 10.0])
    weight = np.array([1, 2, 1, 1])
    expanded = np.repeat(values, weight)
    assert abs(weighted_quantile(values, weight.astype(float), 0.1) - np.quantile(expanded, 0.1)) < 1e-12


def test_a_fit_scores_its_points_once(monkeypatch):
    calls = []
    follow = forest.mean_path_length
    monkeypatch.setattr(forest, "mean_path_length", lambda *args: calls.append(1) or follow(*args))
    values, weight = np.random.default_rng(4).normal(size=(60, 3)), np.arange(60) % 3 + 1.0
    model, scores = forest.fit_model(values, weight, np.random.default_rng(1), 20, 32, 0.1)
    assert len(calls) == 1
    assert np.array_equal(scores, forest.model_scores(model, values))


def test_scores_flag_a_tenth_and_ignore_layout(spark):
    # Volumes are random, made up for the test; one planted burst.
    rng = np.random.default_rng(5)
    volumes = np.round(rng.exponential(0.01, 168), 3)
    volumes[50] = 2.5
    rows = week("m1", volumes) + week("m2", np.round(rng.exponential(0.02, 168), 3)) + week("short", [0.1] * 9)
    df = spark.createDataFrame(rows, SCHEMA).select(*READING_COLUMNS)
    a = isolation_scores(df).select("uplink_id", "device_name", "anomaly_score", "is_anomaly").toPandas()
    b = isolation_scores(df.repartition(7).orderBy(F.rand(1))).select(
        "uplink_id", "device_name", "anomaly_score", "is_anomaly"
    ).toPandas()
    key = ["device_name", "uplink_id"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert np.allclose(a.anomaly_score, b.anomaly_score)
    assert "short" not in set(a.device_name)
    for name, g in a.groupby("device_name"):
        assert g.is_anomaly.sum() <= int(np.ceil(0.1 * len(g)))
        assert g.is_anomaly.sum() > 0
    m1 = a[a.device_name == "m1"]
    assert m1.loc[m1.uplink_id == 1050, "anomaly_score"].iloc[0] == m1.anomaly_score.min()


def test_stored_models_score_later_readings(spark, tmp_path):
    """Hours of a steady week, made up for the test; then a leak, and a series too short for a model."""
    schema = "i int, device_name string, volume_m3 double, hour int, day_of_week int"
    rng = np.random.default_rng(3)
    week = [(i, name, round(float(rng.uniform(0.01, 0.05)), 3), i % 24, i // 24) for name in ("a", None) for i in range(168)]
    training = spark.createDataFrame([*week, *((i, "short", 0.01, i, 0) for i in range(9))], schema)
    forest.fit_models(training).write.parquet(f"{tmp_path}/models")
    models = spark.read.parquet(f"{tmp_path}/models")
    score = lambda rows: {r.i: (r.anomaly_score, r.is_anomaly) for r in forest.score_with_models(spark.createDataFrame(rows, schema), models).collect()}
    new = [(0, "a", 0.03, 12, 3), (1, "a", 5.0, 3, 6), (2, "a", 9.0, 3, 6), (3, None, 5.0, 3, 6), (4, "short", 5.0, 3, 6), (5, "new", 5.0, 3, 6)]
    scores = score(new)
    assert {i: flagged for i, (_, flagged) in scores.items()} == {0: False, 1: True, 2: True, 3: True}
    assert scores[1] == scores[2] and score(new[:1]) == {0: scores[0]}
    own = {(r.device_name, r.i): r.anomaly_score for r in forest.isolation_scores(training).collect()}
    again = {(r.device_name, r.i): r.anomaly_score for r in forest.score_with_models(training, models).collect()}
    assert own == again and len(own) == 336


def test_stored_models_come_in_small_rows_and_score_as_fitted(spark):
    # Volumes are random, made up for the test.
    rng = np.random.default_rng(8)
    df = spark.createDataFrame(week("m1", np.round(rng.exponential(0.01, 300), 3)) + week(None, np.round(rng.exponential(0.02, 40), 3)), SCHEMA)
    models = forest.fit_models(df)
    rows = models.select("device_name", F.size("feature").alias("nodes")).collect()
    assert len(rows) > 10 and max(r.nodes for r in rows) <= forest.NODES_A_ROW
    shown = ["device_name", "uplink_id", "anomaly_score", "is_anomaly"]
    scored, fitted = forest.score_with_models(df, models).select(*shown), isolation_scores(df).select(*shown)
    assert scored.count() == 340 and sorted(map(repr, scored.collect())) == sorted(map(repr, fitted.collect()))


def test_fits_of_small_series_are_spread_over_all_tasks(spark):
    # Volumes are made up for the test.
    df = spark.createDataFrame([r for k in range(40) for r in week(f"m{k}", [0.01 * i for i in range(12)])], SCHEMA)
    tasks = isolation_scores(df).select("device_name").distinct().count(), forest._weighted_points(df, ["device_name"]).rdd.getNumPartitions()
    assert tasks == (40, int(spark.conf.get("spark.sql.shuffle.partitions")))
