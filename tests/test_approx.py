"""Sketch-based quartiles and medians stay within their rank-error bound."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd

from meterflow.plans import fleet


def rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    """``q`` is a value of ``values`` whose sorted rank is within max(1, 0.01 n) of (n - 1) * p."""
    v = np.sort(values)
    n = v.size
    ranks = np.flatnonzero(v == q)
    if ranks.size == 0:
        return False
    target = (n - 1) * p
    return bool(np.min(np.abs(ranks - target)) <= max(1.0, 0.01 * n))


def test_approx_quartiles_within_bound(spark, odd_dir):
    readings = fleet.decoded_readings(spark, odd_dir).select("device_name", "volume_m3").toPandas()
    fences = fleet.approx_iqr_fences(spark, odd_dir).toPandas()
    groups = {k: g.volume_m3.to_numpy() for k, g in readings.groupby(readings.device_name.fillna("<null-series>"))}
    assert len(fences) == len(groups)
    for row in fences.itertuples():
        values = groups[row.device_name if isinstance(row.device_name, str) else "<null-series>"]
        assert rank_ok(values, row.q1, 0.25) and rank_ok(values, row.q3, 0.75)
        assert abs(row.upper_fence - (row.q3 + 1.5 * (row.q3 - row.q1))) < 1e-12


def test_approx_baseline_median_within_bound(spark, odd_dir):
    readings = fleet.decoded_readings(spark, odd_dir).select("device_name", "hour", "volume_m3").toPandas()
    readings["key"] = readings.device_name.fillna("<null-series>")
    base = fleet.approx_hourly_baseline(spark, odd_dir).toPandas()
    base["key"] = base.device_name.fillna("<null-series>")
    groups = {k: g.volume_m3.to_numpy() for k, g in readings.groupby(["key", "hour"])}
    for row in base.itertuples():
        values = groups[(row.key, row.hour)]
        assert row.readings == values.size
        assert rank_ok(values, row.baseline_median, 0.5)
        assert abs(row.baseline_mean - values.mean()) < 1e-9


def test_readings_table_is_stored_by_date(spark, small_dir):
    table = fleet.hourly_readings(spark, small_dir)
    n = table.count()
    root = spark.conf.get("meterflow.output.dir")
    folders = glob.glob(f"{root}/readings/*/date=*")
    assert n > 0 and folders
    assert pd.Series([f.rsplit("date=", 1)[1] for f in folders]).str.match(r"\d{4}-\d{2}-\d{2}").all()
