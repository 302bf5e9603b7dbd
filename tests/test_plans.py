"""Physical plans: filters reach the scan, no Python outside the models, no Cartesian products."""

from __future__ import annotations

from datetime import datetime

from meterflow.plans import fleet


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_verdict_plan_is_jvm_only_and_has_no_cartesian(spark, small_dir):
    plan = physical(fleet.fleet_leak_verdict(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from meterflow.sources import read_uplinks

    plan = physical(read_uplinks(spark, small_dir).select("uplink_id", "message_date"))
    assert "ReadSchema: struct<uplink_id:bigint,message_date:timestamp>" in plan
