"""Readers for the meter tables and the lookback selection of uplink messages."""

from meterflow.sources.tables import (
    lookback_uplinks,
    read_check_requests,
    read_export_csv,
    read_register_exports,
    read_report_runs,
    read_uplinks,
    table_path,
)

__all__ = [
    "read_check_requests",
    "read_export_csv",
    "read_register_exports",
    "read_report_runs",
    "read_uplinks",
    "table_path",
]
