"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state exactly.

Each ``<name>.sql`` reads a table called ``readings`` (and, where flow runs
matter, ``flow_period_members`` and ``leak_verdict_inputs``); ``reference_sql``
prepends those as common table expressions over the raw tables, so the
statement runs against views named after the meter tables. Flow runs and
rolling windows are written as plain per-series windows, an independent
statement of what the Spark jobs compute part by part.
"""

from __future__ import annotations

from importlib import resources

UPLINK_FILTERS = {
}
"""Queries whose readings come from a window of messages rather than the whole table."""
"""Queries that score all meters as one series."""

STANDALONE = {"export_readings", "typed_exports"}
"""Statements that read the raw tables directly."""

NEEDS_ROW_POSITION = {"export_leak_analysis"}
"""Statements that read ``register_exports`` with a ``row_pos`` column (its row position),
which plain views over the tables lack; they are left out of ``available``."""

NEEDS_FLOW = {"export_leak_analysis", "flow_periods", "flow_totals", "fleet_leak_verdict", "fleet_risk_assessment",
              }
NEEDS_VERDICT = {"export_leak_analysis", "fleet_leak_verdict", "fleet_risk_assessment"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in ("readings", "leak_verdict_inputs") and n not in NEEDS_ROW_POSITION)
