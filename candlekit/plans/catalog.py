"""Index of the jobs in this package and of the reference SQL that states their results.

``jobs()`` maps each job name to its function of (spark, folder of tables).
``reference_sql()`` maps a job name to DuckDB SQL over the same tables, registered as
views under their table names, for the jobs whose result plain SQL can state.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from . import analytics, catchup, history, maintenance, reporting, snapshots

SQL_DIR = Path(__file__).with_name("sql")
_HELPERS = {"candles", "create_bar_table", "read_bar_table", "refresh_bars", "register_views",
            "run_caller_sql", "create_signal_table", "read_signal_table", "replace_signal_slice",
            "store_runs", "trend_signals", "create_holdings_table", "read_holdings_table",
            "replace_holdings"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules that takes (spark, folder)."""
    found = {}
    for mod in (analytics, catchup, history, maintenance, reporting, snapshots):
        for name, fn in vars(mod).items():
            if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
