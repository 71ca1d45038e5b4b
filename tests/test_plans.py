"""Physical plans: filters reach the Parquet scan, partitions are pruned, the trend plan
has no Python and shuffles stay few."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlekit.operators import candles
from candlekit.plans import analytics, history, reporting
from candlekit.session import new_work_dir
from candlekit.sources import lake
from candlekit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relative_volume_pushes_time_filter_and_shuffles_twice(spark, sf_dir):
    plan = _plan(analytics.relative_volume_eh(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp," in plan
    assert "ReadSchema: struct<symbol:string,timestamp:timestamp_ntz,volume:bigint>" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan


def test_month_slice_is_a_pushed_range_scan(spark, sf_dir):
    plan = _plan(reporting.month_slice(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2025-02-01T00:00)" in plan
    assert "Exchange" not in plan


def test_trend_plan_is_native_and_shuffles_twice(spark, sf_dir):
    plan = _plan(analytics.detect_trend_both(spark, sf_dir))
    assert "Pandas" not in plan and "Python" not in plan and "Arrow" not in plan
    # Candles to bars, then bars by symbol, which serves the averages, flags and the screen.
    assert plan.count("Exchange hashpartitioning") <= 2


def test_lake_reads_prune_partitions(spark, sf_dir):
    path = f"{new_work_dir(spark, 'test-plan-lake')}/lake"
    lake.write_lake(read_table(spark, sf_dir, "candle_store").where(F.col("id") < 500), path)
    picked = lake.read_lake(spark, path).where(lake.lake_dates_filter([dt.date(2025, 1, 2)]))
    plan = _plan(picked)
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan


def test_settings_search_sorts_no_copies_of_bars(spark, sf_dir):
    plan = _plan(history.macd_settings_search(spark, sf_dir))
    # Lines are listed from the last step to the first: bars become many rows after their last sort.
    assert plan.count("Generate explode") == 1
    assert "Window" not in plan[: plan.index("Generate explode")]


def test_feed_winners_carry_each_value_once(spark, sf_dir):
    plan = _plan(candles.feed_winners(read_table(spark, sf_dir, "candle_feed"), keep_version=True))
    assert plan.count("partial_max(") == 1 and "max_by" not in plan
