"""Physical plan checks: pushdown, pruning, no Python, no cross joins, bounded shuffles."""

import datetime as dt
import re

import pytest

from candela.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


BATCH_READS = ["market_summary", "previous_prices", "latest_prices", "latest_quotes", "latest_indicators",
               "daily_aggregates", "daily_bar_context", "compute_indicators", "ema", "rsi", "sma",
               "ema_history", "rsi_history", "resample_bars", "candle_indicators", "final_bars",
               "quarantine_summary", "evaluate_alerts", "alert_transitions", "wide_series", "close_series",
               "store_integrity", "watchlist_bars", "ingest_report"]


@pytest.mark.parametrize("name", BATCH_READS)
def test_no_python_and_no_cross_join(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_time_and_ticker_filters_reach_the_scan(spark, sf001):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    plan = _formatted(jobs.scan_prices(spark, sf001, start=start, symbols="qxtr"))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(ts," in pushed
    assert "EqualTo(symbol,QXTR)" in pushed or "In(symbol, [QXTR])" in pushed


def test_projection_is_pruned(spark, sf001):
    plan = _plan(jobs.close_series(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<symbol:string,ts:timestamp,c:decimal(10,2)>"


def test_session_indicators_shuffle_once(spark, sf001):
    plan = _plan(jobs.compute_indicators(spark, sf001))
    assert _exchanges(plan) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.latest_prices(spark, sf001))
    assert "partial_max" in plan
    assert "Window" not in plan
