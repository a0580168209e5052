"""Every batch job against an independent SQL statement of it, run by DuckDB over the same Parquet tables."""

import os

import pytest

import oracle
from candela.operators import activity_sql, alerts_sql, daily_sql, feed_sql, indicators_sql, merge_sql, quality_sql, reads_sql, strategies_sql, watchlists_sql
from candela.plans import ingest, jobs

CASES = {
    "evaluate_alerts": (jobs.evaluate_alerts, alerts_sql.EVALUATE_ALERTS_SQL),
    "alert_transitions": (jobs.alert_transitions, alerts_sql.ALERT_TRANSITIONS_SQL),
    "alert_messages": (jobs.alert_messages, alerts_sql.ALERT_MESSAGES_SQL),
    "close_series": (jobs.close_series, daily_sql.CLOSE_SERIES_SQL),
    "ema_series": (jobs.ema_series, daily_sql.EMA_SERIES_SQL),
    "rsi_series": (jobs.rsi_series, daily_sql.RSI_SERIES_SQL),
    "volume_series": (jobs.volume_series, daily_sql.VOLUME_SERIES_SQL),
    "wide_series": (jobs.wide_series, daily_sql.WIDE_SERIES_SQL),
    "compute_indicators": (jobs.compute_indicators, indicators_sql.COMPUTE_INDICATORS_SQL),
    "ema": (jobs.ema, indicators_sql.EMA_SQL),
    "sma": (jobs.sma, indicators_sql.SMA_SQL),
    "rsi": (jobs.rsi, indicators_sql.RSI_SQL),
    "ema_history": (jobs.ema_history, indicators_sql.EMA_HISTORY_SQL),
    "rsi_history": (jobs.rsi_history, indicators_sql.RSI_HISTORY_SQL),
    "resample_bars": (jobs.resample_bars, daily_sql.RESAMPLE_BARS_SQL),
    "candle_indicators": (jobs.candle_indicators, indicators_sql.CANDLE_INDICATORS_SQL),
    "upsert_indicators": (jobs.upsert_indicators, merge_sql.UPSERT_INDICATORS_SQL),
    "indicator_rebuild": (jobs.indicator_rebuild, merge_sql.INDICATOR_REBUILD_SQL),
    "normalize_bars": (jobs.normalize_bars, feed_sql.NORMALIZE_BARS_SQL),
    "validate_bars": (jobs.validate_bars, feed_sql.VALIDATE_BARS_SQL),
    "final_bars": (jobs.final_bars, feed_sql.FINAL_BARS_SQL),
    "quarantine_summary": (jobs.quarantine_summary, feed_sql.QUARANTINE_SUMMARY_SQL),
    "watchlist_symbols": (jobs.watchlist_symbols, feed_sql.WATCHLIST_SYMBOLS_SQL),
    "watchlist_bars": (jobs.watchlist_bars, feed_sql.WATCHLIST_BARS_SQL),
    "ingest_run": (ingest.ingest_run, merge_sql.INGEST_RUN_SQL),
    "ingest_report": (jobs.ingest_report, merge_sql.INGEST_REPORT_SQL),
    "daily_history_ingest": (jobs.daily_history_ingest, feed_sql.DAILY_HISTORY_SQL),
    "insert_missing": (jobs.insert_missing, merge_sql.INSERT_MISSING_SQL),
    "recent_quotes": (jobs.recent_quotes, reads_sql.RECENT_QUOTES_SQL),
    "recent_indicators": (jobs.recent_indicators, reads_sql.RECENT_INDICATORS_SQL),
    "latest_prices": (jobs.latest_prices, reads_sql.LATEST_PRICES_SQL),
    "latest_quotes": (jobs.latest_quotes, reads_sql.LATEST_QUOTES_SQL),
    "latest_indicators": (jobs.latest_indicators, reads_sql.LATEST_INDICATORS_SQL),
    "previous_prices": (jobs.previous_prices, reads_sql.PREVIOUS_PRICES_SQL),
    "market_summary": (jobs.market_summary, reads_sql.MARKET_SUMMARY_SQL),
    "list_symbols": (jobs.list_symbols, reads_sql.LIST_SYMBOLS_SQL),
    "available_indicators": (jobs.available_indicators, reads_sql.AVAILABLE_INDICATORS_SQL),
    "scan_prices": (jobs.scan_prices, reads_sql.SCAN_PRICES_SQL),
    "scan_indicators": (jobs.scan_indicators, reads_sql.SCAN_INDICATORS_SQL),
    "upsert_prices": (jobs.upsert_prices, merge_sql.UPSERT_PRICES_SQL),
    "apply_retention": (jobs.apply_retention, merge_sql.APPLY_RETENTION_SQL),
    "daily_aggregates": (jobs.daily_aggregates, daily_sql.DAILY_AGGREGATES_SQL),
    "daily_bar_context": (jobs.daily_bar_context, daily_sql.DAILY_BAR_CONTEXT_SQL),
    "refresh_daily_aggregates": (jobs.refresh_daily_aggregates, daily_sql.REFRESH_DAILY_AGGREGATES_SQL),
    "store_integrity": (jobs.store_integrity, merge_sql.STORE_INTEGRITY_SQL),
    "session_gaps": (jobs.session_gaps, quality_sql.SESSION_GAPS_SQL),
    "indicator_drift": (jobs.indicator_drift, quality_sql.INDICATOR_DRIFT_SQL),
    "feed_latency": (jobs.feed_latency, quality_sql.FEED_LATENCY_SQL),
    "crossover_backtest": (jobs.crossover_backtest, strategies_sql.CROSSOVER_BACKTEST_SQL),
    "watchlist_correlation": (jobs.watchlist_correlation, watchlists_sql.WATCHLIST_CORRELATION_SQL),
    "unfinished_sessions": (jobs.unfinished_sessions, watchlists_sql.UNFINISHED_SESSIONS_SQL),
    "price_changes": (jobs.price_changes, reads_sql.PRICE_CHANGES_SQL),
    "alert_review": (jobs.alert_review, alerts_sql.ALERT_REVIEW_SQL),
    "relative_volume": (jobs.relative_volume, activity_sql.RELATIVE_VOLUME_SQL),
    "watchlist_day_change": (jobs.watchlist_day_change, activity_sql.WATCHLIST_DAY_CHANGE_SQL),
    "sma_history": (jobs.sma_history, indicators_sql.SMA_HISTORY_SQL),
}

# Indicator values stored at 4 places may differ by one unit in the last place where
# the two engines round a double that sits on a tie.
ROUNDED = {"compute_indicators", "candle_indicators", "upsert_indicators", "indicator_rebuild", "indicator_drift"}
ORDERED = {"close_series", "ema_series", "rsi_series", "volume_series", "wide_series", "recent_quotes",
           "recent_indicators", "market_summary"}


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: oracle.duck(d) for d in _folders(data_root)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(spark, connections, name):
    job, sql = CASES[name]
    for folder, con in connections.items():
        actual = oracle.spark_rows(job(spark, folder))
        expected = oracle.sql_rows(con, sql)
        problems = oracle.diff(actual, expected, tol=1.01e-4 if name in ROUNDED else 1e-9,
                               ordered=name in ORDERED and name not in {"market_summary"})
        assert not problems, f"{name} on {folder}: " + "; ".join(problems)
