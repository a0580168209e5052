"""Hand-worked rows for alert runs minute by minute and for the jobs that review a feed. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from candela import schemas
from candela.operators import daily, quality, watchlists
from candela.plans import ingest, jobs
from candela.plans.store import TableStore
from helpers import at, feed_df, indicators_df, prices_df, rules_df


def text(minute):
    return at(minute).strftime("%Y-%m-%d %H:%M:%S+00:00")


def plain(minute):
    return at(minute).replace(tzinfo=None)


def test_runs_of_one_minute_send_what_one_long_run_sends(spark, tmp_path):
    rules_df(spark, [("r", "high", "A", "close", None, "gt", 10.0, 120, None, False)]).write.parquet(str(tmp_path / "alert_rules.parquet"))
    prices = prices_df(spark, [("A", at(m), c, c, c, c, 1) for m, c in [(0, 9), (1, 11), (2, 12), (3, 9)]])
    sent = {}
    for name, periods in {"long": [(0, 4)], "short": [(m, m) for m in range(5)]}.items():
        store = TableStore(spark, str(tmp_path / name))
        store.write_all("prices", prices)
        store.write_all("indicators", indicators_df(spark, []))
        for a, b in periods:
            jobs.alert_messages(spark, str(tmp_path), at(a), at(b), store_root=store.root)
        sent[name] = sorted((r.tick, r.status) for r in store.read("outbox").collect())
    assert sent["short"] == sent["long"] == [(plain(1), "firing"), (plain(3), "resolved")]


def test_implausible_bars_get_their_newest_plausible_version(spark):
    feed = feed_df(spark, [
        (1, "a", text(0), 5.0, 6.0, 4.0, 5.5, 10, at(1)),
        (2, "A ", text(0), 5.0, 4.0, 6.0, 5.5, 10, at(2)),
        (3, "A", text(1), 5.0, 6.0, 4.0, 0.0, 10, at(2)),
        (4, "A", text(2), -1.0, 6.0, 4.0, 5.0, 10, at(3)),
        (5, "A", text(2), 5.0, 6.0, 4.0, 5.0, 10, at(4)),
    ])
    got = {r.ts: (r.bad_fetch_id, r.fetch_id, r.h, r.v) for r in quality.bar_repairs(feed).collect()}
    assert got == {plain(0): (2, 1, Decimal("6.00"), 10), plain(1): (3, None, None, None)}


def test_failed_requests_stay_until_a_later_response_has_the_day(spark):
    log = spark.createDataFrame([
        (1, "a", at(0), "1d", "1m", "error", 500, None), (2, "A", at(5), "1d", "1m", "error", None, None),
        (3, "B", at(0), "1d", "1m", "error", 429, None), (4, "C", at(0), "1d", "1m", "ok", 200, None)], schemas.FETCH_LOG)
    feed = feed_df(spark, [(9, "b", text(0), None, 1.0, 1.0, 1.0, 1, at(1)), (8, "A", text(0), 1.0, 1.0, 1.0, 1.0, 1, at(3))])
    got = [tuple(r) for r in quality.refetch_plan(log, feed).collect()]
    assert got == [("A", plain(0).date(), 1, plain(5), plain(5), None)]


def test_sessions_beside_daily_bars(spark):
    prices = prices_df(spark, [("A", at(0), 5, 6, 4, 5, 10), ("A", at(1), 5, 7, 5, 6, 10), ("B", at(0), 1, 1, 1, 1, 1)])
    day = plain(0).date().isoformat()
    feed = feed_df(spark, [(1, s, None, 5.0, 7.5, 4.0, 6.0, 25, at(9), "1d", day) for s in "AC"])
    got = {r.symbol: tuple(r)[2:] for r in quality.history_reconciliation(prices, feed).collect()}
    assert got["A"] == ("both", 2, Decimal(0), Decimal("-0.50"), Decimal(0), Decimal(0), -5)
    assert got["B"] == ("minutes_only", 1, *[None] * 5) and got["C"] == ("daily_only", 0, *[None] * 5)


def test_vwap_of_candles_and_session(spark):
    prices = prices_df(spark, [("A", at(0), 1, 3, 3, 3, 1), ("A", at(1), 1, 6, 6, 6, 2), ("A", at(5), 1, 9, 9, 9, 3), ("A", at(10), 1, 9, 9, 9, 0)])
    got = {(r.ts, r.period): r.value for r in daily.vwap(prices).collect()}
    midnight = dt.datetime.combine(plain(0).date(), dt.time())
    assert got == {(plain(0), 5): 5.0, (plain(5), 5): 9.0, (midnight, 1440): 7.0}


def test_totals_count_tickers_without_data_as_successful(spark):
    report = spark.createDataFrame([("A", "ok", 3, 2, 0), ("B", "empty", 0, 0, 0), ("C", "error", 0, 0, 1), (None, None, 3, 2, 1)],
                                   "symbol string, status string, prices long, indicators long, rejected long")
    assert tuple(watchlists.ingest_totals(report).first()) == (3, 2, 1, 3, 2)
    assert tuple(watchlists.ingest_totals(report.limit(0)).first()) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("valid", [True, False])
def test_new_store_serves_its_summary(spark, tmp_path, valid):
    feed_df(spark, [(1, "A", text(m) if valid else "?", 1.0, 1.0, 1.0, 1.0 + m, 1, at(9)) for m in (0, 5)]).write.parquet(str(tmp_path / "bar_feed.parquet"))
    for _ in range(2):
        rows = ingest.bootstrap_store(spark, str(tmp_path), store_root=str(tmp_path / "store")).collect()
        assert [(r.symbol, r.latest_price, r.price_change) for r in rows] == ([("A", Decimal("6.00"), Decimal("5.00"))] if valid else [])
