"""Trades, daily runs and the SQL table function against plain Python, with made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import oracle
from candela.operators.reads import market_summary, price_changes
from candela.operators.strategies import crossover_backtest
from candela.plans.ingest import versioned_ingest
from candela.plans.store import TableStore
from candela.plans.views import register_views
from candela.sources import read_table
from helpers import at, feed_df, prices_df


def trades(bars, fast, slow):
    """Walk through one session, holding at most one trade."""
    sums, means, bought, out = {fast: (0, 0), slow: (0, 0)}, [], None, []
    for _, _, close in bars:
        for span, (top, bottom) in sums.items():
            r = 1 - 2 / (span + 1)
            sums[span] = close + r * top, 1 + r * bottom
        means.append(round(sums[fast][0] / sums[fast][1], 4) - round(sums[slow][0] / sums[slow][1], 4))
    for i in range(slow, len(bars) - 1):
        after, price, _ = bars[i + 1]
        if means[i] > 0 >= means[i - 1] and bought is None:
            bought = after, price
        elif means[i] < 0 <= means[i - 1] and bought is not None:
            out.append((*bought, after, price))
            bought = None
    return out + ([(*bought, bars[-1][0], bars[-1][2])] if bought else [])


def test_backtest_holds_one_trade_at_a_time(spark):
    r = random.Random(4)
    rows, want = [], []
    for day, n in enumerate([90, 90, 12, 40, 7, 9]):
        close, bars = 10.0, []
        for m in range(n):
            opened, close = close, round(max(0.0, close + r.choice([-0.3, 0, 0, 0.3])), 2)
            bars.append((at(m, day), opened, close))
        rows += [("A", t, o, o, o, c, 1) for t, o, c in bars]
        want += [(a.replace(tzinfo=None), p, b.replace(tzinfo=None), q, q / p - 1 if p > 0 else None) for a, p, b, q in trades(bars, 3, 6)]
    got = [(x.entry_ts, float(x.entry_price), x.exit_ts, float(x.exit_price), x.trade_return) for x in crossover_backtest(prices_df(spark, rows), 3, 6).collect()]
    assert len(want) > 5 and not oracle.diff(got, want)
    # A rise on the last bar comes too late; one bar earlier, the trade opens and closes with the last bar.
    flat = [("A", at(m), 5, 5, 5, 5, 1) for m in range(8)]
    assert crossover_backtest(prices_df(spark, flat + [("A", at(8), 5, 6, 5, 6, 1)]), 3, 6).isEmpty()
    last = crossover_backtest(prices_df(spark, flat + [("A", at(8), 5, 6, 5, 6, 1), ("A", at(9), 6, 7, 6, 9, 1)]), 3, 6).first()
    assert (last.entry_ts, last.exit_ts, last.trade_return) == (at(9).replace(tzinfo=None),) * 2 + (0.5,)


def test_market_summary_is_a_table_function(spark, sf0001):
    register_views(spark, sf0001)
    prices = read_table(spark, sf0001, "price_store")
    for call, gap in (("market_summary()", 1), ("market_summary(60)", 60), ("market_summary(gap_minutes => 1440)", 1440)):
        assert not oracle.diff(oracle.spark_rows(spark.sql(f"SELECT * FROM {call}")), oracle.spark_rows(market_summary(prices, gap)))
    each = spark.sql("SELECT symbol, g AS gap_minutes, m.* EXCEPT (symbol) FROM VALUES (1L), (60L) AS t(g), LATERAL market_summary(CAST(g AS INT)) m")
    assert not oracle.diff(oracle.spark_rows(each), oracle.spark_rows(price_changes(prices, [60, 1, 60])))
    assert price_changes(prices.limit(0)).isEmpty()


def test_daily_runs_leave_versions_and_count_what_changed(spark, scratch):
    r = random.Random(3)
    stored = {("A", at(m, day)): 1.0 for day in range(-4, 0) for m in range(3)}
    prices_df(spark, [(s, t, c, c, c, c, 1) for (s, t), c in stored.items()]).write.parquet(f"{scratch}/price_store.parquet")
    feed = []
    for k in range(40):
        arrived = r.choice([0, 1, 3])
        minute, day, close = r.randint(0, 3), arrived - r.choice([0, 0, 1, 3, 6]), float(r.randint(1, 2))
        feed.append((k, "a", at(minute, day).strftime("%Y-%m-%d %H:%M:%S+00:00"), close, close, close, close, 1, at(k, arrived)))
    feed_df(spark, feed + feed[:9]).write.parquet(f"{scratch}/bar_feed.parquet")

    want, tables = [], []
    for day in (0, 1, 3):
        run_date = at(0, day).date()
        before, now = dict(stored), dict(stored)
        for row in feed:
            if row[8].date() == run_date:
                now["A", dt.datetime.fromisoformat(row[2])] = row[6]
        inserted, revised = len(now.keys() - before.keys()), sum(now[k] != c for k, c in before.items())
        stored = {k: c for k, c in now.items() if k[1].date() > run_date - dt.timedelta(days=4)}
        dates = {t.date() for _, t in before.keys() | stored.keys()}
        on = lambda table, d: {k: c for k, c in table.items() if k[1].date() == d}
        want.append((run_date, inserted, revised, len(now) - len(stored), len(stored), sum(on(before, d) != on(stored, d) for d in dates)))
        tables.append({(s, t.replace(tzinfo=None)): Decimal(c) for (s, t), c in stored.items()})

    store = TableStore(spark, f"{scratch}/store")
    store.write_all("prices", read_table(spark, scratch, "price_store"))
    assert [tuple(x) for x in versioned_ingest(spark, scratch, days=4, store_root=store.root).collect()] == want
    for version, table in zip(store.versions("prices")[1:], tables):
        assert {(x.symbol, x.ts): x.c for x in store.read("prices", version=version).collect()} == table
    assert {x.date for x in store.read("daily").collect()} == {t.date() for _, t in tables[-1]}
