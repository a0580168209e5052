"""Day comparisons and the alert review on small made-up rows."""

import datetime as dt

from candela import schemas
from candela.operators.activity import relative_volume, watchlist_day_change
from candela.operators.alert_review import firing_runs, review_alerts
from candela.operators.feed import valid_rows, validate_bars
from candela.operators.watchlists import watchlist_correlation
from helpers import at, feed_df, prices_df, rules_df

UTC = dt.timezone.utc


def bar(symbol, ts, close=1.0, volume=1):
    return symbol, ts, close, close, close, close, volume


def test_usual_volume_follows_the_exchange_clock(spark):
    # 09:30 and 09:31 in New York, before and after the clocks change on 2024-03-10.
    rows = [bar("A", dt.datetime(2024, 3, 8, 14, 30, tzinfo=UTC), volume=10), bar("A", dt.datetime(2024, 3, 8, 14, 31, tzinfo=UTC), volume=30),
            bar("A", dt.datetime(2024, 3, 11, 13, 31, tzinfo=UTC), volume=20),
            bar("A", dt.datetime(2024, 3, 12, 13, 30, tzinfo=UTC), volume=15), bar("A", dt.datetime(2024, 3, 12, 13, 31, tzinfo=UTC), volume=15),
            bar("NEW", dt.datetime(2024, 3, 12, 13, 31, tzinfo=UTC))]
    got = {(r.ts.day, r.ts.minute): (r.volume_so_far, r.days, r.usual_volume, r.relative_volume) for r in relative_volume(prices_df(spark, rows)).collect()}
    assert got == {(11, 31): (20, 1, 40.0, 0.5), (12, 30): (15, 2, 5.0, 3.0), (12, 31): (30, 2, 30.0, 1.0)}


def test_usual_volume_over_many_days_equals_a_plain_sum(spark):
    volumes = [[(7 * day + 3 * minute) % 11 for minute in range(3)] for day in range(21)]
    rows = [bar("A", at(m, day), volume=v) for day, own in enumerate(volumes) for m, v in enumerate(own) if (day + m) % 4]
    kept = [[v if (day + m) % 4 else 0 for m, v in enumerate(own)] for day, own in enumerate(volumes)]
    for r in relative_volume(prices_df(spark, rows), "UTC").collect():
        day, m = (r.ts.replace(tzinfo=UTC) - at(0)).days, r.ts.minute
        assert (r.volume_so_far, r.days) == (sum(kept[day][:m + 1]), day)
        assert abs(r.usual_volume - sum(sum(x[:m + 1]) for x in kept[:day]) / day) < 1e-9


def test_idle_tickers_count_as_unchanged(spark):
    lists = spark.createDataFrame([(1, " a", at(0, -9), None), (1, "B", at(0, -9), None), (1, "C", at(0, -9), None), (1, "A", at(0, -8), None)], schemas.WATCHLISTS)
    rows = [bar("A", at(0), 10), bar("B", at(1), 20), bar("A", at(0, 1), 11), bar("C", at(1, 1), 5), bar("A", at(2, 1), 9), bar("B", at(0, 3), 30)]
    got = [(r.ts.replace(tzinfo=UTC), r.members, r.rising, r.falling, round(r.mean_ratio, 9)) for r in watchlist_day_change(prices_df(spark, rows), lists, at(0)).orderBy("ts").collect()]
    assert got == [(at(0, 1), 2, 1, 0, 1.05), (at(1, 1), 2, 1, 0, 1.05), (at(2, 1), 2, 0, 1, 0.95), (at(0, 3), 3, 1, 0, round(3.5 / 3, 9))]


def test_alerts_seen_late_missed_or_false(spark):
    def sent(fetch, minute, close, landed):
        return fetch, "A", at(minute).strftime("%Y-%m-%d %H:%M:%S"), close, close, close, close, 1, at(landed)
    # Minute 0 was first sent too high, minute 10 landed late, minute 20 after its look-back.
    feed = feed_df(spark, [sent(1, 0, 9.0, 1), sent(2, 0, 1.0, 2), sent(3, 10, 9.0, 11), sent(3, 10, 9.0, 11), sent(4, 20, 9.0, 40)])
    rules = rules_df(spark, [("r", "high", " a", "close", None, "gt", 5.0, 120, None, False), ("p", "paused", "A", "close", None, "gt", 5.0, 120, None, True)])
    runs = firing_runs(valid_rows(validate_bars(feed)), rules)
    got = [tuple(x.replace(tzinfo=UTC) if isinstance(x, dt.datetime) else x for x in r) for r in review_alerts(runs).orderBy("started").collect()]
    assert got == [("r", at(1), at(1), "false_alarm", at(1)), ("r", at(10), at(12), "seen", at(11)), ("r", at(20), at(22), "missed", None)]
    assert not review_alerts(firing_runs(valid_rows(validate_bars(feed.limit(0))), rules)).collect()


def test_a_ticker_that_never_moves_has_no_correlation(spark):
    # B rises and falls with A, FLAT keeps its price, NONE has no bars.
    lists = spark.createDataFrame([(1, s, at(0, -9), None) for s in ("A", "B", "FLAT", "NONE")], schemas.WATCHLISTS)
    closes = {"A": (10, 20, 10, 30), "B": (1, 2, 1, 3), "FLAT": (5, 5, 5, 5)}
    rows = [bar(s, at(m), c) for s, own in closes.items() for m, c in enumerate(own)]
    got = {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation and round(r.correlation, 9)) for r in watchlist_correlation(prices_df(spark, rows), lists, at(0)).collect()}
    assert got == {("A", "B"): (3, 1.0), ("A", "FLAT"): (3, None), ("B", "FLAT"): (3, None)}
