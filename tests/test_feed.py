import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.functions import parse_symbol_list
from candela.operators import feed as fd
from helpers import NOW, feed_df

T1 = dt.datetime(2024, 3, 12, 18, 0, tzinfo=dt.timezone.utc)
T2 = T1 + dt.timedelta(hours=1)


def test_cent_rounding_is_half_even_on_the_scaled_double(spark):
    rows = [(1, "AAPL", "2024-03-12 15:00:00", x, x, x, x, 1, T1) for x in (1.005, 1.015, 0.125, 10.245)]
    got = [r["c"] for r in fd.normalize_bars(feed_df(spark, rows)).orderBy("o").collect()]
    assert got == [0.12, 1.0, 1.01, 10.24]


def test_time_forms_and_symbols(spark):
    rows = [
        (1, " aapl\t", "2024-03-05 10:31:00-05:00", 1.0, 1.0, 1.0, 1.0, 1, T1),
        (2, "Aapl ", "2024-03-05T15:31:00Z", 1.0, 1.0, 1.0, 1.0, 1, T1),
        (3, "AAPL", "2024-03-05 15:31:00", 1.0, 1.0, 1.0, 1.0, 1, T1),
        (4, "AAPL", "not a time", 1.0, 1.0, 1.0, 1.0, 1, T1),
        (5, "AAPL", None, 1.0, 1.0, 1.0, 1.0, 1, T1),
    ]
    out = {r["fetch_id"]: r for r in fd.normalize_bars(feed_df(spark, rows)).collect()}
    want = dt.datetime(2024, 3, 5, 15, 31)
    assert [out[i]["ts"] for i in (1, 2, 3)] == [want] * 3
    assert out[4]["ts"] is None and out[5]["ts"] is None
    assert {out[i]["symbol"] for i in out} == {"AAPL"}


def test_daily_rows_parse_the_date_column(spark):
    rows = [(1, "AAPL", None, 1.0, 2.0, 0.5, 1.5, 10, T1, "1d", "2024-03-04 00:00:00-05:00")]
    got = fd.normalize_bars(feed_df(spark, rows)).collect()[0]
    assert got["ts"] == dt.datetime(2024, 3, 4, 5, 0)


def test_nbsp_is_trimmed(spark):
    rows = [(1, "QXTR ", "2024-03-05 15:31:00", 1.0, 1.0, 1.0, 1.0, 1, T1)]
    assert fd.normalize_bars(feed_df(spark, rows)).collect()[0]["symbol"] == "QXTR"


def test_validation_reasons_in_order(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, "  ", "2024-03-12 15:00:00", None, 1.0, 1.0, 1.0, 1, T1),
        (2, "A", None, None, 1.0, 1.0, 1.0, 1, T1),
        (3, "A", "2024-03-12 15:00:00", None, nan, 1.0, 1.0, None, T1),
        (4, "A", "2024-03-12 15:00:00", 1.0, nan, 1e9, 1.0, None, T1),
        (5, "A", "2024-03-12 15:00:00", 1.0, inf, 1.0, 1.0, 1, T1),
        (6, "A", "2024-03-12 15:00:00", 1.0, 1e8, 1.0, 1.0, 1, T1),
        (7, "A", "2024-03-12 15:00:00", 1.0, 1.0, 1.0, 1.0, None, T1),
        (8, "A", "2024-03-12 15:00:00", -1.0, 0.0, 5.0, 0.0, -3, T1),
        (9, "A", "2024-03-12 15:00:00", 99_999_999.99, 1.0, 1.0, 1.0, 0, T1),
    ]
    got = {r["fetch_id"]: r["reason"] for r in fd.validate_bars(feed_df(spark, rows)).collect()}
    assert got == {1: "symbol", 2: "ts", 3: "price_null", 4: "price_not_finite", 5: "price_not_finite",
                   6: "price_range", 7: "volume_null", 8: None, 9: None}


def test_final_bars_latest_arrival_wins_and_order_does_not_matter(spark):
    t = "2024-03-12 15:00:00"
    rows = [
        (1, "AAPL", t, 10.0, 11.0, 9.0, 10.5, 100, T1),            # partial bar
        (2, "AAPL", t, 10.0, 12.0, 9.0, 11.5, 250, T2),            # revised later
        (2, "AAPL", t, 10.0, 12.0, 9.0, 11.5, 250, T2),            # landed twice
        (3, "AAPL", t, 10.0, 12.0, 9.0, 11.0, 250, T2),            # same arrival, smaller fetch id wins? no: 3 > 2
        (4, "aapl ", "2024-03-12 15:01:00", 1.0, 1.0, 1.0, 1.0, 5, T1),
    ]
    df = feed_df(spark, rows)
    out = {r["ts"]: r for r in fd.final_bars(df).collect()}
    assert len(out) == 2
    bar = out[dt.datetime(2024, 3, 12, 15, 0)]
    assert (bar["fetch_id"], float(bar["c"]), bar["v"]) == (3, 11.0, 250)
    shuffled = fd.final_bars(df.union(df).orderBy(F.rand(5)).repartition(3))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, fd.final_bars(df).collect()))


def test_daily_history_latest_wins_and_bad_rows_drop(spark):
    rows = [
        (1, "msft", None, 1.0, 2.0, 0.5, 1.5, 10, T1, "1d", "2024-03-04 00:00:00-05:00"),
        (2, "MSFT", None, 1.0, 2.0, 0.5, 1.75, 20, T2, "1d", "2024-03-04 00:00:00-05:00"),
        (3, "MSFT", None, float("nan"), 2.0, 0.5, 1.5, 10, T2, "1d", "2024-03-05 00:00:00-05:00"),
        (4, "MSFT", None, 1.0, 2.0, 0.5, 1.5, None, T2, "1d", "2024-03-06 00:00:00-05:00"),
        (5, "MSFT", None, 1.0, 2.0, 0.5, 1.5, 10, T2, "1d", "garbage"),
    ]
    out = fd.daily_history(feed_df(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0]["date"], float(out[0]["c"]), out[0]["v"]) == (dt.date(2024, 3, 4), 1.75, 20)


def test_quarantine_summary_counts_repeats(spark):
    rows = [(1, "A", None, 1.0, 1.0, 1.0, 1.0, 1, T1)] * 3 + [(2, "A", None, 1.0, 1.0, 1.0, 1.0, 1, T2)]
    got = fd.quarantine_summary(feed_df(spark, rows)).collect()
    assert [(r["symbol"], r["reason"], r["rejected_rows"], r["fetches"]) for r in got] == [("A", "ts", 4, 2)]


@pytest.mark.parametrize("text,expected", [
    (None, None), ("", None), (" , ", []), ([], []),
    ("aapl, MSFT ,aapl,, goog", ["AAPL", "MSFT", "GOOG"]),
])
def test_symbol_lists(text, expected):
    assert parse_symbol_list(text) == expected


def test_feed_scan_prunes_columns(spark, sf001):
    from candela.sources import read_table
    plan = fd.final_bars(read_table(spark, sf001, "bar_feed"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bar_interval), EqualTo(bar_interval,1m)]" in plan
    assert "Date:" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert NOW.year == 2024
