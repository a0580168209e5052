import datetime as dt

import pytest

from candela.operators import daily as dy
from candela.operators import reads as rd
from helpers import NOW, at, indicators_df, prices_df


@pytest.fixture
def quote_prices(spark):
    rows = [("AAPL", at(-k), 150 + k, 151 + k, 149.5 + k, 150.5 + k, 1_000_000 + 10_000 * k) for k in (1, 2, 3)]
    rows.append(("MSFT", at(-5), 300, 301, 299.5, 300.5, 800_000))
    return prices_df(spark, rows)


@pytest.fixture
def quote_indicators(spark):
    return indicators_df(spark, [("AAPL", at(-1), "ema", 150.25, 21), ("AAPL", at(-1), "rsi", 65.5, 14)])


def test_latest_quotes(quote_prices):
    got = {r["symbol"]: r["close"] for r in rd.latest_quotes(quote_prices).collect()}
    assert got == {"AAPL": 151.5, "MSFT": 300.5}


def test_latest_quotes_list_parsing(quote_prices):
    got = [r["symbol"] for r in rd.latest_quotes(quote_prices, " aapl, ,AAPL,nope").collect()]
    assert got == ["AAPL"]


def test_market_summary(quote_prices):
    rows = {r["symbol"]: r for r in rd.market_summary(quote_prices).collect()}
    assert float(rows["AAPL"]["price_change"]) == -2.0
    assert round(rows["AAPL"]["price_change_percent"], 4) == -1.3029
    assert float(rows["MSFT"]["price_change"]) == 0.0 and rows["MSFT"]["price_change_percent"] == 0.0
    assert [r["symbol"] for r in rd.market_summary(quote_prices).collect()] == ["AAPL", "MSFT"]


def test_previous_close_of_zero_gives_zero_percent(spark):
    df = prices_df(spark, [("Z", at(-3), 0, 0, 0, 0, 1), ("Z", at(-1), 1, 1, 1, 1, 1)])
    row = rd.market_summary(df).collect()[0]
    assert float(row["price_change"]) == 1.0 and row["price_change_percent"] == 0.0


def test_previous_prices_strict_cutoff(quote_prices):
    got = {r["symbol"]: r["previous_ts"] for r in rd.previous_prices(quote_prices).collect()}
    assert got["AAPL"] == at(-3).replace(tzinfo=None)
    assert got["MSFT"] == at(-5).replace(tzinfo=None)


def test_catalogue(quote_indicators):
    rows = {r["indicator_type"]: (r["periods"], r["total_types"])
            for r in rd.available_indicators(quote_indicators).collect()}
    assert rows == {"ema": ([21], 2), "rsi": ([14], 2)}


def test_recent_quotes_global_limit_and_filters(quote_prices):
    rows = rd.recent_quotes(quote_prices, NOW, limit=2).collect()
    assert [(r["symbol"], r["timestamp"]) for r in rows] == [
        ("AAPL", at(-1).replace(tzinfo=None)), ("AAPL", at(-2).replace(tzinfo=None))]
    assert rd.recent_quotes(quote_prices, NOW, symbol=" msft ").count() == 1
    assert rd.recent_quotes(quote_prices, NOW + dt.timedelta(days=2)).count() == 0


@pytest.mark.parametrize("limit,hours", [(0, 24), (1001, 24), (10, 0), (10, 169)])
def test_recent_limits_are_checked(quote_prices, limit, hours):
    with pytest.raises(ValueError):
        rd.recent_quotes(quote_prices, NOW, limit=limit, hours=hours)


def test_recent_indicators_filters(quote_indicators):
    assert rd.recent_indicators(quote_indicators, NOW, indicator_type=" RSI ").count() == 1
    assert rd.recent_indicators(quote_indicators, NOW, period=21).count() == 1
    assert rd.recent_indicators(quote_indicators, NOW, period=0).count() == 2


def test_latest_indicators(quote_indicators):
    rows = rd.latest_indicators(quote_indicators, symbol="aapl", indicator_type="").collect()
    assert sorted((r["indicator_type"], r["value"]) for r in rows) == [("ema", 150.25), ("rsi", 65.5)]


def test_daily_views(spark):
    rows = [("A", at(0), 10, 12, 9, 11, 100), ("A", at(1), 11, 13, 8, 12, 200),
            ("A", at(0, day=1), 20, 21, 19, 20, 5)]
    df = prices_df(spark, rows)
    agg = {r["date"]: r for r in dy.daily_aggregates(df).collect()}
    d0 = agg[NOW.date()]
    assert (float(d0["day_low"]), float(d0["day_high"]), float(d0["day_open"]), float(d0["day_close"]),
            d0["day_volume"], d0["data_points"]) == (8.0, 13.0, 10.0, 12.0, 300, 2)
    ctx = {r["ts"]: r for r in dy.daily_bar_context(df).collect()}
    first = ctx[at(0).replace(tzinfo=None)]
    assert (float(first["day_low"]), float(first["day_open"]), float(first["day_close"]),
            first["data_points"]) == (10.0, 10.0, 12.0, 1)


def test_resample_five_minutes(spark):
    rows = [("A", NOW + dt.timedelta(minutes=i), 10 + i, 20 + i, 5 + i, 11 + i, 1) for i in range(7)]
    got = dy.resample_bars(prices_df(spark, rows), "5m").orderBy("bucket_start").collect()
    assert [(r["bars"], float(r["o"]), float(r["c"]), float(r["h"]), float(r["l"])) for r in got] == [
        (5, 10.0, 15.0, 24.0, 5.0), (2, 15.0, 17.0, 26.0, 10.0)]
    with pytest.raises(ValueError):
        dy.resample_bars(prices_df(spark, rows), "7m")


def test_wide_series_keeps_listed_tickers(quote_prices):
    out = dy.wide_series(quote_prices, ["aapl", "NOPE", "AAPL"])
    assert out.columns == ["time", "AAPL", "NOPE"]
    rows = out.collect()
    assert len(rows) == 3 and all(r["NOPE"] is None for r in rows)


def test_series_inclusive_bounds(quote_prices):
    got = dy.close_series(quote_prices, at(-3), at(-1)).collect()
    assert len(got) == 3 and [r["metric"] for r in got] == ["AAPL"] * 3
