import sys

import pandas as pd
from pyspark import cloudpickle

from candela.plans.views import register_views
from candela.sources.fetch import fetch_bars, feed_rows, fetch_log
from candela.operators import feed as fd
from candela.operators import reads as rd
from helpers import NOW, indicators_df, at


def test_views_are_queryable(spark, sf001):
    names = register_views(spark, sf001)
    assert "market_summary" in names
    n = spark.sql("SELECT count(*) FROM market_summary").collect()[0][0]
    assert n == spark.sql("SELECT count(DISTINCT symbol) FROM prices").collect()[0][0]


def test_catalogue_map(spark):
    inds = indicators_df(spark, [("A", at(0), "rsi", 50, 14), ("A", at(0), "ema", 1, 21), ("A", at(1), "ema", 1, 9)])
    row = rd.indicator_catalogue(inds).collect()[0]
    assert row["catalogue"] == {"ema": [9, 21], "rsi": [14]} and row["total_types"] == 2


def _made_up_fetcher(symbol, period, interval):
    # Invented provider responses for the test: one good ticker, one empty, one failing.
    if symbol == "INVALID":
        raise RuntimeError("no such ticker")
    if symbol == "EMPTY":
        return pd.DataFrame()
    times = [NOW + pd.Timedelta(minutes=k) for k in range(3)]
    return pd.DataFrame({"Datetime": [t.strftime("%Y-%m-%d %H:%M:%S") for t in times],
                         "Open": [1.0, 2.0, 3.0], "High": [1.5, 2.5, 3.5], "Low": [0.5, 1.5, 2.5],
                         "Close": [1.25, 2.25, 3.25], "Volume": [10, 20, 30]})


# The fetcher is shipped to the Python workers by value: they cannot import the test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_partial_failure_does_not_stop_the_fetch(spark):
    symbols = spark.createDataFrame([("AAPL",), ("EMPTY",), ("INVALID",)], "symbol string")
    fetched = fetch_bars(symbols, _made_up_fetcher, partitions=2).cache()
    status = {r["symbol"]: r["status"] for r in fetch_log(fetched).collect()}
    assert status == {"AAPL": "ok", "EMPTY": "empty", "INVALID": "error"}
    bars = fd.final_bars(feed_rows(fetched)).collect()
    assert len(bars) == 3 and {r["symbol"] for r in bars} == {"AAPL"}


def test_sizing_for_large_inputs():
    from candela.session import sizing_conf
    conf = sizing_conf(100 * 1024 ** 4, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert conf["spark.sql.files.maxPartitionBytes"] == "256m"
    assert int(sizing_conf(10 * 1024 ** 2, total_cores=8)["spark.sql.shuffle.partitions"]) == 16
