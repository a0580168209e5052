import datetime as dt

from pyspark.sql import functions as F

from candela.operators import merge as mg
from candela.plans.store import TableStore
from helpers import NOW, at, indicators_df, prices_df

RUN = NOW + dt.timedelta(hours=1)
RUN2 = NOW + dt.timedelta(hours=2)
OLD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _by_key(df):
    return {(r["symbol"], r["ts"]): r for r in df.collect()}


def test_upsert_prices_stamps_and_replay(spark):
    target = prices_df(spark, [("A", at(0), 1, 1, 1, 1, 1, OLD, OLD), ("B", at(0), 5, 5, 5, 5, 5, None, None)])
    batch = prices_df(spark, [("A", at(0), 2, 2, 2, 2, 2), ("C", at(1), 3, 3, 3, 3, 3)]).drop(
        "created_at", "updated_at")
    once = mg.merge_prices(target, batch, RUN)
    rows = _by_key(once)
    a = rows[("A", at(0).replace(tzinfo=None))]
    assert float(a["c"]) == 2.0 and a["created_at"] == OLD.replace(tzinfo=None)
    assert a["updated_at"] == RUN.replace(tzinfo=None)
    c = rows[("C", at(1).replace(tzinfo=None))]
    assert c["created_at"] == c["updated_at"] == RUN.replace(tzinfo=None)
    b = rows[("B", at(0).replace(tzinfo=None))]
    assert b["created_at"] is None and b["updated_at"] is None
    twice = mg.merge_prices(once, batch, RUN)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_insert_missing_keeps_stored_rows(spark):
    target = prices_df(spark, [("A", at(0), 1, 1, 1, 1, 1, OLD, OLD)])
    batch = prices_df(spark, [("A", at(0), 9, 9, 9, 9, 9), ("B", at(0), 3, 3, 3, 3, 3)]).drop(
        "created_at", "updated_at")
    once = mg.insert_missing(target, batch, RUN)
    rows = _by_key(once)
    assert float(rows[("A", at(0).replace(tzinfo=None))]["c"]) == 1.0
    assert rows[("B", at(0).replace(tzinfo=None))]["created_at"] == RUN.replace(tzinfo=None)
    again = mg.insert_missing(once, batch, RUN2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_merge_indicators_keeps_extras(spark):
    target = indicators_df(spark, [("A", at(0), "sma", 1.5, 20, OLD, OLD), ("A", at(0), "ema", 1.0, 9, OLD, OLD)])
    batch = spark.createDataFrame([("A", at(0), "ema", 9, 2.12345)],
                                  "symbol string, ts timestamp, indicator_type string, period int, value double")
    out = {(r["indicator_type"], r["period"]): r for r in mg.merge_indicators(target, batch, RUN).collect()}
    assert float(out[("sma", 20)]["value"]) == 1.5 and out[("sma", 20)]["updated_at"] == OLD.replace(tzinfo=None)
    assert float(out[("ema", 9)]["value"]) == 2.1235 and out[("ema", 9)]["created_at"] == OLD.replace(tzinfo=None)


def test_retention_cutoff_row_stays(spark):
    as_of = NOW
    rows = [("A", as_of - dt.timedelta(days=30), 1, 1, 1, 1, 1),
            ("A", as_of - dt.timedelta(days=30, seconds=1), 1, 1, 1, 1, 1),
            ("A", as_of, 1, 1, 1, 1, 1)]
    prices = prices_df(spark, rows)
    inds = indicators_df(spark, [("A", as_of - dt.timedelta(days=40), "ema", 1, 9)])
    report = {r["table_name"]: (r["deleted"], r["kept"])
              for r in mg.retention_report(prices, inds, as_of).collect()}
    assert report == {"prices": (1, 2), "indicators": (1, 0)}


def test_store_integrity(spark):
    prices = prices_df(spark, [("A", at(0), 1, 1, 1, 1, 1), ("A", at(0), 1, 1, 1, 1, 1)])
    inds = spark.createDataFrame(
        [("A", at(0), "ema", None, 9, None, None)],
        "symbol string, ts timestamp, indicator_type string, value decimal(10,4), period int, "
        "created_at timestamp, updated_at timestamp")
    got = sorted((r["table_name"], r["problem"], r["rows_affected"]) for r in mg.store_integrity(prices, inds).collect())
    assert got == [("indicators", "null_value", 1), ("prices", "duplicate_key", 2)]


def test_store_rewrites_only_touched_dates(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.write_all("prices", prices_df(spark, [("A", at(0), 1, 1, 1, 1, 1), ("A", at(0, day=1), 2, 2, 2, 2, 2)]))
    batch = prices_df(spark, [("A", at(0), 9, 9, 9, 9, 9)]).drop("created_at", "updated_at")
    today, tomorrow = at(0).date().isoformat(), at(0, day=1).date().isoformat()
    second = store.replace_dates("prices", mg.merge_prices(store.read("prices", [today]), batch, RUN))
    assert second.dates[tomorrow] == first.dates[tomorrow] and second.dates[today] != first.dates[today]
    assert store.changed_dates("prices", first.number) == [today]
    closes = lambda **which: {r["ts"]: float(r["c"]) for r in store.read("prices", **which).collect()}
    assert closes() == {at(0).replace(tzinfo=None): 9.0, at(0, day=1).replace(tzinfo=None): 2.0}
    assert closes(version=first.number)[at(0).replace(tzinfo=None)] == 1.0
    assert closes(dates=[tomorrow]) == {at(0, day=1).replace(tzinfo=None): 2.0}
    assert all(today in f for f in store.read("prices", [today]).inputFiles())
