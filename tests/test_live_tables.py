"""New and empty stores, folders of landed files, provider times and filters, with rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela import schemas
from candela.functions import parse_provider_time
from candela.operators import merge as mg
from candela.operators import reads as rd
from candela.operators import watchlists as wl
from candela.operators.indicators import rsi_rounded
from candela.plans import ingest, jobs
from candela.plans.store import TableStore
from candela.sources import read_feed_stream, read_table
from candela.streaming import state
from helpers import at, feed_df, prices_df


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05 10:31:00-05:00", "2024-03-05 15:31:00"),
    ("2024-03-05 10:31:00.000-05:00", "2024-03-05 15:31:00"),
    ("2024-03-05T15:31:00Z", "2024-03-05 15:31:00"),
    ("2024-03-05T15:31:00.000Z", "2024-03-05 15:31:00"),
    ("2024-03-05 15:31:00", "2024-03-05 15:31:00"),
    ("2024-03-05 15:31", "2024-03-05 15:31:00"),
    ("2024-03-05 10:31-05:00", "2024-03-05 15:31:00"),
    ("2024-03-05 10:31:00-0500", "2024-03-05 15:31:00"),
    ("2024-03-05 10:31:00-05", "2024-03-05 15:31:00"),
    ("2024-03-05", "2024-03-05 00:00:00"),
    ("10:31:00", None), ("2024-03", None), ("soon", None), ("", None), (None, None),
])
def test_provider_times(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_provider_time("t").cast("string")).first()
    assert row[0] == expected


def test_rsi_is_rounded_once(spark):
    row = spark.range(1).select(rsi_rounded(F.lit(19801), F.lit(200)), rsi_rounded(F.lit(0), F.lit(0)), rsi_rounded(F.lit(5), F.lit(0))).first()
    assert tuple(row) == (99.0, None, 100.0)


def test_filters_that_name_nothing_match_nothing(spark, sf0001):
    prices = read_table(spark, sf0001, "price_store")
    assert rd.scan_prices(prices, symbols=None).count() == prices.count()
    for nothing in ([], [" "], " , "):
        assert rd.scan_prices(prices, symbols=nothing).isEmpty()
    assert rd.latest_quotes(prices, " , ").isEmpty() and not rd.latest_quotes(prices, "").isEmpty()
    assert rd.recent_quotes(prices, "2024-03-06", symbol="  ").isEmpty()


def test_stream_reads_a_folder_of_part_files(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "bar_feed")
    feed.repartition(3).write.parquet(f"{scratch}/bar_feed.parquet")
    stream = read_feed_stream(spark, scratch, file_glob="bar_feed*.parquet")
    query = stream.writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed").count() == feed.count()


def test_new_store_serves_what_was_ingested(spark, sf0001, scratch):
    root = f"{scratch}/store"
    assert jobs.recent_quotes(spark, sf0001, store_root=root).isEmpty()
    stored = ingest.ingest_run(spark, sf0001, store_root=root)
    rows = stored.count()
    assert rows > 0
    newest = {r["symbol"]: r["ts"] for r in stored.groupBy("symbol").agg(F.max("ts").alias("ts")).collect()}
    quotes = jobs.latest_quotes(spark, sf0001, store_root=root).collect()
    assert {r["symbol"]: r["timestamp"] for r in quotes} == newest
    assert jobs.market_summary(spark, sf0001, store_root=root).count() == len(newest)
    before = TableStore(spark, root).read("indicators").count()
    assert jobs.indicator_rebuild(spark, sf0001, store_root=root).count() == before

    later = max(newest.values()) + dt.timedelta(days=400)
    jobs.apply_retention(spark, sf0001, as_of=later, store_root=root)
    assert TableStore(spark, root).read("prices").isEmpty()
    assert ingest.ingest_run(spark, sf0001, store_root=root).count() == rows


def test_dates_without_stored_rows_are_merged_without_a_join(spark, scratch):
    store = TableStore(spark, scratch)
    store.write_all("prices", prices_df(spark, [("A", at(0), 1, 1, 1, 1, 1)]))
    batch = prices_df(spark, [("A", at(0), 2, 2, 2, 2, 2), ("A", at(0, day=1), 3, 3, 3, 3, 3)])
    assert "Join" not in mg.merge_prices(store.read("prices", []), batch, at(9))._jdf.queryExecution().optimizedPlan().toString()
    jobs.upsert_prices_into(store, batch, at(9))
    assert sorted((r.ts.day, float(r.c), r.created_at is None) for r in store.read("prices").collect()) == [(12, 2.0, True), (13, 3.0, False)]


def test_the_first_bars_of_a_date_are_not_compared_with_stored_ones(spark, scratch, monkeypatch):
    store, text = TableStore(spark, scratch), lambda m, day: at(m, day).strftime("%Y-%m-%d %H:%M:%S+00:00")
    bar = lambda m, day, price, arrived: (arrived, "A", text(m, day), price, price, price, price, 1, at(arrived, day=2))
    read, tables = store.read, []
    monkeypatch.setattr(store, "read", lambda name, *a, **k: tables.append(name) or read(name, *a, **k))
    changed, dates = state.fold_batch(store, feed_df(spark, [bar(0, 0, 1.0, 5), bar(1, 0, 1.0, 5)]), 0)
    assert changed.count() == 2 and len(dates) == 1 and not tables
    # One bar is older than the stored one, one is newer, and one begins a date.
    changed, dates = state.fold_batch(store, feed_df(spark, [bar(0, 0, 2.0, 4), bar(1, 0, 3.0, 6), bar(0, 1, 4.0, 6)]), 1)
    assert sorted(float(r.c) for r in changed.collect()) == [3.0, 4.0] and len(dates) == 2
    assert sorted(float(r.c) for r in state.versions(store).collect()) == [1.0, 3.0, 4.0]


def test_the_report_of_a_run_counts_the_indicators_already_computed(spark, scratch, monkeypatch):
    # The first date has stored bars, which the report leaves out; the second one is new.
    store, text = TableStore(spark, scratch), lambda m, day: at(m, day).strftime("%Y-%m-%d %H:%M:%S+00:00")
    store.write_all("prices", prices_df(spark, [("A", at(m), 1 + m % 3, 9, 1, 1 + m % 3, 1) for m in range(30)]))
    feed = feed_df(spark, [(1, "A", text(m, day), 2.0, 9.0, 1.0, 2.0 + m % 5, 1, at(0, day=2)) for day in (0, 1) for m in range(30, 55)])
    log, lists = spark.createDataFrame([], schemas.FETCH_LOG), spark.createDataFrame([(1, "A", at(0, -9), None), (1, "B", at(0, -9), None)], schemas.WATCHLISTS)
    want = sorted(map(str, wl.ingest_report(feed, log, lists, at(0, day=2)).collect()))
    monkeypatch.setattr(wl, "compute_indicators", None)
    ingest.run_ingest(spark, feed, store, at(0, day=2), log, lists)
    assert sorted(map(str, store.read_plain("ingest_report").collect())) == want
