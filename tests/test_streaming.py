"""Streams end equal to their batch twins, however the feed is cut and across a restart."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

import oracle
from candela.operators import alerts as al
from candela.operators import feed as fd
from candela.operators import indicators as ind
from candela.operators import merge as mg
from candela.operators import reads as rd
from candela.plans.defaults import time_span
from candela.plans.jobs import open_store
from candela.plans.store import TableStore
from candela.sources import read_table
from candela.streaming import jobs as sj
from candela.streaming import sessions
from helpers import at, feed_df, rules_df


def _land(source_dir, files=6, seed=0):
    """Split the landed feed into files in a shuffled (not arrival) order; returns their paths."""
    table = pq.read_table(os.path.join(source_dir, "bar_feed.parquet"))
    ids = sorted(set(table.column("fetch_id").to_pylist()))
    random.Random(seed).shuffle(ids)
    groups = [set(ids[k::files]) for k in range(files)]
    folder = tempfile.mkdtemp(prefix="candela-landing-")
    staged = tempfile.mkdtemp(prefix="candela-staged-")
    paths = []
    fetch = table.column("fetch_id").to_pylist()
    for k, group in enumerate(groups):
        mask = [f in group for f in fetch]
        path = os.path.join(staged, f"bar_feed-{k:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return folder, paths


def _publish(folder, paths):
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def batch_finals(spark, sf0001):
    return fd.final_bars(read_table(spark, sf0001, "bar_feed")).cache()


def test_ingest_stream_restart_equals_batch(spark, sf0001, batch_finals):
    folder, paths = _land(sf0001)
    store = open_store(spark, sf0001, "t-stream-ingest", ("prices", "indicators"))
    _publish(folder, paths[:3])
    _run(sj.start_ingest_stream(spark, folder, store, sj.CATCH_UP))
    _publish(folder, paths[3:])
    _run(sj.start_ingest_stream(spark, folder, store, sj.CATCH_UP, max_files_per_trigger=1))
    _run(sj.start_ingest_stream(spark, folder, store, sj.CATCH_UP))
    cols = ["symbol", "ts", "o", "h", "l", "c", "v"]
    got = oracle.spark_rows(store.read("prices").select(*cols))
    target = read_table(spark, sf0001, "price_store")
    want = oracle.spark_rows(mg.merge_prices(target, batch_finals, "2024-04-01").select(*cols))
    assert not oracle.diff(got, want)
    stored = oracle.spark_rows(store.read("indicators").select("symbol", "ts", "indicator_type", "period"))
    assert len(stored) == len(set(stored))


def test_indicator_stream_any_cut_equals_batch(spark, sf0001, batch_finals):
    want = oracle.spark_rows(ind.compute_indicators(batch_finals))
    for cut in (1, 4):
        folder, paths = _land(sf0001, files=5, seed=cut)
        _publish(folder, paths)
        store = TableStore(spark, tempfile.mkdtemp(prefix="candela-si-"))
        _run(sj.start_indicator_stream(spark, folder, store, sj.CATCH_UP, max_files_per_trigger=cut))
        got = oracle.spark_rows(sessions.current(store))
        assert not oracle.diff(got, want)


def test_quote_stream_equals_newest_final_bar(spark, sf0001, batch_finals):
    folder, paths = _land(sf0001, files=4, seed=3)
    store = TableStore(spark, tempfile.mkdtemp(prefix="candela-sq-"))
    _publish(folder, paths[:2])
    _run(sj.start_quote_stream(spark, folder, store, sj.CATCH_UP))
    _publish(folder, paths[2:])
    _run(sj.start_quote_stream(spark, folder, store, sj.CATCH_UP, max_files_per_trigger=1))
    got = oracle.spark_rows(store.read_plain(sj.QUOTE_TABLE))
    want = oracle.spark_rows(rd.latest_quotes(batch_finals))
    assert not oracle.diff(got, want)


def test_alert_stream_restart_equals_batch_replay(spark, sf0001, batch_finals):
    rules = read_table(spark, sf0001, "alert_rules")
    lo, hi = time_span(batch_finals)
    want = oracle.spark_rows(al.feed_alert_transitions(rules, batch_finals, lo, hi))
    folder, paths = _land(sf0001, files=5, seed=8)
    store = TableStore(spark, tempfile.mkdtemp(prefix="candela-sa-"))
    _publish(folder, paths[:2])
    _run(sj.start_alert_stream(spark, folder, rules, store, sj.CATCH_UP, max_files_per_trigger=1))
    _publish(folder, paths[2:])
    _run(sj.start_alert_stream(spark, folder, rules, store, sj.CATCH_UP, max_files_per_trigger=2))
    got = oracle.spark_rows(sj.alert_changes(store, rules))
    assert not oracle.diff(got, want)


def test_alerts_of_bars_off_the_minute_and_of_no_bars(spark, scratch):
    # Made-up bars: one between two minutes, then a late one, a day's gap and a repeated response.
    rules = rules_df(spark, [("up", "up", "A", "close", None, "gt", 10.0, 120, None, False), ("b", "b", "B", "volume", None, "lt", 5.0, 60, None, False)])
    text = lambda s: (at(0) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S+00:00")
    bar = lambda s, c, arrived: (arrived, "A", text(s), c, c, c, c, 1, at(arrived))
    parts = [[], [bar(30, 11.0, 1)], [bar(600, 9.0, 20), bar(-200, 12.0, 21)], [bar(86_400, 11.0, 22), bar(30, 11.0, 1)], [bar(630, 13.0, 23)]]
    store, done = TableStore(spark, f"{scratch}/store"), []
    for k, part in enumerate(parts):
        feed_df(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        _run(sj.start_alert_stream(spark, f"{scratch}/landed", rules, store, sj.CATCH_UP))
        done += part
        finals = fd.final_bars(feed_df(spark, done))
        want = al.feed_alert_transitions(rules, finals, *time_span(finals)) if done else rules.limit(0)
        assert not oracle.diff(oracle.spark_rows(sj.alert_changes(store, rules)), oracle.spark_rows(want)), k


def test_quarantine_stream_counts_responses_once(spark, sf0001):
    folder, paths = _land(sf0001, files=3, seed=5)
    store = TableStore(spark, tempfile.mkdtemp(prefix="candela-sz-"))
    _publish(folder, paths[:1])
    _run(sj.start_quarantine_stream(spark, folder, store, sj.CATCH_UP))
    _publish(folder, paths[1:])
    _run(sj.start_quarantine_stream(spark, folder, store, sj.CATCH_UP, max_files_per_trigger=1))
    want = oracle.spark_rows(fd.quarantine_summary(read_table(spark, sf0001, "bar_feed")))
    assert want and not oracle.diff(oracle.spark_rows(sj.quarantine_summary(store)), want)
