"""The indicator stream goes on from what it keeps of a session. All rows are made up."""

import random

import oracle
from candela.operators import feed as fd
from candela.operators import indicators as ind
from candela.plans.store import TableStore
from candela.streaming import sessions
from helpers import at, feed_df


def landed(minute, price, arrived, symbol="A", fetch=1):
    return (fetch, symbol, at(minute).strftime("%Y-%m-%d %H:%M:%S+00:00"), price, price, price, price, 10, at(arrived))


def check(spark, store, rows):
    want = ind.compute_indicators(fd.final_bars(feed_df(spark, rows)))
    assert not oracle.diff(oracle.spark_rows(sessions.current(store)), oracle.spark_rows(want))


def test_no_rows_and_short_sessions_give_nothing_yet(spark, scratch):
    store, rows = TableStore(spark, scratch), []
    sessions.fold(store, feed_df(spark, []), 0)
    assert sessions.current(store).isEmpty()
    for epoch, minutes in enumerate([range(5), range(5, 12), range(12, 25)], 1):
        part = [landed(m, 10.0 + m % 7, 100 + m) for m in minutes]
        rows += part
        sessions.fold(store, feed_df(spark, part), epoch)
        check(spark, store, rows)


def test_appended_bars_read_no_stored_bars(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    rows = [landed(m, 10.0 + m % 7, 100 + m) for m in range(30)]
    sessions.fold(store, feed_df(spark, rows), 0)
    read, tables = store.read, []
    monkeypatch.setattr(store, "read", lambda name, *a, **k: tables.append(name) or read(name, *a, **k))
    part = [landed(29, 17.5, 130), landed(30, 11.0, 131)]
    sessions.fold(store, feed_df(spark, part), 1)
    assert sessions.BARS not in tables and sessions.VALUES not in tables
    monkeypatch.undo()
    check(spark, store, rows + part)


def test_any_order_and_repeated_epochs_end_equal_to_the_batch(spark, scratch):
    r = random.Random(2)
    rows = [landed(m, round(10 + r.random() * 5, 2), 100 + m + late, symbol, fetch=k)
            for symbol in "AB" for m in range(60) for k, late in enumerate([0, *([r.randint(1, 90)] if r.random() < 0.2 else [])])]
    rows.sort(key=lambda x: (x[8], r.random()))
    cuts = sorted(r.sample(range(len(rows)), 2))
    store, done = TableStore(spark, scratch), []
    for epoch, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        part = rows[a:b] + r.sample(done, min(len(done), 10))
        for _ in range(1 + epoch % 2):
            sessions.fold(store, feed_df(spark, part), epoch)
        done += part
    check(spark, store, done)


def test_new_sessions_are_stored_without_their_sums(spark, scratch, monkeypatch):
    stored, stage = [], sessions.stage
    monkeypatch.setattr(sessions, "stage", lambda df, label: stored.append(df.columns) or stage(df, label))
    store, rows = TableStore(spark, scratch), [landed(m, 10.0 + m % 7, 100 + m) for m in range(60)] + [landed(m, 5.0 + m % 3, 100 + m, "SHORT") for m in range(25)]
    sessions.fold(store, feed_df(spark, rows), 0)
    assert not any("gains" in columns for columns in stored)
    check(spark, store, rows)
