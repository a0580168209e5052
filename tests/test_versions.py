"""Stored tables stay whole when runs are interrupted, and only what changed is written. All rows are made up."""

import datetime as dt

import pytest

from candela.plans import jobs
from candela.plans.ingest import merge_arrivals
from candela.plans.store import TableStore
from helpers import at, indicators_df, prices_df


def closes(store):
    return sorted((r.ts.date().isoformat(), float(r.c)) for r in store.read("prices").collect())


def day(k):
    return at(0, day=k).date().isoformat()


def test_a_killed_write_leaves_the_old_table(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.write_all("prices", prices_df(spark, [("A", at(0, day=k), 1, 1, 1, 1, 1) for k in range(3)]))

    def killed(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_publish", killed)
    with pytest.raises(KeyboardInterrupt):
        store.replace_dates("prices", prices_df(spark, [("A", at(0, day=k), 2, 2, 2, 2, 2) for k in range(2)]))
    assert closes(TableStore(spark, scratch)) == [(day(k), 1.0) for k in range(3)]


def test_a_repeated_run_starts_from_where_it_started_before(spark, scratch):
    store = TableStore(spark, scratch)
    store.write_all("prices", prices_df(spark, [("A", at(0), 1, 1, 1, 1, 1)]))
    for _ in range(3):
        store.begin("stream/7", ["prices", "indicators"])
        store.append("prices", prices_df(spark, [("A", at(1), 2, 2, 2, 2, 2)]))
        store.append("prices", prices_df(spark, [("A", at(2), 3, 3, 3, 3, 3)]))
    assert closes(store) == [(day(0), c) for c in (1.0, 2.0, 3.0)]
    store.begin("stream/8", ["prices"])
    assert len(closes(store)) == 3


def test_a_long_writer_deletes_its_old_folders(spark, scratch):
    store = TableStore(spark, scratch, keep_versions=2)
    for c in range(5):
        store.write_all("prices", prices_df(spark, [("A", at(0), c, c, c, c, 1)]))
    folders = [n for n in store._names(store.path("prices")) if not n.startswith("_")]
    assert len(folders) == 2 and closes(store) == [(day(0), 4.0)]
    assert store.read("prices", version=4).count() == 1


def test_retention_drops_whole_days_without_rewriting_the_rest(spark, scratch):
    store = TableStore(spark, scratch)
    old = store.write_all("prices", prices_df(spark, [("A", at(m, day=k), 1, 1, 1, 1, 1) for k in range(5) for m in (0, 1)]))
    store.write_all("indicators", indicators_df(spark, []))
    report = jobs.apply_retention(spark, scratch, as_of=at(1, day=32), store_root=scratch)
    assert sorted(map(tuple, report.collect())) == [("indicators", 0, 0), ("prices", 5, 5)]
    new = store.version("prices")
    assert set(new.dates) == {day(k) for k in (2, 3, 4)} and all(new.dates[day(k)] == old.dates[day(k)] for k in (3, 4))
    jobs.apply_retention(spark, scratch, as_of=at(1, day=32), store_root=scratch)
    assert store.version("prices").number == new.number


def test_retention_takes_its_clock_from_both_tables(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("prices")
    store.write_all("indicators", indicators_df(spark, [("A", at(0, day=k), "ema", 1.0, 9) for k in (0, 40)]))
    report = jobs.apply_retention(spark, scratch, store_root=scratch)
    assert sorted(map(tuple, report.collect())) == [("indicators", 1, 1), ("prices", 0, 0)]


def test_only_changed_days_are_summed_up_again(spark, scratch):
    store = TableStore(spark, scratch)
    store.write_all("prices", prices_df(spark, [("A", at(0, day=k), 1, 1, 1, 1, 1) for k in range(3)]))
    assert jobs.refresh_changed_days(store) == [day(k) for k in range(3)]
    assert jobs.refresh_changed_days(store) == []
    store.replace_dates("prices", prices_df(spark, [("A", at(0, day=1), 5, 5, 5, 5, 5)]), dates=[day(1), day(2)])
    before = store.version("daily").dates
    assert jobs.refresh_changed_days(store) == [day(1), day(2)]
    assert store.version("daily").dates[day(0)] == before[day(0)]
    kept = {r.date.isoformat(): float(r.day_close) for r in store.read("daily").collect()}
    assert kept == {day(0): 1.0, day(1): 5.0}
    assert sorted(jobs.refresh_daily_aggregates(spark, scratch, store_root=scratch).collect()) == sorted(store.read("daily").collect())


def test_a_day_without_bars_can_be_refreshed_first(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("prices")
    assert jobs.refresh_daily_aggregates(spark, scratch, store_root=scratch).isEmpty()
    assert jobs.refresh_daily_aggregates(spark, scratch, dates=[dt.date(2024, 3, 5)], store_root=scratch).isEmpty()


def test_a_daily_run_copies_only_dates_with_revised_bars(spark, scratch):
    store = TableStore(spark, scratch)
    old = store.write_all("prices", prices_df(spark, [("A", at(m, day=k), 1, 1, 1, 1, 1) for k in range(3) for m in (0, 1)]))
    arrived = [("A", at(1, day=0), 1, 1, 1, 1, 1), ("A", at(2, day=1), 2, 2, 2, 2, 2), ("A", at(1, day=2), 3, 3, 3, 3, 3), ("A", at(0, day=3), 4, 4, 4, 4, 4)]
    done = merge_arrivals(store, prices_df(spark, arrived).select("symbol", "ts", "o", "h", "l", "c", "v"), [at(0, day=k).date() for k in range(4)], at(0, day=3).date())
    assert done == {"inserted": 2, "revised": 1, "expired": 0, "changed_dates": 3}
    new = store.version("prices")
    assert new.dates[day(0)] == old.dates[day(0)] and new.dates[day(1)][:-1] == old.dates[day(1)] and not set(new.dates[day(2)]) & set(old.dates[day(2)])
    assert closes(store) == [(day(0), 1.0), (day(0), 1.0), (day(1), 1.0), (day(1), 1.0), (day(1), 2.0), (day(2), 1.0), (day(2), 3.0), (day(3), 4.0)]
    assert {r.ts.minute: r.created_at is None for r in store.read("prices", [day(2)]).collect()} == {0: True, 1: True}
