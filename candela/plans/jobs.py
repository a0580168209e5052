"""Runnable jobs: every query bound to a folder of tables, ``job(spark, data_dir, **params)``.

``data_dir`` holds the landed feed (``bar_feed``, ``fetch_log``), the
watch-lists, the current ``price_store`` / ``indicator_store`` and the
``alert_rules``. Parameters left out take the documented defaults; the clock
defaults to the newest time in the data (see plans/defaults.py).

Jobs that maintain tables (merges, retention, refreshes, outboxes) write to a
:class:`TableStore`. Without an explicit ``store_root`` they seed a fresh
store under the session's checkpoint folder from the files in ``data_dir``,
so the given input files are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import as_timestamp, utc_date
from candela.operators import activity as act
from candela.operators import alert_review as ar
from candela.operators import alerts as al
from candela.operators import daily as dy
from candela.operators import feed as fd
from candela.operators import indicators as ind
from candela.operators import merge as mg
from candela.operators import quality as qa
from candela.operators import reads as rd
from candela.operators import strategies as st
from candela.operators import watchlists as wl
from candela.plans.defaults import from_micros, latest_event, max_time, time_span
from candela.plans.store import TableStore, dates_of, gather, release, stage
from candela.session import configure, new_scratch_dir
from candela.sources import read_table


def _prices(spark, data_dir, store_root=None):
    """The prices table that an ingest maintains under ``store_root``, or the one of ``data_dir``."""
    return TableStore(spark, store_root).read("prices") if store_root else read_table(spark, data_dir, "price_store")


def _indicators(spark, data_dir, store_root=None):
    return TableStore(spark, store_root).read("indicators") if store_root else read_table(spark, data_dir, "indicator_store")


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "bar_feed")


def _rules(spark, data_dir):
    return read_table(spark, data_dir, "alert_rules")


def _run_clock(spark, data_dir):
    """Run time of an ingest: when the newest provider response landed."""
    return max_time(_feed(spark, data_dir), "fetched_at")


def open_store(spark: SparkSession, data_dir: str, label: str, tables=("prices",),
               store_root: str | None = None) -> TableStore:
    """A table store; a fresh one is seeded from ``data_dir`` when no root is given."""
    if store_root is not None:
        return TableStore(spark, store_root)
    store = TableStore(spark, new_scratch_dir(spark, label))
    seeds = {"prices": _prices, "indicators": _indicators}
    for name in tables:
        store.write_all(name, seeds[name](spark, data_dir))
    return store


# ------------------------------------------------------------------ feed

def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return fd.normalize_bars(_feed(spark, data_dir))


def validate_bars(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Label every one-minute row; write valid rows and the quarantine as tables."""
    configure(spark)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "validate"))
    validated = stage(fd.validate_bars(_feed(spark, data_dir)))
    store.write_plain("valid_bars", fd.valid_rows(validated))
    store.write_plain("quarantine", fd.quarantined_rows(validated))
    return validated


def final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return fd.final_bars(_feed(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return fd.quarantine_summary(_feed(spark, data_dir))


def daily_history_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the clean daily history table and return it."""
    configure(spark)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "daily-history"))
    daily = fd.daily_history(_feed(spark, data_dir))
    store.write_all("daily_bars", daily, time_col="date")
    return store.read("daily_bars").select("symbol", "date", "o", "h", "l", "c", "v")


# ------------------------------------------------------------ indicators

def compute_indicators(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return ind.compute_indicators(_prices(spark, data_dir, store_root))


def ema(spark: SparkSession, data_dir: str, spans=ind.DEFAULT_SPANS, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return ind.ema(_prices(spark, data_dir, store_root), spans)


def sma(spark: SparkSession, data_dir: str, period: int = 20, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return ind.sma(_prices(spark, data_dir, store_root), period)


def rsi(spark: SparkSession, data_dir: str, period: int = ind.RSI_PERIOD, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return ind.rsi(_prices(spark, data_dir, store_root), period)


def ema_history(spark: SparkSession, data_dir: str, spans=ind.DEFAULT_SPANS, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return ind.ema_history(_prices(spark, data_dir, store_root), spans)


def rsi_history(spark: SparkSession, data_dir: str, period: int = ind.RSI_PERIOD,
                store_root: str | None = None) -> DataFrame:
    configure(spark)
    return ind.rsi_history(_prices(spark, data_dir, store_root), period)


def sma_history(spark: SparkSession, data_dir: str, period: int = 20, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return ind.sma_history(_prices(spark, data_dir, store_root), period)


def resample_bars(spark: SparkSession, data_dir: str, interval: str = "5m", store_root: str | None = None) -> DataFrame:
    configure(spark)
    return dy.resample_bars(_prices(spark, data_dir, store_root), interval)


def candle_indicators(spark: SparkSession, data_dir: str, interval: str = "5m",
                      store_root: str | None = None) -> DataFrame:
    """Gated session indicators over candles; ts is the candle's bucket start."""
    configure(spark)
    candles = dy.resample_bars(_prices(spark, data_dir, store_root), interval)
    return ind.compute_indicators(candles, ts_col="bucket_start")


def crossover_backtest(spark: SparkSession, data_dir: str, fast: int = 9, slow: int = 21, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return st.crossover_backtest(_prices(spark, data_dir, store_root), fast, slow)


# ------------------------------------------------------------------ reads

def scan_prices(spark: SparkSession, data_dir: str, start=None, end=None, symbols=None,
                store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.scan_prices(_prices(spark, data_dir, store_root), start, end, symbols)


def scan_indicators(spark: SparkSession, data_dir: str, start=None, end=None, symbols=None,
                    indicator_type=None, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.scan_indicators(_indicators(spark, data_dir, store_root), start, end, symbols, indicator_type)


def recent_quotes(spark: SparkSession, data_dir: str, as_of=None, symbol=None, limit: int = 100,
                  hours: int = 24, store_root: str | None = None) -> DataFrame:
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    as_of = as_of if as_of is not None else max_time(prices)
    return rd.recent_quotes(prices, as_of, symbol, limit, hours)


def recent_indicators(spark: SparkSession, data_dir: str, as_of=None, symbol=None, indicator_type=None,
                      period=None, limit: int = 100, hours: int = 24, store_root: str | None = None) -> DataFrame:
    configure(spark)
    indicators = _indicators(spark, data_dir, store_root)
    as_of = as_of if as_of is not None else max_time(indicators)
    return rd.recent_indicators(indicators, as_of, symbol, indicator_type, period, limit, hours)


def latest_prices(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.latest_prices(_prices(spark, data_dir, store_root))


def latest_quotes(spark: SparkSession, data_dir: str, symbols=None, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.latest_quotes(_prices(spark, data_dir, store_root), symbols)


def latest_indicators(spark: SparkSession, data_dir: str, symbol=None, indicator_type=None,
                      store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.latest_indicators(_indicators(spark, data_dir, store_root), symbol, indicator_type)


def previous_prices(spark: SparkSession, data_dir: str, gap_minutes: int = 1, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.previous_prices(_prices(spark, data_dir, store_root), gap_minutes)


def market_summary(spark: SparkSession, data_dir: str, gap_minutes: int = 1, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.market_summary(_prices(spark, data_dir, store_root), gap_minutes)


def price_changes(spark: SparkSession, data_dir: str, gaps=(1, 60, 1440, 10080), store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.price_changes(_prices(spark, data_dir, store_root), gaps)


def list_symbols(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.list_symbols(_prices(spark, data_dir, store_root))


def available_indicators(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return rd.available_indicators(_indicators(spark, data_dir, store_root))


def daily_aggregates(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return dy.daily_aggregates(_prices(spark, data_dir, store_root))


def daily_bar_context(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return dy.daily_bar_context(_prices(spark, data_dir, store_root))


# ---------------------------------------------------------------- series

def _chart_range(df, start, end, days: int = 7):
    if start is None or end is None:
        as_of = max_time(df)
        if as_of is None:
            return start, end
        end = end if end is not None else as_of
        start = start if start is not None else as_of - dt.timedelta(days=days)
    return start, end


def close_series(spark: SparkSession, data_dir: str, start=None, end=None, store_root: str | None = None) -> DataFrame:
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    start, end = _chart_range(prices, start, end)
    return dy.close_series(prices, start, end)


def volume_series(spark: SparkSession, data_dir: str, start=None, end=None, store_root: str | None = None) -> DataFrame:
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    start, end = _chart_range(prices, start, end)
    return dy.volume_series(prices, start, end)


def ema_series(spark: SparkSession, data_dir: str, start=None, end=None, period: int = 21,
               store_root: str | None = None) -> DataFrame:
    configure(spark)
    indicators = _indicators(spark, data_dir, store_root)
    start, end = _chart_range(indicators, start, end)
    return dy.ema_series(indicators, start, end, period)


def rsi_series(spark: SparkSession, data_dir: str, start=None, end=None, period: int = 14,
               store_root: str | None = None) -> DataFrame:
    configure(spark)
    indicators = _indicators(spark, data_dir, store_root)
    start, end = _chart_range(indicators, start, end)
    return dy.rsi_series(indicators, start, end, period)


def wide_series(spark: SparkSession, data_dir: str, symbols=("QXTR",), start=None, end=None,
                store_root: str | None = None) -> DataFrame:
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    start, end = _chart_range(prices, start, end)
    return dy.wide_series(prices, symbols, start, end)


# ---------------------------------------------------------------- alerts

def evaluate_alerts(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    as_of = as_of if as_of is not None else max_time(prices)
    return al.evaluate_alerts(_rules(spark, data_dir), prices, _indicators(spark, data_dir, store_root), as_of)


def _alert_period(prices, start, end):
    if start is None or end is None:
        lo, hi = time_span(prices)
        start = start if start is not None else lo
        end = end if end is not None else hi
    return start, end


def alert_transitions(spark: SparkSession, data_dir: str, start=None, end=None,
                      store_root: str | None = None) -> DataFrame:
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    start, end = _alert_period(prices, start, end)
    return al.alert_transitions(_rules(spark, data_dir), prices, _indicators(spark, data_dir, store_root), start, end)


def alert_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which alerts the live feed gave, missed or gave wrongly; the runs are made once, as several steps read them."""
    configure(spark)
    runs = stage(ar.firing_runs(fd.valid_rows(fd.validate_bars(_feed(spark, data_dir))), _rules(spark, data_dir)))
    return ar.review_alerts(runs)


def alert_messages(spark: SparkSession, data_dir: str, start=None, end=None,
                   store_root: str | None = None) -> DataFrame:
    """Messages for the period's firing / resolved changes, appended to the outbox once.

    The store also remembers the changes, so a run goes on from the states the runs before it left.
    """
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    rules = _rules(spark, data_dir)
    start, end = _alert_period(prices, start, end)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "alerts"))
    known = None
    if store.exists("alert_changes"):
        known = (store.read("alert_changes").filter(F.col("tick") < as_timestamp(start))
                 .groupBy("rule_id").agg(F.max_by("to_state", "tick").alias("state")))
    changes = stage(al.alert_transitions(rules, prices, _indicators(spark, data_dir, store_root), start, end, known))
    messages = stage(al.alert_messages(changes, rules))
    append_new(store, "outbox", messages)
    append_new(store, "alert_changes", changes)
    release(changes)
    return messages


def append_new(store: TableStore, name: str, rows: DataFrame) -> None:
    """Append the rows whose (rule_id, tick) the table does not hold yet."""
    store.append(name, rows.join(store.read(name).select("rule_id", "tick"), ["rule_id", "tick"], "left_anti"), time_col="tick")


# ----------------------------------------------------------- watch-lists

def _watch_clock(spark, data_dir):
    return latest_event(read_table(spark, data_dir, "watchlists"), ["added_at", "removed_at"])


def watchlist_symbols(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    as_of = as_of if as_of is not None else _watch_clock(spark, data_dir)
    return wl.watchlist_symbols(read_table(spark, data_dir, "watchlists"), as_of)


def watchlist_bars(spark: SparkSession, data_dir: str, list_id=None, as_of=None) -> DataFrame:
    configure(spark)
    as_of = as_of if as_of is not None else _run_clock(spark, data_dir)
    return wl.watchlist_bars(_feed(spark, data_dir), read_table(spark, data_dir, "watchlists"), as_of, list_id)


def watchlist_correlation(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    configure(spark)
    as_of = as_of if as_of is not None else _watch_clock(spark, data_dir)
    return wl.watchlist_correlation(_prices(spark, data_dir, store_root), read_table(spark, data_dir, "watchlists"), as_of)


def watchlist_day_change(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """How each watch-list stands against the previous close, all day long."""
    configure(spark)
    as_of = as_of if as_of is not None else _watch_clock(spark, data_dir)
    return act.watchlist_day_change(_prices(spark, data_dir, store_root), read_table(spark, data_dir, "watchlists"), as_of)


def relative_volume(spark: SparkSession, data_dir: str, time_zone: str = act.EXCHANGE_ZONE, store_root: str | None = None) -> DataFrame:
    """Volume so far in the day against the usual volume by that time."""
    configure(spark)
    return act.relative_volume(_prices(spark, data_dir, store_root), time_zone)


def unfinished_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions to fetch again; the final bars are made once, as several steps read them."""
    configure(spark)
    finals = stage(fd.final_bars(_feed(spark, data_dir)).select("symbol", "ts", "fetched_at"))
    return wl.unfinished_sessions(finals, read_table(spark, data_dir, "watchlists"))


def ingest_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-ticker outcome of ingesting ``data_dir``'s feed (cleaned once, then counted)."""
    configure(spark)
    as_of = as_of if as_of is not None else _run_clock(spark, data_dir)
    feed = _feed(spark, data_dir)
    validated = stage(fd.validate_bars(feed))
    finals = stage(fd.final_bars_of_valid(fd.valid_rows(validated)))
    return wl.ingest_report(feed, read_table(spark, data_dir, "fetch_log"),
                            read_table(spark, data_dir, "watchlists"), as_of, validated=validated, finals=finals)


def ingest_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row summing up an ingest of ``data_dir``'s feed over all current tickers."""
    return wl.ingest_totals(ingest_report(spark, data_dir, as_of))


# ---------------------------------------------------------- store upkeep

def upsert_prices(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Merge the feed's final bars into the prices table; only touched dates are rewritten."""
    configure(spark)
    as_of = as_of if as_of is not None else _run_clock(spark, data_dir)
    store = open_store(spark, data_dir, "upsert-prices", ("prices",), store_root)
    batch = stage(fd.final_bars(_feed(spark, data_dir)))
    upsert_prices_into(store, batch, as_of)
    release(batch)
    return store.read("prices").select(*mg.PRICE_OUT)


def upsert_prices_into(store: TableStore, batch: DataFrame, as_of) -> list:
    dates = dates_of(batch)
    if dates:
        merge_into(store, "prices", batch, dates, mg.merge_prices, as_of)
    return dates


def merge_into(store: TableStore, name: str, batch: DataFrame, dates: list, merge, as_of, gathered: bool = False) -> None:
    """Merge the rows of ``dates`` into a stored table by ``merge(stored, batch, as_of)``.

    Dates that the table doesn't hold have nothing to merge with, so their rows need no join, and no
    shuffle either if the batch is ``gathered`` by date and ticker.
    """
    old = store.version(name)
    held = [d for d in dates if old is not None and str(d) in old.dates]
    on_held = F.coalesce(utc_date("ts").isin(held), F.lit(False))
    merged = merge(store.read(name, []), batch.filter(~on_held), as_of)
    if held:
        again = merge(store.read(name, held), batch.filter(on_held), as_of)
        merged = merged.unionByName(gather(again) if gathered else again)
    store.replace_dates(name, merged, gathered=gathered)


def upsert_indicators(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Merge indicators of the feed's final bars into the indicators table (touched dates only)."""
    configure(spark)
    as_of = as_of if as_of is not None else _run_clock(spark, data_dir)
    store = open_store(spark, data_dir, "upsert-indicators", ("indicators",), store_root)
    finals = stage(fd.final_bars(_feed(spark, data_dir)))
    batch = stage(mg.indicator_batch(finals))
    upsert_indicators_into(store, batch, as_of)
    release(finals, batch)
    return store.read("indicators").select(*mg.INDICATOR_OUT)


def upsert_indicators_into(store: TableStore, batch: DataFrame, as_of) -> list:
    """Merge staged indicators, which lie together by session as they were computed."""
    dates = dates_of(batch)
    if dates:
        merge_into(store, "indicators", batch, dates, mg.merge_indicators, as_of, gathered=True)
    return dates


def insert_missing(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Insert final bars whose key is not stored; stored rows stay as they are."""
    configure(spark)
    as_of = as_of if as_of is not None else _run_clock(spark, data_dir)
    store = open_store(spark, data_dir, "insert-missing", ("prices",), store_root)
    batch = stage(fd.final_bars(_feed(spark, data_dir)))
    dates = dates_of(batch)
    if dates:
        store.replace_dates("prices", mg.insert_missing(store.read("prices", dates), batch, as_of))
    release(batch)
    return store.read("prices").select(*mg.PRICE_OUT)


def indicator_rebuild(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Recompute indicators of every stored session and merge them into the indicators table."""
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    as_of = as_of if as_of is not None else max_time(prices)
    store = open_store(spark, data_dir, "indicator-rebuild", ("indicators",), store_root)
    batch = stage(mg.indicator_batch(prices))
    upsert_indicators_into(store, batch, as_of)
    release(batch)
    return store.read("indicators").select(*mg.INDICATOR_OUT)


def vwap(spark: SparkSession, data_dir: str, interval: str = "5m", as_of=None, store_root: str | None = None) -> DataFrame:
    """Merge volume-weighted average prices of candles and sessions into the indicators table; returns them."""
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    as_of = as_of if as_of is not None else max_time(prices)
    store = open_store(spark, data_dir, "vwap", ("indicators",), store_root)
    rows = stage(dy.vwap(prices, interval))
    upsert_indicators_into(store, rows, as_of)
    return rows


def apply_retention(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
                    store_root: str | None = None) -> DataFrame:
    """Drop rows older than the window from both tables; report rows deleted and kept.

    Whole dates go without rewriting a row. The clock defaults to the newest time of both tables.
    """
    configure(spark)
    store = open_store(spark, data_dir, "retention", ("prices", "indicators"), store_root)
    prices, indicators = store.read("prices"), store.read("indicators")
    if as_of is None:
        as_of = max((t for t in map(max_time, (prices, indicators)) if t is not None), default=None)
    report = stage(mg.retention_report(prices, indicators, as_of, days))
    for name in ("prices", "indicators"):
        expire(store, name, mg.retention_cutoff(as_of, days))
    return report


def expire(store: TableStore, name: str, cutoff) -> None:
    """Remove the rows of a stored table before ``cutoff`` (a timestamp column without input)."""
    version = store.version(name)
    moment = from_micros(store.spark.range(1).select(F.unix_micros(cutoff)).first()[0])
    if version is None or moment is None:
        return
    day = moment.date().isoformat()
    gone = [d for d in version.dates if d < day]
    last = store.read(name, [day])
    if not last.filter(F.col("ts") < cutoff).isEmpty():
        store.replace_dates(name, last.filter(F.col("ts") >= cutoff), dates=[*gone, day])
    elif gone:
        store.drop_dates(name, gone)


def refresh_daily_aggregates(spark: SparkSession, data_dir: str, dates=None,
                             store_root: str | None = None) -> DataFrame:
    """Recompute the stored daily summary for all dates or the given ones; returns the rows written."""
    configure(spark)
    prices = _prices(spark, data_dir, store_root)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "daily"))
    if dates is None:
        store.write_all("daily", dy.daily_aggregates(prices), time_col="date", notes=_prices_version(store))
        return store.read("daily")
    wanted = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates})
    store.replace_dates("daily", dy.daily_aggregates(prices.filter(F.to_date("ts").isin(wanted))), time_col="date", dates=wanted)
    return store.read("daily", wanted)


def _prices_version(store: TableStore) -> dict:
    """What a daily summary notes down: the version of the prices that it sums up."""
    return {"prices": max(store.versions("prices"), default=None)}


def refresh_changed_days(store: TableStore) -> list[str]:
    """Bring the stored daily summary up to date; returns the dates that had to be recomputed.

    Only dates whose bars were written since the last refresh are read. A date that lost all of its
    bars loses its summary.
    """
    old = store.version("daily")
    changed = store.changed_dates("prices", old.notes.get("prices") if old else None)
    if changed or old is None:
        store.replace_dates("daily", dy.daily_aggregates(store.read("prices", changed)), time_col="date", dates=changed, notes=_prices_version(store))
    return changed


def store_integrity(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return mg.store_integrity(_prices(spark, data_dir, store_root), _indicators(spark, data_dir, store_root))


# --------------------------------------------------------- data quality

def session_gaps(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return qa.session_gaps(_prices(spark, data_dir, store_root))


def indicator_drift(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return qa.indicator_drift(_prices(spark, data_dir, store_root), _indicators(spark, data_dir, store_root))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return qa.feed_latency(_feed(spark, data_dir))


def bar_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return qa.bar_repairs(_feed(spark, data_dir))


def history_reconciliation(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    return qa.history_reconciliation(_prices(spark, data_dir, store_root), _feed(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return qa.refetch_plan(read_table(spark, data_dir, "fetch_log"), _feed(spark, data_dir))
