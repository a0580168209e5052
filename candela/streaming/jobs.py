"""Structured Streaming twins of the batch jobs.

Each stream reads landed provider files from a folder with the declared feed
schema, checkpoints its progress in the store, and applies every micro-batch
through ``foreachBatch`` with the same DataFrame operators as the batch jobs.
The per-batch work is idempotent and keyed by the epoch, so a restart resumes
from the checkpoint without losing or re-applying rows, and the final tables
do not depend on how the stream was cut into micro-batches.

Production triggers run every few minutes (``processingTime``); the ``run_*``
jobs use ``availableNow`` to process everything landed so far and stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions import as_timestamp, utc_date
from candela.operators import alerts as al
from candela.operators import merge as mg
from candela.operators.feed import quarantined_rows, valid_rows, validate_bars
from candela.operators.reads import quote_records
from candela.plans.defaults import from_micros, time_span
from candela.plans.jobs import merge_into, open_store, upsert_indicators_into
from candela.plans.store import TableStore, release, stage
from candela.schemas import ALERT_CHANGES
from candela.session import configure, new_scratch_dir
from candela.sources import read_feed_stream, read_table
from candela.streaming import sessions, state

INGEST_TRIGGER = {"processingTime": "5 minutes"}
LIVE_TRIGGER = {"processingTime": "1 minute"}
CATCH_UP = {"availableNow": True}
FEED_FILES = "bar_feed*.parquet"


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (stream.writeStream.queryName(name).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _touched_rows(df: DataFrame, sessions: DataFrame) -> DataFrame:
    return (df.withColumn("session_date", utc_date("ts"))
            .join(sessions, ["symbol", "session_date"], "left_semi").drop("session_date"))


# ----------------------------------------------------------------- ingest

def start_ingest_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                        trigger: dict = INGEST_TRIGGER, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuous ingest: merge landed bars into ``prices`` and refresh touched sessions' indicators.

    ``store`` must already hold ``prices`` and ``indicators``. A late or
    revised bar only wins if it is the last arrival of its key
    (``bar_versions``); its whole session is recomputed.
    """
    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        raw = batch_df.filter(F.col("bar_interval") == "1m")
        batch, dates = state.fold_batch(store, raw, epoch_id)
        if batch is None:
            return
        as_of = state.batch_clock(batch)
        winners = state.versions(store, dates).select("symbol", "ts", "o", "h", "l", "c", "v")
        merge_into(store, "prices", winners, dates, mg.merge_prices, as_of, gathered=True)
        sessions = mg.touched_sessions(batch)
        touched = _touched_rows(store.read("prices", dates), sessions)
        fresh = stage(mg.indicator_batch(touched))
        upsert_indicators_into(store, fresh, as_of)
        release(batch, fresh)

    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger, file_glob)
    return _start(stream, handle, store.path("_checkpoints/ingest"), trigger, "candela_ingest")


# ------------------------------------------------------------- indicators

def start_indicator_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                           trigger: dict = INGEST_TRIGGER, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Session indicators over the landed feed, kept equal to the batch result over final bars.

    Read them with :func:`candela.streaming.sessions.current`.
    """
    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        sessions.fold(store, batch_df.filter(F.col("bar_interval") == "1m"), epoch_id)

    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger, file_glob)
    return _start(stream, handle, store.path("_checkpoints/indicators"), trigger, "candela_indicators")


# ----------------------------------------------------------- live quotes

QUOTE_TABLE = "live_quotes"


def start_quote_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                       trigger: dict = LIVE_TRIGGER, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Newest quote per ticker as a stateful streaming aggregation.

    The state holds one struct per ticker (newest ts, then last arrival), so it
    is bounded by the number of tickers. Every trigger rewrites the small live
    table with the complete result.
    """
    valid = valid_rows(validate_bars(read_feed_stream(spark, landing_dir, max_files_per_trigger, file_glob)))
    best = F.max(F.struct("ts", "fetched_at", "fetch_id", "c", "v", "o", "h", "l")).alias("q")
    newest = valid.groupBy("symbol").agg(best)

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        rows = batch_df.select("symbol", "q.ts", F.col("q.o").cast("decimal(10,2)").alias("o"),
                               F.col("q.h").cast("decimal(10,2)").alias("h"),
                               F.col("q.l").cast("decimal(10,2)").alias("l"),
                               F.col("q.c").cast("decimal(10,2)").alias("c"), F.col("q.v").alias("v"))
        store.write_plain(QUOTE_TABLE, quote_records(rows))

    return (newest.writeStream.queryName("candela_quotes").outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", store.path("_checkpoints/quotes")).trigger(**trigger).start())


# ------------------------------------------------------------- quarantine

QUARANTINE_TABLE = "quarantine_counts"


def start_quarantine_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                            trigger: dict = LIVE_TRIGGER, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count rejected rows as they land; read the summary with :func:`quarantine_summary`.

    Each micro-batch adds one row for each ticker, reason and response. Keeping the responses makes
    their number exact, however far apart the rows of one of them arrive.
    """
    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        store.begin(f"quarantine/{epoch_id}", [QUARANTINE_TABLE])
        rejected = quarantined_rows(validate_bars(batch_df)).groupBy("symbol", "reason", "fetch_id").agg(
            F.count("*").alias("rejected_rows"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
        store.append(QUARANTINE_TABLE, rejected, time_col="first_fetched_at")

    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger, file_glob)
    return _start(stream, handle, store.path("_checkpoints/quarantine"), trigger, "candela_quarantine")


def quarantine_summary(store: TableStore) -> DataFrame:
    """Rejected rows so far for each ticker and reason, like the batch summary."""
    return store.read(QUARANTINE_TABLE).groupBy("symbol", "reason").agg(
        F.sum("rejected_rows").alias("rejected_rows"), F.count_distinct("fetch_id").alias("fetches"),
        F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"))


# ----------------------------------------------------------------- alerts

CHANGE_TABLE = "live_alert_changes"


def start_alert_stream(spark: SparkSession, landing_dir: str, rules: DataFrame, store: TableStore,
                       trigger: dict = LIVE_TRIGGER, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-minute close/volume alert states over the landed feed, kept as their changes.

    A micro-batch replaces only the changes that its bars can have an influence on; late bars are no
    exception. The ends of look-backs are stored ahead of time and count once the feed has got there.
    Read the result with :func:`alert_changes`.
    """
    active, max_lb = al.prepare_rules(al.active_rules(rules, al.PRICE_METRICS))

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        batch, dates = state.fold_batch(store, batch_df.filter(F.col("bar_interval") == "1m"), epoch_id, quarantine=False)
        if batch is None:
            return
        reach = dt.timedelta(seconds=max_lb + 120)
        days = {d + dt.timedelta(days=k) for d in dates for k in range(-reach.days - 1, reach.days + 2)}
        found, ticks = al.changes_around(batch, state.versions(store, sorted(days)), active)
        found, ticks = stage(found, "alert-changes"), stage(ticks, "alert-ticks")
        tick_s = F.unix_seconds("tick")
        kept = store.read(CHANGE_TABLE, sorted(days)).join(ticks, "rule_id", "left").groupBy(*ALERT_CHANGES.names).agg(
            F.max(F.coalesce(tick_s.between(F.col("first_s"), F.col("last_s")), F.lit(False))).alias("again")).filter(~F.col("again")).drop("again")
        old = store.version(CHANGE_TABLE)
        bounds = [t for t in (*time_span(batch), *map(from_micros, old.notes.values() if old else ())) if t is not None]
        span = {name: int(t.timestamp() * 1_000_000) for name, t in (("from", min(bounds)), ("to", max(bounds)))}
        store.replace_dates(CHANGE_TABLE, kept.unionByName(found), time_col="tick", dates=sorted(days), notes=span)
        release(batch, found, ticks)

    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger, file_glob)
    return _start(stream, handle, store.path("_checkpoints/alerts"), trigger, "candela_alerts")


def alert_changes(store: TableStore, rules: DataFrame) -> DataFrame:
    """State changes from the first to the last minute of the feed so far; before it, all rules were normal."""
    stored = store.version(CHANGE_TABLE)
    if stored is None:
        return store.read(CHANGE_TABLE)
    first, last = (as_timestamp(from_micros(stored.notes[k])) for k in ("from", "to"))
    first = F.timestamp_seconds(F.ceil(F.unix_micros(first) / 60_000_000) * 60)
    found = store.read(CHANGE_TABLE).filter((F.col("tick") >= first) & (F.col("tick") <= last))
    opening = found.filter(F.col("tick") == first)
    silent = al.active_rules(rules, al.PRICE_METRICS).join(opening, "rule_id", "left_anti").filter(first <= last).select(
        "rule_id", first.alias("tick"), F.lit("normal").alias("from_state"), F.lit("no_data").alias("to_state"), F.lit(None).cast("double").alias("value"))
    found = found.withColumn("from_state", F.when(F.col("tick") == first, "normal").otherwise(F.col("from_state")))
    return found.filter(F.col("from_state") != F.col("to_state")).unionByName(silent)


# ------------------------------------------------- jobs over a data folder

def _catch_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stream the landed feed of ``data_dir`` into a prices table seeded from its price store."""
    configure(spark)
    store = open_store(spark, data_dir, "stream-ingest", ("prices", "indicators"), store_root)
    _catch_up(start_ingest_stream(spark, data_dir, store, CATCH_UP, FEED_FILES))
    return store.read("prices").select("symbol", "ts", "o", "h", "l", "c", "v")


def stream_indicators(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "stream-indicators"))
    _catch_up(start_indicator_stream(spark, data_dir, store, CATCH_UP, FEED_FILES))
    return sessions.current(store)


def stream_latest_quotes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "stream-quotes"))
    _catch_up(start_quote_stream(spark, data_dir, store, CATCH_UP, FEED_FILES))
    return store.read_plain(QUOTE_TABLE)


def stream_quarantine_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "stream-quarantine"))
    _catch_up(start_quarantine_stream(spark, data_dir, store, CATCH_UP, FEED_FILES))
    return quarantine_summary(store)


def stream_alerts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    configure(spark)
    store = TableStore(spark, store_root or new_scratch_dir(spark, "stream-alerts"))
    rules = read_table(spark, data_dir, "alert_rules")
    _catch_up(start_alert_stream(spark, data_dir, rules, store, CATCH_UP, FEED_FILES))
    return alert_changes(store, rules)
