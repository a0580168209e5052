"""The batch ingest job: landed responses in, merged prices and indicators out, plus a report.

One Spark job per run covers all tickers at once:

1. label every one-minute row (quarantine the rejected ones with their reason),
2. collapse snapshots to the last-arrived version of each bar,
3. merge those bars into the prices table, rewriting only the touched dates,
4. recompute the indicators of every (ticker, UTC date) session the batch
   touches, over the merged prices, and merge them into the indicators table,
5. bring the daily summary of those dates up to date,
6. write the per-ticker run report.

The validated rows and the batch are checkpointed because several steps
read them. Rerunning with the same inputs and ``as_of`` leaves every table as
it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import to_price
from candela.operators import feed as fd
from candela.operators import merge as mg
from candela.operators import watchlists as wl
from candela.operators.indicators import compute_indicators
from candela.plans import jobs
from candela.plans.defaults import max_time
from candela.plans.jobs import open_store, upsert_indicators_into, upsert_prices_into
from candela.plans.sizing import broadcast_if_small
from candela.plans.store import TableStore, gather, release, stage
from candela.schemas import PRICE_KEY, PRICE_VALUES
from candela.session import configure, new_scratch_dir
from candela.sources import read_table

# So many keys of bars (a ticker and a time) are sent to every executor, rather than shuffle whole dates.
MERGED_KEYS = 1_000_000


def run_ingest(spark: SparkSession, feed: DataFrame, store: TableStore, as_of,
               fetch_log: DataFrame | None = None, watchlists: DataFrame | None = None) -> dict:
    """Run one ingest over ``feed`` against the tables in ``store``, which are created if there are none."""
    store.create("prices", "indicators", "daily")
    validated = stage(fd.validate_bars(feed))
    store.write_plain("quarantine", fd.quarantined_rows(validated))
    batch = stage(fd.final_bars_of_valid(fd.valid_rows(validated)))

    held = store.version("prices").dates
    dates = upsert_prices_into(store, batch, as_of)
    indicator_dates: list = []
    fresh = indicators = None
    if dates:
        sessions = mg.touched_sessions(batch)
        merged = store.read("prices", dates).withColumn("session_date", F.to_date("ts"))
        touched = merged.join(sessions, ["symbol", "session_date"], "left_semi").drop("session_date")
        fresh = stage(mg.indicator_batch(touched))
        indicator_dates = upsert_indicators_into(store, fresh, as_of)
        # Where nothing was stored before, the batch's own indicators are the merged ones.
        on_held = F.to_date("ts").isin([d for d in dates if str(d) in held])
        indicators = fresh.filter(~on_held).select("symbol").unionByName(compute_indicators(batch.filter(on_held)).select("symbol"))
        jobs.refresh_changed_days(store)
    if fetch_log is not None and watchlists is not None:
        report = wl.ingest_report(feed, fetch_log, watchlists, as_of, validated=validated, finals=batch, indicators=indicators)
        store.write_plain("ingest_report", report)
    release(validated, batch, fresh)
    return {"price_dates": dates, "indicator_dates": indicator_dates}


def ingest_run(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """The whole batch ingest over ``data_dir``; returns the prices table after the run."""
    configure(spark)
    feed = read_table(spark, data_dir, "bar_feed").filter(F.col("bar_interval") == "1m")
    if as_of is None:
        as_of = max_time(read_table(spark, data_dir, "bar_feed"), "fetched_at")
    store = open_store(spark, data_dir, "ingest", ("prices", "indicators"), store_root)
    run_ingest(spark, feed, store, as_of,
               read_table(spark, data_dir, "fetch_log"), read_table(spark, data_dir, "watchlists"))
    return store.read("prices").select(*mg.PRICE_OUT)


def merge_arrivals(store: TableStore, arrivals: DataFrame, dates: list, run_date: dt.date, days: int = 30) -> dict:
    """One daily run: merge a day's final bars into the prices table and expire old ones, as one new version.

    ``dates`` are the UTC dates of the bars. Only dates on which a bar is new or revised are written;
    bars older than ``days`` at the end of ``run_date`` go by whole dates. Returns how many bars were
    inserted, revised and expired, and how many dates changed. The version's notes name the run.
    """
    first = (run_date + dt.timedelta(days=1 - days)).isoformat()
    held = [d for d in dates if str(d) in store.version("prices").dates]
    # Bars of other dates are all new. Of the stored bars, only those that arrived again are looked at.
    again, fresh = arrivals.filter(F.to_date("ts").isin(held)), arrivals.filter(~F.to_date("ts").isin(held))
    old = store.read("prices", held).join(broadcast_if_small(again.select(*PRICE_KEY), MERGED_KEYS), PRICE_KEY, "left_semi")
    own, stored = F.struct(*PRICE_VALUES), F.struct(*[F.col(f"stored.{c}") for c in PRICE_VALUES])
    old = old.select(*PRICE_KEY, F.struct(*PRICE_VALUES, "created_at", "updated_at").alias("stored"))
    changed = stage(again.join(old, PRICE_KEY, "left").filter(F.col("stored").isNull() | ~own.eqNullSafe(stored)))
    is_new = changed.select("ts", F.col("stored").isNull().alias("is_new")).unionByName(fresh.select("ts", F.lit(True).alias("is_new")))
    counts = {r[0].isoformat(): r[1:] for r in is_new.groupBy(F.to_date("ts")).agg(F.count_if("is_new"), F.count_if(~F.col("is_new"))).collect()}
    written = [d for d in counts if d >= first]
    gone = [d for d in store.version("prices").dates if d < first]
    expired = store.read("prices", gone).count() + sum(new for d, (new, _) in counts.items() if d < first)
    notes = {"run_date": run_date.isoformat()}
    if written:
        now, in_time = run_date + dt.timedelta(days=1), F.to_date("ts") >= F.lit(first).cast("date")
        changed_bars = changed.filter(in_time)
        revised = changed_bars.filter(F.col("stored").isNotNull()).select(*PRICE_KEY, "stored.*")
        rows = gather(mg.merge_prices(revised, changed_bars, now).unionByName(mg.merge_prices(store.read("prices", []), fresh.filter(in_time), now)))
        # Dates that only gain bars keep their files. On the others, the bars that stay are copied as they lie.
        rewritten, few = [d for d in written if counts[d][1]], sum(n for _, n in counts.values()) <= MERGED_KEYS
        keys = revised.select(*PRICE_KEY)
        rest = store.read("prices", rewritten).select(*mg.PRICE_OUT).join(F.broadcast(keys) if few else keys, PRICE_KEY, "left_anti")
        store.replace_dates("prices", rows.unionByName(rest if few else gather(rest)), dates=gone, notes=notes,
                            gathered=True, added=[d for d in written if d not in rewritten])
    else:
        store.drop_dates("prices", gone, notes)
    release(changed)
    return {"inserted": sum(new for new, _ in counts.values()), "revised": sum(r for _, r in counts.values()), "expired": expired, "changed_dates": len(written) + len(gone)}


def versioned_ingest(spark: SparkSession, data_dir: str, days: int = 30, store_root: str | None = None) -> DataFrame:
    """Replay the daily runs of a landed feed over the prices table and report what each of them changed.

    A run merges what arrived on one UTC date, and leaves the table as it was then as a readable
    version (``TableStore.read("prices", version=...)``). The daily summary follows the last one.
    """
    configure(spark)
    store = open_store(spark, data_dir, "versioned", ("prices",), store_root)
    valid = fd.valid_rows(fd.validate_bars(read_table(spark, data_dir, "bar_feed"))).withColumn("run_date", F.to_date("fetched_at"))
    finals = fd.latest_version(valid, ["run_date", "symbol", "ts"], fd.ARRIVAL_ORDER, PRICE_VALUES)
    finals = finals.select("run_date", *PRICE_KEY, *[to_price(c).alias(c) for c in fd.PRICE_COLS], "v")
    store.write_all("arrivals", finals, time_col="run_date", gathered=True)
    runs: dict[dt.date, list] = {}
    for run_date, date in store.read("arrivals").select("run_date", F.to_date("ts")).distinct().collect():
        runs.setdefault(run_date, []).append(date)
    kept, report = store.read("prices").count(), []
    for run_date in sorted(runs):
        done = merge_arrivals(store, store.read("arrivals", [run_date]).drop("run_date"), runs[run_date], run_date, days)
        kept += done["inserted"] - done["expired"]
        report.append((run_date, done["inserted"], done["revised"], done["expired"], kept, done["changed_dates"]))
    jobs.refresh_changed_days(store)
    return spark.createDataFrame(report, "run_date date, inserted bigint, revised bigint, expired bigint, kept bigint, changed_dates bigint")


def bootstrap_store(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Ingest the landed feed into a store that may not exist yet and serve the market summary from it."""
    configure(spark)
    feed = read_table(spark, data_dir, "bar_feed").filter(F.col("bar_interval") == "1m")
    as_of = as_of if as_of is not None else max_time(feed, "fetched_at")
    root = store_root or new_scratch_dir(spark, "new-store")
    run_ingest(spark, feed, TableStore(spark, root), as_of)
    return jobs.market_summary(spark, data_dir, store_root=root)
