"""Watch-lists and the per-ticker report of an ingest run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import as_timestamp, canonical_symbol
from candela.operators.feed import normalize_bars, validate_bars, final_bars_of_valid, valid_rows
from candela.operators.indicators import compute_indicators
from candela.plans.sizing import broadcast_if_small


def current_entries(watchlists: DataFrame, as_of) -> DataFrame:
    """Entries listed at ``as_of`` (added_at <= as_of < removed_at or never removed), canonical ticker."""
    t = as_timestamp(as_of)
    return (watchlists.filter((F.col("added_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t)))
            .withColumn("symbol", canonical_symbol("symbol"))
            .filter(F.col("symbol") != ""))


def watchlist_symbols(watchlists: DataFrame, as_of) -> DataFrame:
    """Distinct canonical tickers per watch-list, with the earliest current added_at."""
    return (current_entries(watchlists, as_of).groupBy("list_id", "symbol")
            .agg(F.min("added_at").alias("added_at")))


def watchlist_members(watchlists: DataFrame, as_of, list_id=None) -> DataFrame:
    entries = current_entries(watchlists, as_of)
    if list_id is not None:
        entries = entries.filter(F.col("list_id") == int(list_id))
    return entries.select("symbol").distinct()


def watchlist_bars(bar_feed: DataFrame, watchlists: DataFrame, as_of, list_id=None) -> DataFrame:
    """Normalised one-minute rows of the members' tickers, repeats kept.

    Members without rows contribute nothing; a ticker on several lists still
    gives each row once (semi join on the distinct member set).
    """
    members = broadcast_if_small(watchlist_members(watchlists, as_of, list_id))
    bars = normalize_bars(bar_feed.filter(F.col("bar_interval") == "1m"), interval="1m")
    return bars.join(members, "symbol", "left_semi").select(
        "fetch_id", "symbol", "ts", "o", "h", "l", "c", "v", "fetched_at")


def watchlist_pairs(watchlists: DataFrame, as_of) -> DataFrame:
    """Every two tickers that share a current watch-list, once: ``symbol_a`` before ``symbol_b``."""
    listed = watchlist_symbols(watchlists, as_of).select("list_id", "symbol")
    a, b = (listed.withColumnRenamed("symbol", f"symbol_{s}") for s in "ab")
    return a.join(b, "list_id").filter(F.col("symbol_a") < F.col("symbol_b")).select("symbol_a", "symbol_b").distinct()


def watchlist_correlation(prices: DataFrame, watchlists: DataFrame, as_of) -> DataFrame:
    """How closely the one-minute returns of every two tickers of a watch-list follow each other.

    ``minutes`` counts the times at which both have a return; a return needs a bar exactly one minute
    before, with a price above 0. ``correlation`` is null where one of them never changes. Pairs with a
    ticker that has no prices are left out before the bars are multiplied by them.
    """
    priced = prices.select("symbol").distinct()
    pairs = watchlist_pairs(watchlists, as_of)
    for s in "ab":
        pairs = pairs.join(priced.withColumnRenamed("symbol", f"symbol_{s}"), f"symbol_{s}", "left_semi")
    pairs = broadcast_if_small(pairs, max_rows=1_000_000)
    members = broadcast_if_small(pairs.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol")).distinct())
    bars = prices.select("symbol", "ts", F.col("c").cast("double").alias("c")).join(members, "symbol", "left_semi")
    before = bars.select("symbol", (F.col("ts") + F.expr("INTERVAL 1 MINUTE")).alias("ts"), F.col("c").alias("p"))
    returns = bars.join(before.filter("p > 0"), ["symbol", "ts"]).select("symbol", "ts", (F.col("c") / F.col("p") - 1).alias("r"))
    a, b = (returns.select("ts", F.col("symbol").alias(f"symbol_{s}"), F.col("r").alias(f"r_{s}")) for s in "ab")
    constant = (F.min("r_a") == F.max("r_a")) | (F.min("r_b") == F.max("r_b"))
    # F.corr divides by zero for every constant return, even where its result isn't used.
    correlation = F.try_divide(F.covar_pop("r_a", "r_b"), F.stddev_pop("r_a") * F.stddev_pop("r_b"))
    return (a.join(pairs, "symbol_a").join(b, ["symbol_b", "ts"]).groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("minutes"), F.when(~constant, correlation).alias("correlation")).filter("minutes >= 2"))


def unfinished_sessions(finals: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Sessions of listed tickers that no response covered to the market's last minute of the day.

    ``finals`` are the final bars of a feed. Each date with bars asks for the tickers listed at its last
    minute, except those that never had a bar; a session is finished once one of its bars was fetched a
    minute after that or later.
    """
    sessions = finals.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.count("*").alias("bars"), F.max("ts").alias("last_ts"), F.max("fetched_at").alias("last_fetched_at"))
    days = sessions.groupBy("date").agg(F.max("last_ts").alias("closed"))
    entries = watchlists.withColumn("symbol", canonical_symbol("symbol")).filter(F.col("symbol") != "")
    known = entries.join(sessions.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "added_at", "removed_at").distinct()
    # The days are bounded by the calendar.
    listed = (F.col("added_at") <= F.col("closed")) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("closed")))
    wanted = known.join(F.broadcast(days), listed).select("symbol", "date", "closed").distinct()
    late = F.col("last_fetched_at") >= F.col("closed") + F.expr("INTERVAL 1 MINUTE")
    return (wanted.join(sessions, ["symbol", "date"], "left").filter(~F.coalesce(late, F.lit(False)))
            .select("symbol", "date", F.coalesce("bars", F.lit(0).cast("bigint")).alias("bars"), "last_ts", "last_fetched_at"))


def ingest_report(bar_feed: DataFrame, fetch_log: DataFrame, watchlists: DataFrame, as_of,
                  validated: DataFrame | None = None, finals: DataFrame | None = None,
                  indicators: DataFrame | None = None) -> DataFrame:
    """Per current watch-list ticker: prices, indicators, rejected rows and status; plus a totals row.

    status is 'ok' with prices, else 'error' when the ticker only has failed
    requests, else 'empty'. An ingest run passes its already materialised
    ``validated`` rows, ``finals`` and the tickers of their ``indicators`` (one row for each value), so
    that nothing is cleaned or computed twice.
    """
    members = watchlist_members(watchlists, as_of)
    if validated is None:
        validated = validate_bars(bar_feed)
    if finals is None:
        finals = final_bars_of_valid(valid_rows(validated))
    prices = finals.groupBy("symbol").agg(F.count(F.lit(1)).alias("prices"))
    if indicators is None:
        indicators = compute_indicators(finals)
    indicators = indicators.groupBy("symbol").agg(F.count(F.lit(1)).alias("indicators"))
    rejected = (validated.filter(F.col("reason").isNotNull()).groupBy("symbol")
                .agg(F.count(F.lit(1)).alias("rejected")))
    log = (fetch_log.withColumn("symbol", canonical_symbol("symbol")).groupBy("symbol")
           .agg(F.count_if(F.col("status") == "error").alias("n_error"),
                F.count_if(F.col("status") == "ok").alias("n_ok")))
    per = (members.join(prices, "symbol", "left").join(indicators, "symbol", "left")
           .join(rejected, "symbol", "left").join(log, "symbol", "left"))
    zero = F.lit(0).cast("bigint")
    per = per.select(
        "symbol",
        F.coalesce("prices", zero).alias("prices"),
        F.coalesce("indicators", zero).alias("indicators"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce("n_error", zero).alias("n_error"),
        F.coalesce("n_ok", zero).alias("n_ok"))
    status = (F.when(F.col("prices") > 0, F.lit("ok"))
              .when((F.col("n_error") > 0) & (F.col("n_ok") == 0), F.lit("error"))
              .otherwise(F.lit("empty")))
    rows = per.select("symbol", status.alias("status"), "prices", "indicators", "rejected")
    totals = rows.agg(
        F.coalesce(F.sum("prices"), zero).alias("prices"),
        F.coalesce(F.sum("indicators"), zero).alias("indicators"),
        F.coalesce(F.sum("rejected"), zero).alias("rejected")).select(
        F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("string").alias("status"),
        "prices", "indicators", "rejected")
    return rows.unionByName(totals)


def ingest_totals(report: DataFrame) -> DataFrame:
    """One row over the tickers of an :func:`ingest_report`: all, successful, failed, prices and indicators."""
    zero = F.lit(0).cast("bigint")
    return report.filter(F.col("symbol").isNotNull()).agg(
        F.count(F.lit(1)).alias("total_symbols"), F.count_if(F.col("status") != "error").alias("successful"),
        F.count_if(F.col("status") == "error").alias("failed"), F.coalesce(F.sum("prices"), zero).alias("total_prices"),
        F.coalesce(F.sum("indicators"), zero).alias("total_indicators"))
