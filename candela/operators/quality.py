"""Data-quality reports over the stored tables and the landed feed.

- session_gaps: how complete each stored session is (missing minutes, the
  longest hole). Illiquid tickers have holes, and short sessions fall under
  the 20-bar indicator gate.
- indicator_drift: stored EMA / RSI rows against the values recomputed from
  the stored prices, to review before an indicator rebuild.
- feed_latency: how often bars are re-sent and revised, and how late their
  final versions land, per ticker and day.
- bar_repairs, history_reconciliation, refetch_plan: what to restore, compare
  with the provider's daily bars, and request again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import canonical_symbol, to_price, utc_date
from candela.operators.daily import daily_aggregates
from candela.operators.feed import ARRIVAL_ORDER, PRICE_COLS, daily_history, normalize_bars, valid_rows, validate_bars
from candela.operators.indicators import DEFAULT_SPANS, RSI_PERIOD, compute_indicators
from candela.schemas import INDICATOR_KEY

# Stored and recomputed values closer than this agree at the stored 4 decimal places.
DRIFT_TOLERANCE = 0.00005
# A final version landing more than this after its bar counts as a late backfill.
LATE_AFTER_SECONDS = 86_400


def session_gaps(prices: DataFrame) -> DataFrame:
    """Per ticker and UTC date: first/last bar, bars, missing minutes and the longest hole."""
    day = utc_date("ts")
    w = Window.partitionBy("symbol", "date").orderBy("ts")
    secs = F.unix_seconds("ts")
    gap = F.floor((secs - F.lag(secs).over(w)) / F.lit(60)) - F.lit(1)
    bars = prices.select("symbol", "ts", day.alias("date")).withColumn("hole", gap)
    agg = bars.groupBy("symbol", "date").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("bars"),
        F.coalesce(F.max("hole"), F.lit(0)).cast("bigint").alias("largest_gap_minutes"))
    span = (F.floor((F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / F.lit(60)) + F.lit(1)).cast("bigint")
    return agg.select("symbol", "date", "first_ts", "last_ts", "bars",
                      F.greatest(span - F.col("bars"), F.lit(0).cast("bigint")).alias("missing_minutes"),
                      F.greatest(F.col("largest_gap_minutes"), F.lit(0).cast("bigint")).alias("largest_gap_minutes"))


def indicator_drift(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Stored vs recomputed EMA 9/21/50 and RSI 14 rows that disagree or exist on one side only.

    problem: 'changed' (both exist, values differ at 4 places), 'not_recomputed'
    (stored, but the stored prices no longer yield it) or 'not_stored'.
    """
    kinds = [("ema", p) for p in DEFAULT_SPANS] + [("rsi", RSI_PERIOD)]
    wanted = F.lit(False)
    for typ, period in kinds:
        wanted = wanted | ((F.col("indicator_type") == typ) & (F.col("period") == period))
    stored = indicators.filter(wanted).select(*INDICATOR_KEY, F.col("value").cast("double").alias("stored_value"))
    fresh = compute_indicators(prices).select(*INDICATOR_KEY, F.col("value").alias("recomputed_value"))
    both = stored.join(fresh, INDICATOR_KEY, "full_outer")
    problem = (F.when(F.col("recomputed_value").isNull(), F.lit("not_recomputed"))
               .when(F.col("stored_value").isNull(), F.lit("not_stored"))
               .when(F.abs(F.col("stored_value") - F.col("recomputed_value")) > F.lit(DRIFT_TOLERANCE),
                     F.lit("changed")))
    return (both.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select(*INDICATOR_KEY, "stored_value", "recomputed_value", "problem"))


def feed_latency(raw: DataFrame) -> DataFrame:
    """Per ticker and UTC date of valid one-minute bars: re-sends, revisions and final-version delays."""
    valid = valid_rows(validate_bars(raw))
    per_bar = valid.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.countDistinct(F.struct("o", "h", "l", "c", "v")).alias("versions"),
        F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).getField("fetched_at").alias("final_at"))
    delay = F.unix_seconds("final_at") - F.unix_seconds("ts")
    return per_bar.groupBy("symbol", utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("snapshots").alias("snapshots"),
        F.count_if(F.col("versions") > 1).alias("revised_bars"),
        F.max(delay).alias("max_final_delay_s"),
        F.count_if(delay > F.lit(LATE_AFTER_SECONDS)).alias("late_bars"))


def bar_repairs(raw: DataFrame) -> DataFrame:
    """Bars whose last arrival is valid but can't be true, with the newest plausible version to restore.

    Plausible bars have positive prices, no negative volume, and open and close between low and high.
    """
    version = F.struct(*ARRIVAL_ORDER)
    plausible = ((F.least("o", "h", "l", "c") > 0) & (F.col("v") >= 0)
                 & (F.least("o", "c") >= F.col("l")) & (F.greatest("o", "c") <= F.col("h")))
    best = valid_rows(validate_bars(raw)).groupBy("symbol", "ts").agg(
        F.max(version).alias("last"), F.max(F.when(plausible, version)).alias("good"))
    return best.filter(F.col("good").isNull() | (F.col("good") != F.col("last"))).select(
        "symbol", "ts", F.col("last.fetch_id").alias("bad_fetch_id"), "good.fetch_id",
        *[to_price(f"good.{c}").alias(c) for c in PRICE_COLS], "good.v")


def history_reconciliation(prices: DataFrame, raw: DataFrame) -> DataFrame:
    """Every stored session beside the provider's own daily bar: which side has it, and the differences."""
    minutes, daily = daily_aggregates(prices), daily_history(raw)
    pairs = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}
    status = (F.when(F.col("data_points").isNull(), "daily_only").when(F.col("in_daily").isNull(), "minutes_only").otherwise("both"))
    return minutes.join(daily.withColumn("in_daily", F.lit(True)), ["symbol", "date"], "full_outer").select(
        "symbol", "date", status.alias("status"), F.coalesce("data_points", F.lit(0)).alias("bars"),
        *[(F.col(f"day_{name}") - F.col(c)).alias(f"{name}_diff") for name, c in pairs.items()])


def refetch_plan(fetch_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Tickers and days to request again: a one-minute request failed and no later response has bars of that day."""
    failed = fetch_log.filter((F.col("bar_interval") == "1m") & (F.col("status") == "error")).select(
        canonical_symbol("symbol").alias("symbol"), utc_date("requested_at").alias("date"), "requested_at", "fetch_id", "http_status")
    delivered = (normalize_bars(raw.filter(F.col("bar_interval") == "1m"), interval="1m")
                 .groupBy("symbol", utc_date("ts").alias("date")).agg(F.max("fetched_at").alias("delivered_at")))
    still = failed.join(delivered, ["symbol", "date"], "left").filter(
        F.col("delivered_at").isNull() | (F.col("delivered_at") <= F.col("requested_at")))
    return still.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("failed_requests"), F.min("requested_at").alias("first_failed_at"),
        F.max("requested_at").alias("last_failed_at"), F.max_by("http_status", F.struct("requested_at", "fetch_id")).alias("http_status"))
