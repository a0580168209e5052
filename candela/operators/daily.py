"""Daily views, candles of coarser intervals and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import as_timestamp, parse_symbol_list, utc_date
from candela.operators.reads import time_range

DAILY_COLUMNS = ["symbol", "date", "day_low", "day_high", "day_open", "day_close",
                 "day_volume", "data_points"]


def _bucket_aggs(prefix: str = ""):
    """Candle aggregates: first open, last close (by ts), extremes, volume, bar count."""
    return [
        F.min(F.col("l")).alias(f"{prefix}l"),
        F.max(F.col("h")).alias(f"{prefix}h"),
        F.min_by(F.col("o"), F.col("ts")).alias(f"{prefix}o"),
        F.max_by(F.col("c"), F.col("ts")).alias(f"{prefix}c"),
        F.sum(F.col("v")).alias(f"{prefix}v"),
        F.count(F.lit(1)).alias(f"{prefix}n"),
    ]


def daily_aggregates(prices: DataFrame) -> DataFrame:
    """One row per ticker and UTC date: low, high, first open, last close, volume, bars."""
    agg = prices.groupBy("symbol", utc_date("ts").alias("date")).agg(*_bucket_aggs("day_"))
    return agg.select(
        "symbol", "date", F.col("day_l").alias("day_low"), F.col("day_h").alias("day_high"),
        F.col("day_o").alias("day_open"), F.col("day_c").alias("day_close"),
        F.col("day_v").alias("day_volume"), F.col("day_n").alias("data_points"))


def daily_bar_context(prices: DataFrame) -> DataFrame:
    """One row per bar carrying its day's first open and last close.

    This is the stored daily view as it was written: it groups by the bar's
    own key, so ``day_low`` is the bar's open, ``day_high`` its high,
    ``day_volume`` its volume and ``data_points`` 1.
    """
    day = Window.partitionBy("symbol", "date")
    base = prices.withColumn("date", utc_date("ts"))
    return base.select(
        "symbol", "ts", "date",
        F.col("o").alias("day_low"), F.col("h").alias("day_high"),
        F.min_by("o", "ts").over(day).alias("day_open"),
        F.max_by("c", "ts").over(day).alias("day_close"),
        F.col("v").alias("day_volume"), F.lit(1).cast("bigint").alias("data_points"))


RESAMPLE_MINUTES = {"5m": 5, "15m": 15, "60m": 60, "1h": 60}


def bucket_start(ts_col: str, interval: str) -> F.Column:
    """Start of the epoch-aligned UTC bucket holding ``ts``; ``1d`` is the UTC date."""
    if interval == "1d":
        return F.date_trunc("day", F.col(ts_col))
    if interval not in RESAMPLE_MINUTES:
        raise ValueError(f"interval must be one of 5m, 15m, 60m or 1d, got {interval!r}")
    step = RESAMPLE_MINUTES[interval] * 60
    secs = F.unix_seconds(F.col(ts_col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(step)))


def resample_bars(prices: DataFrame, interval: str = "5m") -> DataFrame:
    """Candles of a coarser interval from one-minute bars; empty buckets give no row."""
    agg = prices.groupBy("symbol", bucket_start("ts", interval).alias("bucket_start")).agg(*_bucket_aggs())
    return agg.select("symbol", "bucket_start", "o", "h", "l", "c", "v", F.col("n").alias("bars"))


def vwap(prices: DataFrame, interval: str = "5m") -> DataFrame:
    """Volume-weighted average of (h + l + c) / 3 per candle and per session, as indicator rows.

    A candle's period is its minutes, a session's 1440. Bars without volume don't count, and values
    too large for the indicators table are left out. Sessions are summed from the candles.
    """
    minutes = RESAMPLE_MINUTES[interval]
    sums = [F.sum("paid").alias("paid"), F.sum("v").alias("v")]
    candles = (prices.filter(F.col("v") > 0)
               .select("symbol", bucket_start("ts", interval).alias("ts"), ((F.col("h") + F.col("l") + F.col("c")) * F.col("v")).alias("paid"), "v")
               .groupBy("symbol", "ts").agg(*sums))
    sessions = candles.groupBy("symbol", F.date_trunc("day", "ts").alias("ts")).agg(*sums)
    both = candles.withColumn("period", F.lit(minutes)).unionByName(sessions.withColumn("period", F.lit(1440)))
    value = F.col("paid").cast("double") / (3 * F.col("v"))
    return (both.select("symbol", "ts", F.lit("vwap").alias("indicator_type"), "period", value.alias("value"))
            .filter(F.abs(F.round("value", 4)) < 1_000_000))


# --------------------------------------------------------------- chart series

def default_range(as_of, days: int = 7):
    """The ``days`` ending at ``as_of`` as (start, end) columns."""
    end = as_timestamp(as_of)
    return end - F.make_dt_interval(F.lit(days)), end


def _series(df: DataFrame, value, start, end) -> DataFrame:
    return (df.filter(time_range(F.col("ts"), start, end))
            .select(F.col("ts").alias("time"), F.col("symbol").alias("metric"), value.alias("value"))
            .orderBy("time", "metric"))


def close_series(prices: DataFrame, start, end) -> DataFrame:
    """(time, metric = ticker, value = close) for bars in [start, end], in time order."""
    return _series(prices, F.col("c").cast("double"), start, end)


def volume_series(prices: DataFrame, start, end) -> DataFrame:
    """(time, metric = ticker, value = volume) for bars in [start, end]."""
    return _series(prices, F.col("v"), start, end)


def indicator_series(indicators: DataFrame, indicator_type: str, period: int, start, end) -> DataFrame:
    base = indicators.filter((F.col("indicator_type") == indicator_type) & (F.col("period") == int(period)))
    return _series(base, F.col("value").cast("double"), start, end)


def ema_series(indicators: DataFrame, start, end, period: int = 21) -> DataFrame:
    return indicator_series(indicators, "ema", period, start, end)


def rsi_series(indicators: DataFrame, start, end, period: int = 14) -> DataFrame:
    return indicator_series(indicators, "rsi", period, start, end)


def wide_series(prices: DataFrame, symbols=("QXTR",), start=None, end=None) -> DataFrame:
    """Closes of the listed tickers side by side: one row per ts, one column per ticker.

    The pivot values are given explicitly, so Spark needs no pass to find
    them and a listed ticker without bars still gets its (all-null) column.
    """
    wanted = parse_symbol_list(list(symbols) if not isinstance(symbols, str) else symbols) or []
    if not wanted:
        raise ValueError("wide_series needs at least one ticker")
    base = prices.filter(time_range(F.col("ts"), start, end) & F.col("symbol").isin(wanted))
    wide = (base.groupBy(F.col("ts").alias("time"))
            .pivot("symbol", wanted)
            .agg(F.first(F.col("c").cast("double"))))
    return wide.select("time", *[F.col(f"`{s}`").cast("double").alias(s) for s in wanted]).orderBy("time")
