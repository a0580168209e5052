"""Declared schemas of the landed inputs and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
INDICATOR_VALUE = T.DecimalType(10, 4)

# One row per bar per provider response, as landed.
BAR_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("Datetime", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("period", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("removed_at", T.TimestampType()),
])

# The prices table: key (symbol, ts).
PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("o", PRICE),
    T.StructField("h", PRICE),
    T.StructField("l", PRICE),
    T.StructField("c", PRICE),
    T.StructField("v", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# The indicators table, long form: key (symbol, ts, indicator_type, period).
INDICATORS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("indicator_type", T.StringType()),
    T.StructField("value", INDICATOR_VALUE),
    T.StructField("period", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ALERT_RULES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("lookback_s", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("paused", T.BooleanType()),
])

# What alert runs keep: the messages to send, and each rule's changes of state.
OUTBOX = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("tick", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("message", T.StringType()),
])
ALERT_CHANGES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("tick", T.TimestampType()),
    T.StructField("from_state", T.StringType()),
    T.StructField("to_state", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# The daily summary of the prices table.
DAILY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("day_low", PRICE),
    T.StructField("day_high", PRICE),
    T.StructField("day_open", PRICE),
    T.StructField("day_close", PRICE),
    T.StructField("day_volume", T.LongType()),
    T.StructField("data_points", T.LongType()),
])

# What the indicator stream keeps: bars, the state of each session, and values.
_SESSION = [T.StructField("symbol", T.StringType()), T.StructField("session_date", T.DateType())]
_BAR_VERSION = [
    T.StructField("ts", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("c", PRICE),
    T.StructField("v", T.LongType()),
    T.StructField("o", PRICE),
    T.StructField("h", PRICE),
    T.StructField("l", PRICE),
]
INDICATOR_BARS = T.StructType([*_SESSION, *_BAR_VERSION])
INDICATOR_SESSIONS = T.StructType([
    *_SESSION,
    T.StructField("n", T.LongType()),
    T.StructField("cents", T.LongType()),
    T.StructField("moves", T.ArrayType(T.LongType())),
    *[T.StructField(f"s{span}", T.DoubleType()) for span in (9, 21, 50)],
    T.StructField("newest", T.StructType(_BAR_VERSION)),
])
STREAM_INDICATORS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("indicator_type", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

# Rejected rows of the feed, counted for each response in each micro-batch.
QUARANTINE_COUNTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("last_fetched_at", T.TimestampType()),
])

# What tables of a store hold before anything is written to them.
STORED_SCHEMAS = {"prices": PRICES, "indicators": INDICATORS, "outbox": OUTBOX, "alert_changes": ALERT_CHANGES,
                  "live_alert_changes": ALERT_CHANGES, "daily": DAILY,
                  "indicator_bars": INDICATOR_BARS, "indicator_sessions": INDICATOR_SESSIONS, "stream_indicators": STREAM_INDICATORS,
                  "quarantine_counts": QUARANTINE_COUNTS}

PRICE_KEY = ["symbol", "ts"]
INDICATOR_KEY = ["symbol", "ts", "indicator_type", "period"]
PRICE_VALUES = ["o", "h", "l", "c", "v"]

TABLE_SCHEMAS = {
    "bar_feed": BAR_FEED,
    "fetch_log": FETCH_LOG,
    "watchlists": WATCHLISTS,
    "price_store": PRICES,
    "indicator_store": INDICATORS,
    "alert_rules": ALERT_RULES,
}
