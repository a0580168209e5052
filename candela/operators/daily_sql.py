"""Independent SQL (DuckDB dialect) for daily views, candles and chart series."""

from candela.operators.feed_sql import naive_utc

DAY = "CAST(timezone('UTC', ts) AS DATE)"

DAILY_AGGREGATES_SQL = f"""
SELECT symbol, {DAY} AS date, min(l) AS day_low, max(h) AS day_high,
       arg_min(o, ts) AS day_open, arg_max(c, ts) AS day_close,
       sum(v)::BIGINT AS day_volume, count(*) AS data_points
FROM price_store GROUP BY symbol, {DAY}"""

REFRESH_DAILY_AGGREGATES_SQL = DAILY_AGGREGATES_SQL

DAILY_BAR_CONTEXT_SQL = naive_utc(f"""
SELECT symbol, ts, {DAY} AS date, o AS day_low, h AS day_high,
       arg_min(o, ts) OVER (PARTITION BY symbol, {DAY}) AS day_open,
       arg_max(c, ts) OVER (PARTITION BY symbol, {DAY}) AS day_close,
       v AS day_volume, 1::BIGINT AS data_points
FROM price_store""", "ts")

RESAMPLE_BARS_SQL = naive_utc("""
SELECT symbol, to_timestamp(epoch(ts)::BIGINT // 300 * 300) AS bucket_start,
       arg_min(o, ts) AS o, max(h) AS h, min(l) AS l, arg_max(c, ts) AS c,
       sum(v)::BIGINT AS v, count(*) AS bars
FROM price_store GROUP BY 1, 2""", "bucket_start")

_RANGE = ("ts BETWEEN (SELECT max(ts) FROM {t}) - INTERVAL 7 DAY AND (SELECT max(ts) FROM {t})")

CLOSE_SERIES_SQL = naive_utc(f"""
SELECT ts AS time, symbol AS metric, c::DOUBLE AS value FROM price_store
WHERE {_RANGE.format(t='price_store')} ORDER BY time, metric""", "time")

VOLUME_SERIES_SQL = naive_utc(f"""
SELECT ts AS time, symbol AS metric, v AS value FROM price_store
WHERE {_RANGE.format(t='price_store')} ORDER BY time, metric""", "time")

EMA_SERIES_SQL = naive_utc(f"""
SELECT ts AS time, symbol AS metric, value::DOUBLE AS value FROM indicator_store
WHERE indicator_type = 'ema' AND period = 21 AND {_RANGE.format(t='indicator_store')}
ORDER BY time, metric""", "time")

RSI_SERIES_SQL = naive_utc(f"""
SELECT ts AS time, symbol AS metric, value::DOUBLE AS value FROM indicator_store
WHERE indicator_type = 'rsi' AND period = 14 AND {_RANGE.format(t='indicator_store')}
ORDER BY time, metric""", "time")

WIDE_SERIES_SQL = naive_utc(f"""
SELECT ts AS time, max(CASE WHEN symbol = 'QXTR' THEN c END)::DOUBLE AS "QXTR"
FROM price_store
WHERE symbol IN ('QXTR') AND {_RANGE.format(t='price_store')}
GROUP BY ts ORDER BY time""", "time")