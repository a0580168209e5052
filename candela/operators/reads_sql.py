"""Independent SQL (DuckDB dialect) for the read-side queries, used to test the Spark plans.

Clocks follow the jobs' defaults: ``as_of`` is the newest ``ts`` of the table
read, chart ranges are the 7 days ending there.
"""

from candela.operators.feed_sql import naive_utc

SCAN_PRICES_SQL = naive_utc("SELECT symbol, ts, o, h, l, c, v, created_at, updated_at FROM price_store", "ts", "created_at", "updated_at")

SCAN_INDICATORS_SQL = naive_utc(("SELECT symbol, ts, indicator_type, value, period, created_at, updated_at "
                       "FROM indicator_store"), "ts", "created_at", "updated_at")

RECENT_QUOTES_SQL = naive_utc("""
SELECT symbol, ts AS timestamp, o::DOUBLE AS open, h::DOUBLE AS high, l::DOUBLE AS low,
       c::DOUBLE AS close, v AS volume
FROM price_store
WHERE ts >= (SELECT max(ts) FROM price_store) - INTERVAL 24 HOUR
ORDER BY ts DESC, symbol ASC
LIMIT 100""", "timestamp")

RECENT_INDICATORS_SQL = naive_utc("""
SELECT symbol, ts AS timestamp, indicator_type, value::DOUBLE AS value, period
FROM indicator_store
WHERE ts >= (SELECT max(ts) FROM indicator_store) - INTERVAL 24 HOUR
ORDER BY ts DESC, symbol, indicator_type, period
LIMIT 100""", "timestamp")

LATEST_PRICES_SQL = naive_utc("""
SELECT symbol, ts, o, h, l, c, v, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM price_store) x
WHERE rn = 1""", "ts", "created_at", "updated_at")

LATEST_QUOTES_SQL = naive_utc("""
SELECT symbol, ts AS timestamp, o::DOUBLE AS open, h::DOUBLE AS high, l::DOUBLE AS low,
       c::DOUBLE AS close, v AS volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM price_store) x
WHERE rn = 1""", "timestamp")

LATEST_INDICATORS_SQL = naive_utc("""
SELECT symbol, ts AS timestamp, indicator_type, value::DOUBLE AS value, period FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, indicator_type, period ORDER BY ts DESC) AS rn
  FROM indicator_store) x
WHERE rn = 1""", "timestamp")

LIST_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM price_store"

AVAILABLE_INDICATORS_SQL = """
SELECT indicator_type, list_sort(list(DISTINCT period)) AS periods,
       (SELECT count(DISTINCT indicator_type) FROM indicator_store)::INTEGER AS total_types
FROM indicator_store GROUP BY indicator_type"""

PREVIOUS_PRICES_SQL = naive_utc("""
SELECT symbol, max(ts) AS previous_ts, arg_max(c, ts) AS previous_price
FROM price_store
WHERE ts < (SELECT max(ts) FROM price_store) - INTERVAL 1 MINUTE
GROUP BY symbol""", "previous_ts")

MARKET_SUMMARY_SQL = naive_utc(f"""
WITH latest AS (
  SELECT symbol, arg_max(c, ts) AS c, arg_max(v, ts) AS v, max(ts) AS ts FROM price_store GROUP BY symbol),
prev AS ({PREVIOUS_PRICES_SQL})
SELECT l.symbol, l.c AS latest_price, l.v AS latest_volume,
       (l.c - coalesce(p.previous_price, l.c))::DECIMAL(11,2) AS price_change,
       CASE WHEN coalesce(p.previous_price, l.c) > 0
            THEN (l.c - coalesce(p.previous_price, l.c))::DOUBLE / coalesce(p.previous_price, l.c)::DOUBLE * 100
            ELSE 0 END::DOUBLE AS price_change_percent,
       l.ts AS last_updated
FROM latest l LEFT JOIN prev p USING (symbol)
ORDER BY l.symbol""", "last_updated")
PRICE_CHANGES_SQL = naive_utc("""
WITH latest AS (
  SELECT symbol, arg_max(c, ts) AS c, arg_max(v, ts) AS v, max(ts) AS ts FROM price_store GROUP BY symbol),
g AS (SELECT unnest([1, 60, 1440, 10080])::BIGINT AS gap),
prev AS (
  SELECT symbol, gap, arg_max(c, ts) AS c FROM price_store, g
  WHERE ts < (SELECT max(ts) FROM price_store) - to_minutes(gap) GROUP BY symbol, gap)
SELECT l.symbol, g.gap AS gap_minutes, l.c AS latest_price, l.v AS latest_volume, (l.c - coalesce(p.c, l.c))::DECIMAL(11,2) AS price_change,
       CASE WHEN coalesce(p.c, l.c) > 0 THEN (l.c - coalesce(p.c, l.c))::DOUBLE / coalesce(p.c, l.c)::DOUBLE * 100 ELSE 0 END::DOUBLE AS price_change_percent,
       l.ts AS last_updated
FROM latest l CROSS JOIN g LEFT JOIN prev p ON p.symbol = l.symbol AND p.gap = g.gap""", "last_updated")
