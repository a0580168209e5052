"""Independent SQL (DuckDB dialect) for the data-quality reports, used to test the Spark plans."""

from candela.operators.feed_sql import VALIDATED, naive_utc
from candela.operators.indicators_sql import PRICE_INDICATORS

SESSION_GAPS_SQL = naive_utc("""
WITH b AS (
  SELECT symbol, ts, CAST(timezone('UTC', ts) AS DATE) AS date,
         floor((epoch(ts) - epoch(lag(ts) OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE)
                                                ORDER BY ts))) / 60) - 1 AS hole
  FROM price_store),
g AS (
  SELECT symbol, date, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars,
         coalesce(max(hole), 0) AS hole
  FROM b GROUP BY symbol, date)
SELECT symbol, date, first_ts, last_ts, bars,
       greatest(floor((epoch(last_ts) - epoch(first_ts)) / 60)::BIGINT + 1 - bars, 0) AS missing_minutes,
       greatest(hole, 0)::BIGINT AS largest_gap_minutes
FROM g""", "first_ts", "last_ts")

INDICATOR_DRIFT_SQL = naive_utc(f"""
WITH s AS (
  SELECT symbol, ts, indicator_type, period, value::DOUBLE AS stored_value FROM indicator_store
  WHERE (indicator_type = 'ema' AND period IN (9, 21, 50)) OR (indicator_type = 'rsi' AND period = 14)),
f AS (SELECT symbol, ts, indicator_type, period, value AS recomputed_value FROM ({PRICE_INDICATORS}) x),
j AS (
  SELECT coalesce(s.symbol, f.symbol) AS symbol, coalesce(s.ts, f.ts) AS ts,
         coalesce(s.indicator_type, f.indicator_type) AS indicator_type, coalesce(s.period, f.period) AS period,
         s.stored_value, f.recomputed_value
  FROM s FULL OUTER JOIN f
    ON s.symbol = f.symbol AND s.ts = f.ts AND s.indicator_type = f.indicator_type AND s.period = f.period)
SELECT *, CASE WHEN recomputed_value IS NULL THEN 'not_recomputed'
               WHEN stored_value IS NULL THEN 'not_stored'
               ELSE 'changed' END AS problem
FROM j
WHERE recomputed_value IS NULL OR stored_value IS NULL OR abs(stored_value - recomputed_value) > 0.00005""", "ts")

FEED_LATENCY_SQL = f"""
WITH v AS (SELECT * FROM ({VALIDATED}) x WHERE reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts
            ORDER BY fetched_at DESC, fetch_id DESC, c DESC, v DESC, o DESC, h DESC, l DESC) AS rn
  FROM v),
per_bar AS (
  SELECT symbol, ts, count(*) AS snapshots, count(DISTINCT (o, h, l, c, v)) AS versions,
         max(CASE WHEN rn = 1 THEN fetched_at END) AS final_at
  FROM ranked GROUP BY symbol, ts)
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS bars, sum(snapshots)::BIGINT AS snapshots,
       count(*) FILTER (WHERE versions > 1) AS revised_bars,
       max(epoch(final_at)::BIGINT - epoch(ts)::BIGINT) AS max_final_delay_s,
       count(*) FILTER (WHERE epoch(final_at)::BIGINT - epoch(ts)::BIGINT > 86400) AS late_bars
FROM per_bar GROUP BY 1, 2"""
