"""Independent SQL (DuckDB dialect) for the watch-list queries, used to test the Spark plans."""

from candela.operators.feed_sql import CANON, FINAL, naive_utc

_LISTED = f"SELECT list_id, {CANON.format(col='symbol')} AS symbol, added_at, removed_at FROM watchlists"

WATCHLIST_CORRELATION_SQL = f"""
WITH clock AS (SELECT greatest(max(added_at), max(removed_at)) AS t FROM watchlists),
listed AS (
  SELECT DISTINCT list_id, symbol FROM ({_LISTED}) w, clock
  WHERE symbol <> '' AND added_at <= t AND (removed_at IS NULL OR removed_at > t)),
pairs AS (
  SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b FROM listed a JOIN listed b ON a.list_id = b.list_id AND a.symbol < b.symbol),
r AS (
  SELECT x.symbol, x.ts, x.c::DOUBLE / p.c::DOUBLE - 1 AS r
  FROM price_store x JOIN price_store p ON p.symbol = x.symbol AND p.ts = x.ts - INTERVAL 1 MINUTE WHERE p.c > 0)
SELECT symbol_a, symbol_b, count(*) AS minutes,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM pairs JOIN r a ON a.symbol = symbol_a JOIN r b ON b.symbol = symbol_b AND b.ts = a.ts
GROUP BY symbol_a, symbol_b HAVING count(*) >= 2"""

UNFINISHED_SESSIONS_SQL = naive_utc(f"""
WITH f AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS date FROM ({FINAL}) x),
days AS (SELECT date, max(ts) AS closed FROM f GROUP BY date),
wanted AS (
  SELECT DISTINCT symbol, date, closed FROM ({_LISTED}) w, days
  WHERE added_at <= closed AND (removed_at IS NULL OR removed_at > closed) AND symbol IN (SELECT symbol FROM f))
SELECT w.symbol, w.date, count(f.ts) AS bars, max(f.ts) AS last_ts, max(f.fetched_at) AS last_fetched_at
FROM wanted w LEFT JOIN f ON f.symbol = w.symbol AND f.date = w.date
GROUP BY w.symbol, w.date, w.closed
HAVING coalesce(max(f.fetched_at) < w.closed + INTERVAL 1 MINUTE, true)""", "last_ts", "last_fetched_at")
