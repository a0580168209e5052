"""Independent SQL (DuckDB dialect) for the day comparisons, used to test the Spark plans.

Both are written the direct way: every earlier day, and every ticker of a list, is looked up for every bar.
"""

from candela.operators.feed_sql import CANON, naive_utc

RELATIVE_VOLUME_SQL = naive_utc("""
WITH b AS (
  SELECT symbol, ts, v, CAST(timezone('America/New_York', ts) AS DATE) AS date, CAST(timezone('America/New_York', ts) AS TIME) AS t FROM price_store),
s AS (SELECT *, sum(v) OVER (PARTITION BY symbol, date ORDER BY t) AS so_far FROM b),
days AS (SELECT DISTINCT symbol, date FROM b),
pairs AS (SELECT s.symbol, s.ts, s.t, s.so_far, d.date AS earlier FROM s JOIN days d ON d.symbol = s.symbol AND d.date < s.date),
seen AS (
  SELECT p.*, coalesce(e.so_far, 0) AS by_then
  FROM pairs p ASOF LEFT JOIN s e ON e.symbol = p.symbol AND e.date = p.earlier AND e.t <= p.t)
SELECT symbol, ts, any_value(so_far)::BIGINT AS volume_so_far, count(*) AS days, avg(by_then) AS usual_volume,
       CASE WHEN avg(by_then) > 0 THEN any_value(so_far) / avg(by_then) END AS relative_volume
FROM seen GROUP BY symbol, ts""", "ts")

WATCHLIST_DAY_CHANGE_SQL = naive_utc(f"""
WITH clock AS (SELECT greatest(max(added_at), max(removed_at)) AS t FROM watchlists),
listed AS (
  SELECT DISTINCT list_id, symbol FROM (SELECT list_id, {CANON.format(col='symbol')} AS symbol, added_at, removed_at FROM watchlists) w, clock
  WHERE symbol <> '' AND added_at <= t AND (removed_at IS NULL OR removed_at > t)),
times AS (SELECT DISTINCT list_id, ts FROM listed JOIN price_store USING (symbol)),
every AS (SELECT list_id, ts, date_trunc('day', ts) AS midnight, symbol FROM times JOIN listed USING (list_id)),
priced AS (SELECT e.*, p.c::DOUBLE AS price FROM every e ASOF JOIN price_store p ON p.symbol = e.symbol AND p.ts <= e.ts),
based AS (SELECT e.*, p.c::DOUBLE AS base FROM priced e ASOF JOIN price_store p ON p.symbol = e.symbol AND p.ts < e.midnight)
SELECT list_id, ts, count(*) AS members, count(*) FILTER (price > base) AS rising, count(*) FILTER (price < base) AS falling,
       avg(price / base) AS mean_ratio
FROM based WHERE base > 0 GROUP BY list_id, ts""", "ts")
