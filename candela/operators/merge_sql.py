"""Independent SQL (DuckDB dialect) for merges, maintenance and the ingest report.

Run clocks follow the jobs' defaults: merges of the feed use the newest
``fetched_at``, rebuilds and retention the newest stored ``ts``.
"""

from candela.operators.feed_sql import CANON, CURRENT_ENTRIES, FEED_CLOCK, FINAL, VALIDATED, naive_utc
from candela.operators.indicators_sql import FEED_INDICATORS_SQL, PRICE_INDICATORS


def _merge_prices(batch: str, as_of: str) -> str:
    return f"""
SELECT coalesce(b.symbol, t.symbol) AS symbol, coalesce(b.ts, t.ts) AS ts,
       CASE WHEN b.symbol IS NOT NULL THEN b.o ELSE t.o END AS o,
       CASE WHEN b.symbol IS NOT NULL THEN b.h ELSE t.h END AS h,
       CASE WHEN b.symbol IS NOT NULL THEN b.l ELSE t.l END AS l,
       CASE WHEN b.symbol IS NOT NULL THEN b.c ELSE t.c END AS c,
       CASE WHEN b.symbol IS NOT NULL THEN b.v ELSE t.v END AS v,
       CASE WHEN t.symbol IS NOT NULL THEN t.created_at ELSE {as_of} END AS created_at,
       CASE WHEN b.symbol IS NOT NULL THEN {as_of} ELSE t.updated_at END AS updated_at
FROM price_store t FULL OUTER JOIN ({batch}) b ON t.symbol = b.symbol AND t.ts = b.ts"""


def _merge_indicators(batch: str, as_of: str) -> str:
    return f"""
SELECT coalesce(b.symbol, t.symbol) AS symbol, coalesce(b.ts, t.ts) AS ts,
       coalesce(b.indicator_type, t.indicator_type) AS indicator_type,
       coalesce(b.period, t.period) AS period,
       CASE WHEN b.symbol IS NOT NULL THEN b.value::DECIMAL(10,4) ELSE t.value END AS value,
       CASE WHEN t.symbol IS NOT NULL THEN t.created_at ELSE {as_of} END AS created_at,
       CASE WHEN b.symbol IS NOT NULL THEN {as_of} ELSE t.updated_at END AS updated_at
FROM indicator_store t FULL OUTER JOIN ({batch}) b
  ON t.symbol = b.symbol AND t.ts = b.ts AND t.indicator_type = b.indicator_type AND t.period = b.period"""


STORE_CLOCK = "(SELECT max(ts) FROM price_store)"

UPSERT_PRICES_SQL = naive_utc(_merge_prices(FINAL, FEED_CLOCK), "ts", "created_at", "updated_at")

INGEST_RUN_SQL = UPSERT_PRICES_SQL

INSERT_MISSING_SQL = naive_utc(f"""
SELECT symbol, ts, o, h, l, c, v, created_at, updated_at FROM price_store
UNION ALL
SELECT b.symbol, b.ts, b.o, b.h, b.l, b.c, b.v, {FEED_CLOCK}, {FEED_CLOCK}
FROM ({FINAL}) b ANTI JOIN price_store t ON t.symbol = b.symbol AND t.ts = b.ts""", "ts", "created_at", "updated_at")

UPSERT_INDICATORS_SQL = naive_utc(_merge_indicators(FEED_INDICATORS_SQL, FEED_CLOCK), "ts", "created_at", "updated_at")

INDICATOR_REBUILD_SQL = naive_utc(_merge_indicators(PRICE_INDICATORS, STORE_CLOCK), "ts", "created_at", "updated_at")

APPLY_RETENTION_SQL = f"""
WITH cut AS (SELECT {STORE_CLOCK} - INTERVAL 30 DAY AS cutoff)
SELECT 'prices' AS table_name, count(*) FILTER (WHERE ts < cutoff) AS deleted,
       count(*) FILTER (WHERE ts >= cutoff) AS kept
FROM price_store, cut
UNION ALL
SELECT 'indicators', count(*) FILTER (WHERE ts < cutoff), count(*) FILTER (WHERE ts >= cutoff)
FROM indicator_store, cut"""

STORE_INTEGRITY_SQL = naive_utc("""
WITH k AS (
  SELECT 'prices' AS table_name, symbol, ts, NULL::VARCHAR AS indicator_type, NULL::INTEGER AS period,
         (symbol IS NULL OR ts IS NULL OR o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL)
           AS has_null
  FROM price_store
  UNION ALL
  SELECT 'indicators', symbol, ts, indicator_type, period,
         (symbol IS NULL OR ts IS NULL OR indicator_type IS NULL OR period IS NULL OR value IS NULL)
  FROM indicator_store),
g AS (
  SELECT table_name, symbol, ts, indicator_type, period, count(*) AS n, count(*) FILTER (WHERE has_null) AS nn
  FROM k GROUP BY ALL)
SELECT table_name, symbol, ts, indicator_type, period, 'duplicate_key' AS problem, n AS rows_affected
FROM g WHERE n > 1
UNION ALL
SELECT table_name, symbol, ts, indicator_type, period, 'null_value', nn FROM g WHERE nn > 0""", "ts")

INGEST_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT symbol FROM ({CURRENT_ENTRIES.format(
    canon=CANON.format(col='symbol'), as_of=FEED_CLOCK)}) e),
p AS (SELECT symbol, count(*) AS n FROM ({FINAL}) f GROUP BY symbol),
i AS (SELECT symbol, count(*) AS n FROM ({FEED_INDICATORS_SQL}) x GROUP BY symbol),
r AS (SELECT symbol, count(*) AS n FROM ({VALIDATED}) v WHERE reason IS NOT NULL GROUP BY symbol),
f AS (SELECT {CANON.format(col='symbol')} AS symbol,
             count(*) FILTER (WHERE status = 'error') AS n_error,
             count(*) FILTER (WHERE status = 'ok') AS n_ok
      FROM fetch_log GROUP BY 1),
rows AS (
  SELECT m.symbol,
         CASE WHEN coalesce(p.n, 0) > 0 THEN 'ok'
              WHEN coalesce(f.n_error, 0) > 0 AND coalesce(f.n_ok, 0) = 0 THEN 'error'
              ELSE 'empty' END AS status,
         coalesce(p.n, 0) AS prices, coalesce(i.n, 0) AS indicators, coalesce(r.n, 0) AS rejected
  FROM m LEFT JOIN p USING (symbol) LEFT JOIN i USING (symbol) LEFT JOIN r USING (symbol)
       LEFT JOIN f USING (symbol))
SELECT symbol, status, prices, indicators, rejected FROM rows
UNION ALL
SELECT NULL, NULL, coalesce(sum(prices), 0)::BIGINT, coalesce(sum(indicators), 0)::BIGINT,
       coalesce(sum(rejected), 0)::BIGINT FROM rows"""
