"""Independent SQL (DuckDB dialect) for the strategy replays, used to test the Spark plans."""

from candela.operators.feed_sql import naive_utc

# Signals change the position only if they differ from the last one that did, so of each run of equal signals the first counts.
CROSSOVER_BACKTEST_SQL = naive_utc("""
WITH b AS (
  SELECT symbol, ts, o, c, CAST(timezone('UTC', ts) AS DATE) AS d,
         row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts) - 1 AS i
  FROM price_store),
e AS (
  SELECT *, round(sum(c * pow(0.8, -i)) OVER w / sum(pow(0.8, -i)) OVER w, 4) AS fast,
         round(sum(c * pow(1 - 2.0 / 22, -i)) OVER w / sum(pow(1 - 2.0 / 22, -i)) OVER w, 4) AS slow
  FROM b WINDOW w AS (PARTITION BY symbol, d ORDER BY i)),
s AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(o) OVER w AS next_o, last_value(ts) OVER a AS end_ts, last_value(c) OVER a AS end_c,
         CASE WHEN i < 21 THEN NULL
              WHEN fast > slow AND lag(fast) OVER w <= lag(slow) OVER w THEN 1
              WHEN fast < slow AND lag(fast) OVER w >= lag(slow) OVER w THEN 0 END AS buy
  FROM e WINDOW w AS (PARTITION BY symbol, d ORDER BY i),
                a AS (PARTITION BY symbol, d ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
t AS (
  SELECT *, lag(buy) OVER (PARTITION BY symbol, d ORDER BY i) AS before FROM s WHERE buy IS NOT NULL AND next_ts IS NOT NULL),
x AS (
  SELECT *, lead(next_ts) OVER w AS exit_ts, lead(next_o) OVER w AS exit_o FROM t WHERE buy IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY symbol, d ORDER BY i))
SELECT symbol, next_ts AS entry_ts, next_o AS entry_price, coalesce(exit_ts, end_ts) AS exit_ts, coalesce(exit_o, end_c) AS exit_price,
       CASE WHEN next_o > 0 THEN coalesce(exit_o, end_c)::DOUBLE / next_o::DOUBLE - 1 END AS trade_return
FROM x WHERE buy = 1""", "entry_ts", "exit_ts")
