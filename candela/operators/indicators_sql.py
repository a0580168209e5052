"""Independent SQL (DuckDB dialect) for the indicator queries, used to test the Spark plans.

The EMA here is the textbook closed form ``sum(c * r^-i) / sum(r^-i)`` over
the session prefix (fine for the default spans and one-day sessions), and
the history EMA is an explicit recursion; both state the definition, not
the Spark algorithm.
"""

from candela.operators.feed_sql import FINAL, naive_utc

SPANS = (9, 21, 50)


def _r(p: int) -> str:
    return f"(1 - 2.0 / ({p} + 1))"


def session_indicators(prices_sql: str, ts_col: str = "ts") -> str:
    """Gated session EMA 9/21/50 and RSI 14 (rounded to 4 places) of any (symbol, ts, c) relation."""
    ema_cols = ",\n    ".join(
        f"sum(c * pow({_r(p)}, -i)) OVER wc / sum(pow({_r(p)}, -i)) OVER wc AS ema{p}" for p in SPANS)
    ema_rows = "\nUNION ALL\n".join(
        f"SELECT symbol, ts, 'ema' AS indicator_type, {p} AS period, round(ema{p}, 4) AS value "
        f"FROM s WHERE n >= {p}" for p in SPANS)
    return f"""
WITH b AS (
  SELECT symbol, {ts_col} AS ts, c, CAST(timezone('UTC', {ts_col}) AS DATE) AS d
  FROM ({prices_sql}) p),
q AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, d ORDER BY ts) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, d) AS n
  FROM b),
m AS (
  SELECT *, greatest(coalesce(c - lag(c) OVER w, 0), 0) AS gain,
            greatest(coalesce(lag(c) OVER w - c, 0), 0) AS loss
  FROM q WINDOW w AS (PARTITION BY symbol, d ORDER BY i)),
s AS (
  SELECT *, sum(gain) OVER w14 AS G, sum(loss) OVER w14 AS L,
    {ema_cols}
  FROM m
  WHERE n >= 20
  WINDOW w14 AS (PARTITION BY symbol, d ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         wc AS (PARTITION BY symbol, d ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
o AS (
{ema_rows}
UNION ALL
SELECT symbol, ts, 'rsi', 14, round(100 * G / (G + L), 4) FROM s WHERE i >= 13 AND G + L > 0)
SELECT symbol, ts, indicator_type, period, value::DOUBLE AS value FROM o WHERE abs(value) < 1e6"""


# The stored prices' indicators as a relation to compose with (times as stored), and as a query.
PRICE_INDICATORS = session_indicators("SELECT symbol, ts, c FROM price_store")

COMPUTE_INDICATORS_SQL = naive_utc(PRICE_INDICATORS, "ts")

FEED_INDICATORS_SQL = session_indicators(f"SELECT symbol, ts, c FROM ({FINAL}) f")

CANDLES_5M = """
SELECT symbol, to_timestamp(epoch(ts)::BIGINT // 300 * 300) AS bucket_start,
       arg_max(c, ts) AS c
FROM price_store GROUP BY 1, 2"""

CANDLE_INDICATORS_SQL = naive_utc(session_indicators(CANDLES_5M, ts_col="bucket_start"), "ts")

EMA_SQL = naive_utc("\nUNION ALL\n".join(f"""
SELECT symbol, ts, {p} AS span,
       sum(c * pow({_r(p)}, -i)) OVER w / sum(pow({_r(p)}, -i)) OVER w AS ema
FROM (SELECT symbol, ts, c::DOUBLE AS c,
             row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts) - 1 AS i
      FROM price_store) b
WINDOW w AS (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY i
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""" for p in SPANS), "ts")

SMA_SQL = naive_utc("""
SELECT symbol, ts, 20 AS period, sma FROM (
  SELECT symbol, ts,
         avg(c::DOUBLE) OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts
                              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma,
         row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts) - 1 AS i
  FROM price_store) s
WHERE i >= 19""", "ts")


def _rsi(partition: str) -> str:
    return f"""
SELECT symbol, ts, 14 AS period, (100 * G / (G + L))::DOUBLE AS rsi FROM (
  SELECT symbol, ts, i,
         sum(gain) OVER (PARTITION BY {partition} ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS G,
         sum(loss) OVER (PARTITION BY {partition} ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS L
  FROM (
    SELECT *, greatest(coalesce(c - lag(c) OVER (PARTITION BY {partition} ORDER BY i), 0), 0) AS gain,
              greatest(coalesce(lag(c) OVER (PARTITION BY {partition} ORDER BY i) - c, 0), 0) AS loss
    FROM (SELECT symbol, ts, c, CAST(timezone('UTC', ts) AS DATE) AS d,
                 row_number() OVER (PARTITION BY {partition} ORDER BY ts) - 1 AS i
          FROM price_store) b) m) s
WHERE i >= 13 AND G + L > 0"""


RSI_SQL = naive_utc(_rsi("symbol, CAST(timezone('UTC', ts) AS DATE)"), "ts")

RSI_HISTORY_SQL = naive_utc(_rsi("symbol"), "ts")

EMA_HISTORY_SQL = naive_utc("""
WITH RECURSIVE b AS (
  SELECT symbol, ts, c::DOUBLE AS c, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM price_store),
spans(p) AS (VALUES (9), (21), (50)),
rec AS (
  SELECT b.symbol, spans.p, b.i, b.ts, b.c AS num, 1.0::DOUBLE AS den FROM b, spans WHERE b.i = 0
  UNION ALL
  SELECT b.symbol, rec.p, b.i, b.ts,
         (1 - 2.0 / (rec.p + 1)) * rec.num + b.c, (1 - 2.0 / (rec.p + 1)) * rec.den + 1
  FROM rec JOIN b ON b.symbol = rec.symbol AND b.i = rec.i + 1)
SELECT symbol, ts, p AS span, num / den AS ema FROM rec""", "ts")
SMA_HISTORY_SQL = naive_utc("""
SELECT symbol, ts, 20 AS period, sma FROM (
  SELECT symbol, ts,
         avg(c::DOUBLE) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i
  FROM price_store) s
WHERE i >= 19""", "ts")
