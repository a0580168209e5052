"""Independent SQL (DuckDB dialect) for alert evaluation, replay and messages.

The replay is written the direct way: every (rule, minute) of the period is
matched to the latest bar at or before it with an as-of join. The period
defaults to the whole span of the prices table, the evaluation clock to its
newest bar.
"""

from candela.operators.feed_sql import CANON, FINAL, VALIDATED, naive_utc

RULES = f"""
SELECT rule_id, title, {CANON.format(col='symbol')} AS symbol, metric, period, op, threshold,
       lookback_s, summary
FROM alert_rules WHERE NOT paused"""

SERIES = """
SELECT r.rule_id, p.ts, CASE WHEN r.metric = 'close' THEN p.c::DOUBLE ELSE p.v::DOUBLE END AS value
FROM r JOIN price_store p ON p.symbol = r.symbol WHERE r.metric IN ('close', 'volume')
UNION ALL
SELECT r.rule_id, i.ts, i.value::DOUBLE
FROM r JOIN indicator_store i
  ON i.symbol = r.symbol AND i.indicator_type = r.metric AND i.period = r.period
WHERE r.metric IN ('ema', 'rsi')"""

STATE = """CASE WHEN {v} IS NULL THEN 'no_data'
     WHEN (op = 'gt' AND {v} > threshold) OR (op = 'lt' AND {v} < threshold) THEN 'firing'
     ELSE 'normal' END"""

EVALUATE_ALERTS_SQL = naive_utc(f"""
WITH r AS ({RULES}), s AS ({SERIES}),
clock AS (SELECT max(ts) AS as_of FROM price_store),
l AS (
  SELECT s.rule_id, max(s.ts) AS last_ts, arg_max(s.value, s.ts) AS last_value
  FROM s JOIN r USING (rule_id), clock
  WHERE s.ts <= clock.as_of AND s.ts >= clock.as_of - to_seconds(r.lookback_s)
  GROUP BY s.rule_id)
SELECT r.rule_id, r.symbol, l.last_ts, l.last_value, {STATE.format(v='l.last_value')} AS state
FROM r LEFT JOIN l USING (rule_id)""", "last_ts")

TRANSITIONS = f"""
WITH r AS ({RULES}), s AS ({SERIES}),
bounds AS (SELECT min(ts) AS lo, max(ts) AS hi FROM price_store),
ticks AS (
  SELECT unnest(generate_series(
    CASE WHEN lo = date_trunc('minute', lo) THEN lo ELSE date_trunc('minute', lo) + INTERVAL 1 MINUTE END,
    date_trunc('minute', hi), INTERVAL 1 MINUTE)) AS tick
  FROM bounds),
grid AS (SELECT r.rule_id, r.op, r.threshold, r.lookback_s, t.tick FROM r CROSS JOIN ticks t),
ev AS (
  SELECT g.*, s.ts AS sts, s.value AS sval
  FROM grid g ASOF LEFT JOIN s ON g.rule_id = s.rule_id AND s.ts <= g.tick),
st AS (
  SELECT rule_id, tick, op, threshold,
         CASE WHEN sts IS NULL OR sts < tick - to_seconds(lookback_s) THEN NULL ELSE sval END AS value
  FROM ev),
states AS (SELECT rule_id, tick, value, {STATE.format(v='value')} AS state FROM st),
ch AS (
  SELECT *, coalesce(lag(state) OVER (PARTITION BY rule_id ORDER BY tick), 'normal') AS from_state
  FROM states)
SELECT rule_id, tick, from_state, state AS to_state, value FROM ch WHERE from_state <> state"""

ALERT_TRANSITIONS_SQL = naive_utc(TRANSITIONS, "tick")

ALERT_MESSAGES_SQL = naive_utc(f"""
WITH c AS ({TRANSITIONS}), r AS ({RULES})
SELECT c.rule_id, c.tick, c.status,
       r.title || ' (' || c.status || ')' AS subject,
       '[' || r.symbol || '] ' || coalesce(nullif(r.summary, ''), r.title) || ' — state: ' || c.status AS message
FROM (SELECT *, CASE WHEN to_state = 'firing' THEN 'firing'
                     WHEN from_state = 'firing' THEN 'resolved' END AS status FROM c) c
JOIN r USING (rule_id)
WHERE c.status IS NOT NULL""", "tick")

_FIRES = """CASE metric WHEN 'close' THEN c::DECIMAL(10,2)::DOUBLE ELSE v::DOUBLE END AS value,
  (op = 'gt' AND value > threshold) OR (op = 'lt' AND value < threshold) AS fires"""
_LAST_MINUTE = "(epoch_us(ts) + lookback_s * 1000000) // 60000000"

# Every rule at every minute that a bar covers, in minutes since 1970.
ALERT_REVIEW_SQL = naive_utc(f"""
WITH r AS (SELECT * FROM ({RULES}) x WHERE metric IN ('close', 'volume')),
versions AS (
  SELECT rule_id, true AS live, ts, fetched_at, fetch_id, c, v, o, h, l, {_FIRES},
         unnest(generate_series(ceil(epoch_us(greatest(ts, fetched_at)) / 60000000)::BIGINT, {_LAST_MINUTE})) AS m
  FROM ({VALIDATED}) b JOIN r USING (symbol) WHERE reason IS NULL),
finals AS (
  SELECT rule_id, false AS live, ts, fetched_at, fetch_id, c, v, NULL AS o, NULL AS h, NULL AS l, {_FIRES},
         unnest(generate_series(ceil(epoch_us(ts) / 60000000)::BIGINT, {_LAST_MINUTE})) AS m
  FROM ({FINAL}) b JOIN r USING (symbol)),
states AS (
  SELECT rule_id, live, m, fires FROM (FROM versions UNION ALL FROM finals)
  QUALIFY row_number() OVER (PARTITION BY rule_id, live, m ORDER BY ts DESC, fetched_at DESC, fetch_id DESC, c DESC, v DESC, o DESC, h DESC, l DESC) = 1),
firing AS (
  SELECT *, m - row_number() OVER (PARTITION BY rule_id, live ORDER BY m) AS run FROM states WHERE fires),
minutes AS (SELECT a.*, b.m IS NOT NULL AS other FROM firing a LEFT JOIN firing b ON b.rule_id = a.rule_id AND b.live <> a.live AND b.m = a.m),
runs AS (SELECT rule_id, live, min(m) AS s, max(m) AS e, min(m) FILTER (other) AS common FROM minutes GROUP BY rule_id, live, run)
SELECT rule_id, to_timestamp(s * 60) AS started, to_timestamp(e * 60) AS ended,
       CASE WHEN live THEN 'false_alarm' WHEN common IS NULL THEN 'missed' ELSE 'seen' END AS status,
       to_timestamp(CASE WHEN live THEN s ELSE common END * 60) AS live_from
FROM runs WHERE NOT live OR common IS NULL""", "started", "ended", "live_from")
