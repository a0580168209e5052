"""Independent SQL (DuckDB dialect) for the feed queries, used to test the Spark plans.

Each constant is a complete query over tables registered under their own
names (``bar_feed``, ``fetch_log``, ``watchlists``, ...). Times come out as
UTC timestamps. The SQL states the same rules as the operators in plain
relational form: no Spark in it.
"""

# Ticker text trimmed of ASCII white space and the no-break space, upper-cased.
CANON = r"upper(regexp_replace({col}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g'))"

# Provider time text in its three forms, as a UTC timestamp.
PARSE_TIME = """coalesce(
    timezone('UTC', try_strptime({col}, '%Y-%m-%d %H:%M:%S%z')),
    try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ'),
    timezone('UTC', try_strptime({col}, '%Y-%m-%dT%H:%M:%S%z')),
    try_strptime({col}, '%Y-%m-%d %H:%M:%S'))"""


def naive_utc(sql: str, *columns: str) -> str:
    """``sql`` with the named timestamp columns as naive UTC values, as a UTC Spark session returns them."""
    cast = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({cast}) FROM ({sql}) q"


def cents(col: str) -> str:
    return f"round_even({col} * 100, 0) / 100"


NORMALIZED = f"""
SELECT fetch_id,
       {CANON.format(col='symbol')} AS symbol,
       {PARSE_TIME.format(col="CASE WHEN bar_interval = '1d' THEN \"Date\" ELSE Datetime END")} AS ts,
       bar_interval,
       {cents('Open')} AS o, {cents('High')} AS h, {cents('Low')} AS l, {cents('Close')} AS c,
       Volume AS v, fetched_at
FROM bar_feed"""

VALIDATED = f"""
SELECT fetch_id, symbol, ts, o, h, l, c, v, fetched_at,
       CASE WHEN symbol IS NULL OR symbol = '' THEN 'symbol'
            WHEN ts IS NULL THEN 'ts'
            WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL THEN 'price_null'
            WHEN isnan(o) OR isnan(h) OR isnan(l) OR isnan(c)
              OR isinf(o) OR isinf(h) OR isinf(l) OR isinf(c) THEN 'price_not_finite'
            WHEN abs(o) >= 1e8 OR abs(h) >= 1e8 OR abs(l) >= 1e8 OR abs(c) >= 1e8 THEN 'price_range'
            WHEN v IS NULL THEN 'volume_null'
       END AS reason
FROM ({NORMALIZED}) n
WHERE bar_interval = '1m'"""

FINAL = f"""
SELECT symbol, ts, o::DECIMAL(10,2) AS o, h::DECIMAL(10,2) AS h, l::DECIMAL(10,2) AS l,
       c::DECIMAL(10,2) AS c, v, fetched_at, fetch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts
            ORDER BY fetched_at DESC, fetch_id DESC, c DESC, v DESC, o DESC, h DESC, l DESC) AS rn
  FROM ({VALIDATED}) x WHERE reason IS NULL) r
WHERE rn = 1"""

NORMALIZE_BARS_SQL = naive_utc(NORMALIZED, "ts", "fetched_at")

VALIDATE_BARS_SQL = naive_utc(VALIDATED, "ts", "fetched_at")

FINAL_BARS_SQL = naive_utc(FINAL, "ts", "fetched_at")

QUARANTINE_SUMMARY_SQL = naive_utc(f"""
SELECT symbol, reason, count(*) AS rejected_rows, count(DISTINCT fetch_id) AS fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ({VALIDATED}) x WHERE reason IS NOT NULL
GROUP BY symbol, reason""", "first_fetched_at", "last_fetched_at")

DAILY_HISTORY_SQL = f"""
SELECT symbol, date, o::DECIMAL(10,2) AS o, h::DECIMAL(10,2) AS h, l::DECIMAL(10,2) AS l,
       c::DECIMAL(10,2) AS c, v
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
            ORDER BY fetched_at DESC, fetch_id DESC, c DESC, v DESC, o DESC, h DESC, l DESC) AS rn
  FROM (
    SELECT {CANON.format(col='symbol')} AS symbol,
           try_strptime(substr("Date", 1, 10), '%Y-%m-%d')::DATE AS date,
           {cents('Open')} AS o, {cents('High')} AS h, {cents('Low')} AS l, {cents('Close')} AS c,
           Volume AS v, fetched_at, fetch_id
    FROM bar_feed WHERE bar_interval = '1d') d
  WHERE symbol <> '' AND date IS NOT NULL AND v IS NOT NULL
    AND o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
    AND NOT (isnan(o) OR isnan(h) OR isnan(l) OR isnan(c) OR isinf(o) OR isinf(h) OR isinf(l) OR isinf(c))
    AND abs(o) < 1e8 AND abs(h) < 1e8 AND abs(l) < 1e8 AND abs(c) < 1e8) r
WHERE rn = 1"""

# Current watch-list entries at the clock {as_of}.
CURRENT_ENTRIES = """
SELECT list_id, {canon} AS symbol, added_at
FROM watchlists
WHERE added_at <= {as_of} AND (removed_at IS NULL OR removed_at > {as_of})
  AND {canon} <> ''"""

WATCH_CLOCK = "(SELECT greatest(max(added_at), coalesce(max(removed_at), max(added_at))) FROM watchlists)"
FEED_CLOCK = "(SELECT max(fetched_at) FROM bar_feed)"

WATCHLIST_SYMBOLS_SQL = naive_utc(f"""
SELECT list_id, symbol, min(added_at) AS added_at
FROM ({CURRENT_ENTRIES.format(canon=CANON.format(col='symbol'), as_of=WATCH_CLOCK)}) e
GROUP BY list_id, symbol""", "added_at")

WATCHLIST_BARS_SQL = naive_utc(f"""
SELECT fetch_id, symbol, ts, o, h, l, c, v, fetched_at
FROM ({NORMALIZED}) n
WHERE bar_interval = '1m'
  AND symbol IN (SELECT symbol FROM ({CURRENT_ENTRIES.format(
      canon=CANON.format(col='symbol'), as_of=FEED_CLOCK)}) e)""", "ts", "fetched_at")
