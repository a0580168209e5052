"""Read-side queries over the prices and indicators tables.

Filters are plain column predicates on the scan, so Parquet pushes them down
(and a date-partitioned store prunes partitions). "Newest per key" queries use
a grouped ``max`` over a struct led by ``ts`` instead of a window, so each task
keeps one candidate per key before the shuffle; a ticker with a long history
never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import as_timestamp, parse_symbol_list

# White space trimmed from user-supplied filter values, the no-break space included.
_SPACE = " \t\n\r\f\v\u00a0"

PRICE_COLUMNS = ["symbol", "ts", "o", "h", "l", "c", "v", "created_at", "updated_at"]
INDICATOR_COLUMNS = ["symbol", "ts", "indicator_type", "value", "period", "created_at", "updated_at"]


def time_range(ts: Column, start=None, end=None) -> Column:
    """start <= ts <= end; a None bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= as_timestamp(start))
    if end is not None:
        cond = cond & (ts <= as_timestamp(end))
    return cond


def _blank(value) -> bool:
    """Whether a filter is left out; a text of white space is given, and matches nothing."""
    return value is None or value == ""


def _norm_text(value: str, upper: bool) -> str:
    s = value.strip(_SPACE)
    return s.upper() if upper else s.lower()


def quote_records(prices: DataFrame) -> DataFrame:
    """Prices as quote records: symbol, timestamp, open, high, low, close, volume."""
    return prices.select(
        "symbol", F.col("ts").alias("timestamp"),
        F.col("o").cast("double").alias("open"), F.col("h").cast("double").alias("high"),
        F.col("l").cast("double").alias("low"), F.col("c").cast("double").alias("close"),
        F.col("v").alias("volume"))


def indicator_records(indicators: DataFrame) -> DataFrame:
    """Indicator rows as records: symbol, timestamp, indicator_type, value (double), period."""
    return indicators.select(
        "symbol", F.col("ts").alias("timestamp"), "indicator_type",
        F.col("value").cast("double").alias("value"), "period")


def scan_prices(prices: DataFrame, start=None, end=None, symbols=None) -> DataFrame:
    """Stored bars with start <= ts <= end whose symbol is in the list (None = all)."""
    out = prices.filter(time_range(F.col("ts"), start, end))
    wanted = parse_symbol_list(symbols)
    if wanted is not None:
        out = out.filter(F.col("symbol").isin(wanted))
    return out.select(*PRICE_COLUMNS)


def scan_indicators(indicators: DataFrame, start=None, end=None, symbols=None,
                    indicator_type: str | None = None) -> DataFrame:
    """Stored indicator rows by time range, ticker list and type."""
    out = indicators.filter(time_range(F.col("ts"), start, end))
    wanted = parse_symbol_list(symbols)
    if wanted is not None:
        out = out.filter(F.col("symbol").isin(wanted))
    if not _blank(indicator_type):
        out = out.filter(F.col("indicator_type") == _norm_text(indicator_type, upper=False))
    return out.select(*INDICATOR_COLUMNS)


def _check_limits(limit: int, hours: int) -> None:
    if not 1 <= int(limit) <= 1000:
        raise ValueError(f"limit must be between 1 and 1000, got {limit}")
    if not 1 <= int(hours) <= 168:
        raise ValueError(f"hours must be between 1 and 168, got {hours}")


def _lookback_start(as_of, hours: int) -> Column:
    return as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(int(hours)))


def recent_quotes(prices: DataFrame, as_of, symbol: str | None = None, limit: int = 100,
                  hours: int = 24) -> DataFrame:
    """Newest bars with ts >= as_of - hours, under one global limit (top-k, not per ticker)."""
    _check_limits(limit, hours)
    out = prices.filter(F.col("ts") >= _lookback_start(as_of, hours))
    if not _blank(symbol):
        out = out.filter(F.col("symbol") == _norm_text(symbol, upper=True))
    out = out.orderBy(F.col("ts").desc(), F.col("symbol").asc()).limit(int(limit))
    return quote_records(out)


def recent_indicators(indicators: DataFrame, as_of, symbol: str | None = None,
                      indicator_type: str | None = None, period: int | None = None,
                      limit: int = 100, hours: int = 24) -> DataFrame:
    """Newest indicator rows in the look-back with optional filters, under one global limit."""
    _check_limits(limit, hours)
    out = indicators.filter(F.col("ts") >= _lookback_start(as_of, hours))
    if not _blank(symbol):
        out = out.filter(F.col("symbol") == _norm_text(symbol, upper=True))
    if not _blank(indicator_type):
        out = out.filter(F.col("indicator_type") == _norm_text(indicator_type, upper=False))
    if period:
        out = out.filter(F.col("period") == int(period))
    out = out.orderBy(F.col("ts").desc(), "symbol", "indicator_type", "period").limit(int(limit))
    return indicator_records(out)


def newest_per_key(df: DataFrame, key: list[str], columns: list[str], ts_col: str = "ts") -> DataFrame:
    """The row with the greatest ``ts_col`` per ``key`` (rows equal in key and ts are copies)."""
    others = [c for c in columns if c not in key and c != ts_col]
    best = F.max(F.struct(F.col(ts_col), *[F.col(c) for c in others])).alias("_b")
    return (df.groupBy(*key).agg(best)
            .select(*key, F.col(f"_b.{ts_col}").alias(ts_col), *[F.col(f"_b.{c}").alias(c) for c in others])
            .select(*columns))


def latest_prices(prices: DataFrame) -> DataFrame:
    """The newest stored bar of every ticker, all stored columns included."""
    return newest_per_key(prices, ["symbol"], PRICE_COLUMNS)


def latest_quotes(prices: DataFrame, symbols: str | None = None) -> DataFrame:
    """Newest quote for the listed tickers (or all); unknown tickers are skipped."""
    wanted = parse_symbol_list(symbols)
    base = prices.select("symbol", "ts", "o", "h", "l", "c", "v")
    if wanted is not None:
        base = base.filter(F.col("symbol").isin(wanted))
    return quote_records(newest_per_key(base, ["symbol"], ["symbol", "ts", "o", "h", "l", "c", "v"]))


def latest_indicators(indicators: DataFrame, symbol: str | None = None,
                      indicator_type: str | None = None) -> DataFrame:
    """Newest value per (symbol, indicator_type, period), optionally filtered."""
    base = indicators.select("symbol", "ts", "indicator_type", "value", "period")
    if not _blank(symbol):
        base = base.filter(F.col("symbol") == _norm_text(symbol, upper=True))
    if not _blank(indicator_type):
        base = base.filter(F.col("indicator_type") == _norm_text(indicator_type, upper=False))
    newest = newest_per_key(base, ["symbol", "indicator_type", "period"],
                            ["symbol", "ts", "indicator_type", "value", "period"])
    return indicator_records(newest)


def list_symbols(prices: DataFrame) -> DataFrame:
    """Distinct tickers of the prices table."""
    return prices.select("symbol").distinct()


def available_indicators(indicators: DataFrame) -> DataFrame:
    """Indicator types with their distinct periods (ascending) and the number of types."""
    per_type = (indicators.select("indicator_type", "period").distinct()
                .groupBy("indicator_type")
                .agg(F.sort_array(F.collect_list("period")).alias("periods")))
    total = F.count(F.lit(1)).over(Window.partitionBy()).cast("int")
    return per_type.select("indicator_type", "periods", total.alias("total_types"))


def indicator_catalogue(indicators: DataFrame) -> DataFrame:
    """The catalogue as one row: a map from indicator type to its sorted periods, and the type count.

    Only the distinct (type, period) pairs reach the single final group, so
    its size is bounded by the catalogue, not by the table.
    """
    per_type = available_indicators(indicators)
    return per_type.agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("indicator_type", "periods")))).alias("catalogue"),
        F.count(F.lit(1)).cast("int").alias("total_types"))


def previous_prices(prices: DataFrame, gap_minutes: int = 1) -> DataFrame:
    """Last close per ticker strictly before (greatest ts of the table - gap).

    The cutoff is one value for the whole table, planned as a scalar subquery
    that runs before the main scan; no join is needed to apply it.
    """
    newest = prices.agg(F.max("ts").alias("newest")).scalar()
    cutoff = newest - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(gap_minutes)))
    before = prices.filter(F.col("ts") < cutoff)
    best = F.max(F.struct("ts", "c")).alias("_b")
    return before.groupBy("symbol").agg(best).select(
        "symbol", F.col("_b.ts").alias("previous_ts"), F.col("_b.c").alias("previous_price"))


def market_summary(prices: DataFrame, gap_minutes: int = 1) -> DataFrame:
    """Latest price and volume per ticker with change against the previous close before the cutoff."""
    latest = newest_per_key(prices.select("symbol", "ts", "c", "v"), ["symbol"], ["symbol", "ts", "c", "v"])
    prev = previous_prices(prices, gap_minutes)
    joined = latest.join(prev, "symbol", "left")
    base = F.coalesce(F.col("previous_price"), F.col("c"))
    change = (F.col("c") - base).cast("decimal(11,2)")
    pct = F.when(base > 0, change.cast("double") / base.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))
    return joined.select(
        "symbol", F.col("c").alias("latest_price"), F.col("v").alias("latest_volume"),
        change.alias("price_change"), pct.alias("price_change_percent"),
        F.col("ts").alias("last_updated")).orderBy("symbol")


def price_changes(prices: DataFrame, gaps=(1, 60, 1440, 10080)) -> DataFrame:
    """The change of :func:`market_summary` for several gaps (minutes) at once, from one pass over the table."""
    gaps = sorted({int(g) for g in gaps})
    newest = prices.agg(F.max("ts").alias("newest")).scalar()
    before = [F.max_by("c", F.when(F.col("ts") < newest - F.make_dt_interval(mins=F.lit(g)), F.col("ts"))).alias(f"before_{g}") for g in gaps]
    rows = prices.groupBy("symbol").agg(F.max(F.struct("ts", "c", "v")).alias("last"), *before)
    each = F.explode(F.array(*[F.struct(F.lit(g).cast("bigint").alias("gap_minutes"), F.coalesce(f"before_{g}", "last.c").alias("base")) for g in gaps]))
    rows = rows.select("symbol", "last", each.alias("x")).select("symbol", "last", "x.*")
    change = (F.col("last.c") - F.col("base")).cast("decimal(11,2)")
    percent = F.when(F.col("base") > 0, change.cast("double") / F.col("base").cast("double") * 100).otherwise(F.lit(0.0))
    return rows.select("symbol", "gap_minutes", F.col("last.c").alias("latest_price"), F.col("last.v").alias("latest_volume"),
                       change.alias("price_change"), percent.alias("price_change_percent"), F.col("last.ts").alias("last_updated"))
