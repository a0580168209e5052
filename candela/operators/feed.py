"""From landed provider rows to clean, deduplicated bars.

normalize_bars -> validate_bars -> final_bars is the ingest front end. The
feed repeats every bar many times (each intraday response re-sends the day so
far, partial bars are revised, backfills land days later), so final_bars
collapses snapshots with a grouped ``max`` over an ordering struct: the
aggregation runs partially before the shuffle, so each repeat is combined on
the map side instead of being shipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import canonical_symbol, cent_round, is_finite, parse_provider_time, to_price

PRICE_COLS = ["o", "h", "l", "c"]

# Largest magnitude a DECIMAL(10,2) price can hold is below this bound.
PRICE_LIMIT = 100_000_000.0

# Validation checks in the order they are applied; the first failure labels the row.
REJECT_REASONS = ("symbol", "ts", "price_null", "price_not_finite", "price_range", "volume_null")


def normalize_bars(raw: DataFrame, interval: str | None = None) -> DataFrame:
    """Typed bars with a canonical ticker, a UTC bar time and cent-rounded double prices.

    One row per landed row; nothing is dropped or validated here. ``ts`` is
    parsed from ``Datetime`` for intraday rows and from ``Date`` for daily rows.
    With ``interval="1m"`` the rows are known to be intraday, so only
    ``Datetime`` is read and the scan prunes ``Date``.
    """
    if interval == "1m":
        ts_text = F.col("Datetime")
    else:
        ts_text = F.when(F.col("bar_interval") == "1d", F.col("Date")).otherwise(F.col("Datetime"))
    return raw.select(
        F.col("fetch_id"),
        canonical_symbol("symbol").alias("symbol"),
        parse_provider_time(ts_text).alias("ts"),
        F.col("bar_interval"),
        cent_round("Open").alias("o"),
        cent_round("High").alias("h"),
        cent_round("Low").alias("l"),
        cent_round("Close").alias("c"),
        F.col("Volume").alias("v"),
        F.col("fetched_at"),
    )


def reject_reason() -> F.Column:
    """The first failed store constraint of a normalised bar, or null when valid."""
    prices = [F.col(c) for c in PRICE_COLS]
    any_null = F.lit(False)
    not_finite = F.lit(False)
    out_of_range = F.lit(False)
    for p in prices:
        any_null = any_null | p.isNull()
        not_finite = not_finite | ~is_finite(p)
        out_of_range = out_of_range | (F.abs(p) >= F.lit(PRICE_LIMIT))
    return (F.when((F.col("symbol").isNull()) | (F.col("symbol") == ""), F.lit("symbol"))
            .when(F.col("ts").isNull(), F.lit("ts"))
            .when(any_null, F.lit("price_null"))
            .when(not_finite, F.lit("price_not_finite"))
            .when(out_of_range, F.lit("price_range"))
            .when(F.col("v").isNull(), F.lit("volume_null")))


def validate_bars(raw: DataFrame) -> DataFrame:
    """Normalised one-minute bars, each labelled with its first failed check (null = valid).

    Only the store's NOT NULL and numeric-range constraints are checked: zero
    or negative prices, negative volumes and a high below the low stay valid.
    """
    bars = normalize_bars(raw.filter(F.col("bar_interval") == "1m"), interval="1m")
    # A filter on the reason would be moved below the parsing, which then ran twice; it isn't moved below a generator.
    bars = bars.select(F.inline(F.array(F.struct(*bars.columns))))
    return bars.select(
        "fetch_id", "symbol", "ts", "o", "h", "l", "c", "v", "fetched_at",
        reject_reason().alias("reason"),
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def quarantined_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def latest_version(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (lexicographic), carrying ``keep``.

    Planned as a two-phase aggregate, so duplicates are reduced before the shuffle.
    """
    fields = list(dict.fromkeys(order + keep))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in keep])


# Arrival order of bar snapshots: the latest response wins, then the larger
# fetch id, then the larger close, volume, open, high, low.
ARRIVAL_ORDER = ["fetched_at", "fetch_id", "c", "v", "o", "h", "l"]


def final_bars(raw: DataFrame) -> DataFrame:
    """The last-arrived version of every valid one-minute bar, prices as DECIMAL(10,2)."""
    valid = valid_rows(validate_bars(raw))
    return final_bars_of_valid(valid)


def final_bars_of_valid(valid: DataFrame) -> DataFrame:
    latest = latest_version(valid, ["symbol", "ts"], ARRIVAL_ORDER,
                            ["o", "h", "l", "c", "v", "fetched_at", "fetch_id"])
    return latest.select(
        "symbol", "ts",
        *[to_price(c).alias(c) for c in PRICE_COLS],
        "v", "fetched_at", "fetch_id",
    )


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Rejected one-minute rows counted per canonical ticker and reason."""
    rejected = quarantined_rows(validate_bars(raw))
    return (rejected.groupBy("symbol", "reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows"),
                 F.countDistinct("fetch_id").alias("fetches"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))


def daily_history(raw: DataFrame) -> DataFrame:
    """Clean daily bars from ``1d`` responses, one per ticker and calendar date.

    The date is the calendar date written in the provider's ``Date`` text (its
    local date, not shifted to UTC). Invalid rows are dropped; among the rest
    the latest arrival wins.
    """
    daily = raw.filter(F.col("bar_interval") == "1d").select(
        canonical_symbol("symbol").alias("symbol"),
        F.try_to_date(F.substring(F.col("Date"), 1, 10), "yyyy-MM-dd").alias("date"),
        cent_round("Open").alias("o"),
        cent_round("High").alias("h"),
        cent_round("Low").alias("l"),
        cent_round("Close").alias("c"),
        F.col("Volume").alias("v"),
        "fetched_at", "fetch_id",
    )
    ok = (F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("date").isNotNull()
          & F.col("v").isNotNull())
    for p in PRICE_COLS:
        ok = ok & F.col(p).isNotNull() & is_finite(p) & (F.abs(F.col(p)) < F.lit(PRICE_LIMIT))
    latest = latest_version(daily.filter(ok), ["symbol", "date"], ARRIVAL_ORDER,
                            ["o", "h", "l", "c", "v"])
    return latest.select("symbol", "date", *[to_price(c).alias(c) for c in PRICE_COLS], "v")
