"""Scalar column expressions: tickers, provider times, cent rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a ticker: ASCII white space and the no-break space.
_TRIM_CHARS = " \t\n\r\f\u000b\u00a0"


def canonical_symbol(col: Column | str) -> Column:
    """Ticker text trimmed of white space (incl. tab and no-break space), upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.btrim(c, F.lit(_TRIM_CHARS)))


def parse_provider_time(col: Column | str) -> Column:
    """UTC timestamp from provider text; null when null or unparseable.

    The text needs a full date (``2024-03-05``). Time, seconds and fractions may follow, then ``Z`` or
    an offset (``-05``, ``-0500``, ``-05:00``); text without either means UTC whatever the session
    zone. The cast itself never throws, so no row pays for a failed parse attempt.
    """
    c = F.col(col) if isinstance(col, str) else col
    after_date = F.substring(c, 11, 64)
    zoned = after_date.contains("Z") | after_date.contains("+") | after_date.contains("-")
    text = (F.when(F.length(c) == 10, F.concat(c, F.lit(" 00:00:00Z")))
            .when(zoned, c).otherwise(F.concat(c, F.lit("Z"))))
    # The cast wants seconds before an offset.
    text = F.when(F.substring(text, 17, 1).isin("Z", "+", "-"),
                  F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 64))).otherwise(text)
    full_date = (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-") & (F.length(c) >= 10)
    return F.when(full_date, text).try_cast("timestamp")


def cent_round(col: Column | str) -> Column:
    """x * 100 in double, rounded to an integer with ties to even, / 100.

    1.005, 1.015, 0.125 and 10.245 become 1.00, 1.01, 0.12 and 10.24; null,
    NaN and infinities pass through.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def to_price(col: Column | str) -> Column:
    """A cent-rounded double as the stored DECIMAL(10,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(10,2)")


def is_finite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def as_timestamp(value) -> Column:
    """A literal timestamp from a datetime, a date, an ISO text or a Column; None is null."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def parse_symbol_list(symbols) -> list[str] | None:
    """Canonical tickers from a comma-separated text or a list.

    Items are trimmed and upper-cased, empty items dropped, repeats kept once
    in first-seen order. None and an empty text mean "no filter" and give None; a
    list or text without any ticker gives an empty list, which matches nothing.
    """
    if symbols is None or symbols == "":
        return None
    items = symbols.split(",") if isinstance(symbols, str) else list(symbols)
    out: list[str] = []
    for item in items:
        if item is None:
            continue
        s = str(item).strip(" \t\n\r\f\v\u00a0").upper()
        if s and s not in out:
            out.append(s)
    return out
