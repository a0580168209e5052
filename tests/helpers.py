"""Builders of small hand-made tables for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from candela import schemas

# A fixed clock in the middle of a UTC trading day, so no series crosses a session boundary.
NOW = dt.datetime(2024, 3, 12, 15, 0, 0, tzinfo=dt.timezone.utc)


def at(minute: int, day: int = 0) -> dt.datetime:
    return NOW + dt.timedelta(days=day, minutes=minute)


def cents(x) -> Decimal:
    return Decimal(str(round(float(x), 2))).quantize(Decimal("0.01"))


def prices_df(spark, rows):
    """rows: (symbol, ts, o, h, l, c, v[, created_at, updated_at])."""
    full = []
    for r in rows:
        sym, ts, o, h, l, c, v = r[:7]
        created = r[7] if len(r) > 7 else None
        updated = r[8] if len(r) > 8 else None
        full.append((sym, ts, cents(o), cents(h), cents(l), cents(c), int(v), created, updated))
    return spark.createDataFrame(full, schemas.PRICES)


def closes_df(spark, closes, symbol="AAPL", start=None, step_minutes=1):
    start = start or NOW
    rows = []
    for i, c in enumerate(closes):
        ts = start + dt.timedelta(minutes=i * step_minutes)
        rows.append((symbol, ts, c, c, c, c, 1000 + i))
    return prices_df(spark, rows)


def indicators_df(spark, rows):
    """rows: (symbol, ts, indicator_type, value, period[, created_at, updated_at])."""
    full = []
    for r in rows:
        sym, ts, typ, value, period = r[:5]
        created = r[5] if len(r) > 5 else None
        updated = r[6] if len(r) > 6 else None
        full.append((sym, ts, typ, Decimal(str(value)).quantize(Decimal("0.0001")), int(period), created, updated))
    return spark.createDataFrame(full, schemas.INDICATORS)


def feed_df(spark, rows):
    """rows: (fetch_id, symbol, Datetime, Open, High, Low, Close, Volume, fetched_at[, interval, Date])."""
    full = []
    for r in rows:
        fid, sym, text, o, h, l, c, v, fetched = r[:9]
        interval = r[9] if len(r) > 9 else "1m"
        date_text = r[10] if len(r) > 10 else None
        full.append((fid, sym, text if interval == "1m" else None, date_text, interval,
                     o, h, l, c, v, fetched))
    return spark.createDataFrame(full, schemas.BAR_FEED)


def rules_df(spark, rows):
    """rows: (rule_id, title, symbol, metric, period, op, threshold, lookback_s, summary, paused)."""
    return spark.createDataFrame(rows, schemas.ALERT_RULES)
