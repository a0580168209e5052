"""Run-time defaults taken from the data instead of the wall clock.

Every query takes its clock (``as_of``) as a parameter. When a job is started
without one, the clock is the newest time the relevant table knows about: the
latest stored bar for read queries and the latest landed response for ingest
jobs. The value is one scalar aggregate, returned to the driver as a literal
so that later filters can be pushed into the Parquet scans. Times travel as
UTC-aware datetimes built from epoch microseconds, independent of the Python
process's local zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def from_micros(us) -> dt.datetime | None:
    return None if us is None else _EPOCH + dt.timedelta(microseconds=int(us))


def max_time(df: DataFrame, col: str = "ts") -> dt.datetime | None:
    return from_micros(df.agg(F.max(F.unix_micros(F.col(col)))).collect()[0][0])


def min_time(df: DataFrame, col: str = "ts") -> dt.datetime | None:
    return from_micros(df.agg(F.min(F.unix_micros(F.col(col)))).collect()[0][0])


def time_span(df: DataFrame, col: str = "ts") -> tuple[dt.datetime | None, dt.datetime | None]:
    row = df.agg(F.min(F.unix_micros(F.col(col))), F.max(F.unix_micros(F.col(col)))).collect()[0]
    return from_micros(row[0]), from_micros(row[1])


def latest_event(df: DataFrame, cols: list[str]) -> dt.datetime | None:
    """The greatest value over several timestamp columns."""
    row = df.agg(*[F.max(F.unix_micros(F.col(c))) for c in cols]).collect()[0]
    values = [v for v in row if v is not None]
    return from_micros(max(values)) if values else None
