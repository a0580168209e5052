"""A pluggable, distributed fetch of provider bars for a list of tickers.

For deployments that pull bars from a provider API instead of landing files,
``fetch_bars`` spreads the tickers over executors with ``mapInPandas`` and
calls a user-supplied ``fetcher(symbol, period, interval) -> pandas.DataFrame``
(columns Datetime or Date, Open, High, Low, Close, Volume) on each. A ticker
that returns nothing or raises yields no bars and a status row instead of
failing the job; the bars come out in the landed-feed schema, ready for
validate_bars / final_bars.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.schemas import BAR_FEED

FETCH_RESULT = T.StructType(BAR_FEED.fields + [
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

_PRICE_COLUMNS = ["Open", "High", "Low", "Close"]


def _to_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v))


def _to_long(values: pd.Series) -> pd.Series:
    numbers = pd.to_numeric(values, errors="coerce")
    return pd.Series([None if pd.isna(v) else int(v) for v in numbers], dtype=object, index=values.index)


def _typed(columns: dict, n: int) -> pd.DataFrame:
    """A frame in FETCH_RESULT order with one explicit dtype per Spark type (missing columns are null)."""
    out = {}
    for field in FETCH_RESULT.fields:
        value = columns.get(field.name)
        values = value if isinstance(value, pd.Series) else pd.Series([value] * n)
        values = values.reset_index(drop=True)
        if isinstance(field.dataType, T.DoubleType):
            out[field.name] = pd.to_numeric(values, errors="coerce").astype("float64")
        elif isinstance(field.dataType, T.LongType):
            out[field.name] = _to_long(values)
        elif isinstance(field.dataType, T.TimestampType):
            out[field.name] = pd.to_datetime(values, utc=True)
        else:
            out[field.name] = _to_text(values).astype(object)
    return pd.DataFrame(out)


def _fetch_partition(fetcher: Callable, period: str, interval: str) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fetch_id, symbol in zip(batch["fetch_id"], batch["symbol"]):
                base = {"fetch_id": int(fetch_id), "symbol": symbol, "bar_interval": interval,
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc))}
                try:
                    bars = fetcher(symbol, period, interval)
                except Exception:
                    yield _typed({**base, "status": "error", "error": traceback.format_exc()}, 1)
                    continue
                if bars is None or len(bars) == 0:
                    yield _typed({**base, "status": "empty"}, 1)
                    continue
                cols = {c: bars[c] for c in ("Datetime", "Date", *_PRICE_COLUMNS, "Volume") if c in bars}
                yield _typed({**base, **cols, "status": "ok"}, len(bars))
    return run


def fetch_bars(symbols: DataFrame, fetcher: Callable, period: str = "1d", interval: str = "1m",
               partitions: int | None = None) -> DataFrame:
    """Fetch bars for every ticker in ``symbols`` (a ``symbol`` column) on the executors.

    Returns landed-feed rows plus ``status`` ('ok', 'empty', 'error') and ``error``
    text; 'empty' and 'error' rows carry no prices. Tickers are numbered with a
    ``fetch_id`` and spread over ``partitions`` tasks (default: one per core).
    """
    spark = symbols.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    numbered = (symbols.select("symbol").distinct()
                .withColumn("fetch_id", F.monotonically_increasing_id())
                .repartition(n))
    return numbered.mapInPandas(_fetch_partition(fetcher, period, interval), FETCH_RESULT)


def feed_rows(fetched: DataFrame) -> DataFrame:
    """The bar rows of a fetch, in the landed-feed schema."""
    return fetched.filter(F.col("status") == "ok").select(*BAR_FEED.names)


def fetch_log(fetched: DataFrame) -> DataFrame:
    """One status row per requested ticker."""
    return fetched.groupBy("fetch_id", "symbol", "bar_interval", "status", "error").agg(
        F.min("fetched_at").alias("requested_at"))
