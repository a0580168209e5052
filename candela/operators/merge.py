"""Keyed merges and maintenance of the prices and indicators tables.

These are pure transforms: given the current rows of the touched partitions
and a batch, they return the rows those partitions hold afterwards. The table
store writes them back (plans/store.py). Merges are idempotent: replaying a
batch with the same ``as_of`` yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import as_timestamp, utc_date
from candela.operators.indicators import compute_indicators
from candela.schemas import INDICATOR_KEY, PRICE_KEY

PRICE_OUT = ["symbol", "ts", "o", "h", "l", "c", "v", "created_at", "updated_at"]
INDICATOR_OUT = ["symbol", "ts", "indicator_type", "period", "value", "created_at", "updated_at"]


def _merge(target: DataFrame, batch: DataFrame, key: list[str], values: list[str], as_of,
           out_cols: list[str]) -> DataFrame:
    """Full outer merge on ``key``: batch values win, audit stamps follow the upsert rules.

    created_at: kept for stored keys (null stays null), ``as_of`` for new ones.
    updated_at: ``as_of`` for every batch key, stored otherwise.
    """
    now = as_timestamp(as_of)
    t = target.select(*key, *values, "created_at", "updated_at", F.lit(True).alias("_in_t"))
    b = batch.select(*key, *[F.col(v).alias(f"_b_{v}") for v in values], F.lit(True).alias("_in_b"))
    j = t.join(b, key, "full_outer")
    in_b = F.col("_in_b").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    cols = {k: F.col(k) for k in key}
    for v in values:
        cols[v] = F.when(in_b, F.col(f"_b_{v}")).otherwise(F.col(v))
    cols["created_at"] = F.when(in_t, F.col("created_at")).otherwise(now)
    cols["updated_at"] = F.when(in_b, now).otherwise(F.col("updated_at"))
    return j.select(*[cols[c].alias(c) for c in out_cols])


def merge_prices(target: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Upsert bars (one row per key) into the prices rows: new keys inserted, o/h/l/c/v replaced."""
    return _merge(target, batch, PRICE_KEY, ["o", "h", "l", "c", "v"], as_of, PRICE_OUT)


def merge_indicators(target: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Upsert indicator rows on (symbol, ts, indicator_type, period); stored extras are kept."""
    b = batch.withColumn("value", F.col("value").cast("decimal(10,4)"))
    return _merge(target, b, INDICATOR_KEY, ["value"], as_of, INDICATOR_OUT)


def insert_missing(target: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Add batch bars whose key is not stored; every stored row stays exactly as it is."""
    now = as_timestamp(as_of)
    new = batch.join(target.select(*PRICE_KEY), PRICE_KEY, "left_anti").select(
        *PRICE_KEY, "o", "h", "l", "c", "v", now.alias("created_at"), now.alias("updated_at"))
    return target.select(*PRICE_OUT).unionByName(new)


def indicator_batch(prices: DataFrame) -> DataFrame:
    """Gated session indicators of ``prices`` as stored rows (value DECIMAL(10,4))."""
    return compute_indicators(prices).withColumn("value", F.col("value").cast("decimal(10,4)"))


def retention_cutoff(as_of, days: int = 30):
    return as_timestamp(as_of) - F.make_dt_interval(F.lit(int(days)))


def retention_report(prices: DataFrame, indicators: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows each table loses (ts < as_of - days) and keeps; a row exactly at the cutoff stays."""
    cut = retention_cutoff(as_of, days)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(F.col("ts") < cut).alias("deleted"),
                      F.count_if(F.col("ts") >= cut).alias("kept")).select(
            F.lit(name).alias("table_name"), "deleted", "kept")

    return counts(prices, "prices").unionByName(counts(indicators, "indicators"))


def store_integrity(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Duplicate keys and rows with missing required values, per table and key."""
    p = prices.select(
        F.lit("prices").alias("table_name"), "symbol", "ts",
        F.lit(None).cast("string").alias("indicator_type"), F.lit(None).cast("int").alias("period"),
        (F.col("symbol").isNull() | F.col("ts").isNull() | F.col("o").isNull() | F.col("h").isNull()
         | F.col("l").isNull() | F.col("c").isNull() | F.col("v").isNull()).alias("has_null"))
    i = indicators.select(
        F.lit("indicators").alias("table_name"), "symbol", "ts", "indicator_type", "period",
        (F.col("symbol").isNull() | F.col("ts").isNull() | F.col("indicator_type").isNull()
         | F.col("period").isNull() | F.col("value").isNull()).alias("has_null"))
    keys = ["table_name", "symbol", "ts", "indicator_type", "period"]
    per_key = p.unionByName(i).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("has_null").alias("n_null"))
    problems = F.array(
        F.when(F.col("n") > 1, F.struct(F.lit("duplicate_key").alias("problem"), F.col("n").alias("rows_affected"))),
        F.when(F.col("n_null") > 0, F.struct(F.lit("null_value").alias("problem"),
                                              F.col("n_null").alias("rows_affected"))))
    return (per_key.filter((F.col("n") > 1) | (F.col("n_null") > 0))
            .select(*keys, F.explode(problems).alias("p"))
            .filter(F.col("p").isNotNull())
            .select(*keys, "p.problem", "p.rows_affected"))


def touched_sessions(batch: DataFrame) -> DataFrame:
    """Distinct (symbol, session_date) of a batch of bars."""
    return batch.select("symbol", utc_date("ts").alias("session_date")).distinct()
