"""Temporary views, so SQL users find the latest-row views, the daily summary and the market summary by name.

The market summary is also a table function with the look-back in minutes as its argument:
``SELECT * FROM market_summary(60)``, or one row for each ticker and look-back of a table ``t`` by
``FROM t, LATERAL market_summary(t.minutes)``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from candela.operators import daily as dy
from candela.operators import reads as rd
from candela.session import configure
from candela.sources import read_table

VIEWS = ("prices", "indicators", "latest_prices", "latest_indicators", "daily_aggregates", "market_summary",
         "indicator_catalogue")

MARKET_SUMMARY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION market_summary(gap_minutes INT DEFAULT 1 COMMENT 'minutes between the newest bar of all and the price to compare with')
RETURNS TABLE (symbol STRING, latest_price DECIMAL(10,2), latest_volume BIGINT, price_change DECIMAL(11,2), price_change_percent DOUBLE, last_updated TIMESTAMP)
RETURN
SELECT symbol, last.c, last.v, last.c - base, CASE WHEN base > 0 THEN CAST(last.c - base AS DOUBLE) / CAST(base AS DOUBLE) * 100 ELSE 0D END, last.ts
FROM (SELECT symbol, max(struct(ts, c, v)) AS last, coalesce(max_by(c, ts) FILTER (WHERE before), max_by(c, ts)) AS base
      FROM (SELECT symbol, ts, c, v, ts < (SELECT max(ts) FROM prices) - make_dt_interval(0, 0, gap_minutes) AS before FROM prices)
      GROUP BY symbol)"""


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the tables and derived views of ``data_dir`` as session temp views, and the table function; returns the views' names."""
    configure(spark)
    prices = read_table(spark, data_dir, "price_store")
    indicators = read_table(spark, data_dir, "indicator_store")
    frames = {
        "prices": prices,
        "indicators": indicators,
        "latest_prices": rd.latest_prices(prices),
        "latest_indicators": rd.latest_indicators(indicators),
        "daily_aggregates": dy.daily_aggregates(prices),
        "market_summary": rd.market_summary(prices),
        "indicator_catalogue": rd.indicator_catalogue(indicators),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    spark.sql(MARKET_SUMMARY_FUNCTION)
    return list(frames)
