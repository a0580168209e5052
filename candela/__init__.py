"""candela: market time-series analytics on Spark.

Minute OHLCV bars land from a quote provider as raw responses. candela turns
them into clean, idempotently merged price and indicator tables, computes
technical indicators (EMA, SMA, RSI), answers latest / recent / daily /
summary queries, builds chart series and evaluates threshold alerts, in batch
and with Structured Streaming.

Every operator is a DataFrame transform planned by Catalyst; only the table
store and the streaming jobs perform I/O.
"""

__version__ = "0.1.0"
