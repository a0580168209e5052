"""Replay of trading rules over stored sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.indicators import SESSION_KEY, session_ema_column, with_session


def crossover_backtest(prices: DataFrame, fast: int = 9, slow: int = 21) -> DataFrame:
    """The trades of an EMA crossover in every session: entry, exit and return.

    From position ``slow`` on, a bar at which the fast mean rises above the slow one signals to buy, and
    one at which it falls below to sell; both act at the next bar's open. Only one trade is open at a
    time, so a signal counts only if the one before it was of the other kind. A trade still open at the
    end of the session closes with the last bar. Means are compared as they are stored, at 4 places.
    """
    session = Window.partitionBy(*SESSION_KEY).orderBy("ts")
    whole = session.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bars = with_session(prices.select("symbol", "ts", "o", "c"))
    lead = F.round(session_ema_column(fast), 4) - F.round(session_ema_column(slow), 4)
    bars = bars.select("*", lead.alias("lead"), F.struct(F.lead("ts").over(session).alias("ts"), F.lead("o").over(session).alias("price")).alias("next"),
                       F.last(F.struct("ts", F.col("c").alias("price"))).over(whole).alias("end"))
    before = F.lag("lead").over(session)
    signal = F.when((F.col("lead") > 0) & (before <= 0), "buy").when((F.col("lead") < 0) & (before >= 0), "sell")
    signals = bars.withColumn("signal", signal).filter((F.col("i") >= slow) & F.col("signal").isNotNull() & F.col("next.ts").isNotNull())
    turns = signals.withColumn("previous", F.lag("signal").over(session)).filter(~F.col("signal").eqNullSafe(F.col("previous")))
    trades = turns.withColumn("exit", F.coalesce(F.lead("next").over(session), F.col("end"))).filter(F.col("signal") == "buy")
    entry = F.col("next.price")
    return trades.select("symbol", F.col("next.ts").alias("entry_ts"), entry.alias("entry_price"), F.col("exit.ts").alias("exit_ts"), F.col("exit.price").alias("exit_price"),
                         F.when(entry > 0, F.col("exit.price").cast("double") / entry.cast("double") - 1).alias("trade_return"))
