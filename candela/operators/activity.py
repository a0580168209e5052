"""How a trading day compares: a ticker's volume with its usual pace, a watch-list with the previous close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import utc_date
from candela.operators.watchlists import watchlist_symbols
from candela.plans.sizing import broadcast_if_small

EXCHANGE_ZONE = "America/New_York"
_DAY_MICROS = 86_400_000_000


def relative_volume(prices: DataFrame, time_zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Each bar's volume so far in its day against the mean of the ticker's earlier days at that time of day.

    Dates and times of day are those of ``time_zone``. Bars of a ticker's first date are left out.
    ``relative_volume`` is null where nothing was usually traded by then.

    A ticker's dates are numbered and gathered in blocks of 1, 2, 4, ... dates. The dates before any
    date make up one block for each binary digit 1 of its number, so a bar adds up a few running
    sums, however long the history is. At every size a bar either counts in its block or asks the
    block before.
    """
    local = F.from_utc_timestamp("ts", time_zone)
    by_date = Window.partitionBy("symbol").orderBy("date")
    dates = prices.groupBy("symbol", F.to_date(local).alias("date")).agg(F.lit(1).alias("one"))
    dates = dates.select("symbol", "date", (F.row_number().over(by_date) - 1).cast("bigint").alias("days"),
                         F.count("one").over(Window.partitionBy("symbol")).alias("all_days"))
    bars = prices.select("symbol", "ts", "v", F.to_date(local).alias("date"), F.pmod(F.unix_micros(local), F.lit(_DAY_MICROS)).alias("time")).join(dates, ["symbol", "date"])

    def part(size):
        block = F.call_function("shiftright", F.col("days"), size)
        asks = block % 2 == 1
        return F.struct(size.alias("size"), F.when(asks, block - 1).otherwise(block).alias("block"), asks.alias("asks"))

    own_day = F.struct(F.lit(-1).alias("size"), F.col("days").alias("block"), F.lit(True).alias("asks"))
    parts = F.concat(F.array(own_day), F.transform(F.sequence(F.lit(0), F.length(F.bin("all_days")) - 1), part))
    so_far = Window.partitionBy("symbol", "size", "block").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when(~F.col("asks") | (F.col("size") == -1), F.col("v"))
    sums = (bars.select("symbol", "ts", "v", "time", "days", F.inline(parts)).withColumn("volume", F.sum(counted).over(so_far))
            .where("asks AND days > 0").groupBy("symbol", "ts", "days")
            .agg(F.max(F.when(F.col("size") == -1, F.col("volume"))).alias("volume_so_far"),
                 F.coalesce(F.sum(F.when(F.col("size") >= 0, F.col("volume"))), F.lit(0)).alias("earlier")))
    usual = F.col("earlier") / F.col("days")
    return sums.select("symbol", "ts", "volume_so_far", "days", usual.alias("usual_volume"),
                       F.when(usual > 0, F.col("volume_so_far") / usual).alias("relative_volume"))


def watchlist_day_change(prices: DataFrame, watchlists: DataFrame, as_of) -> DataFrame:
    """Each watch-list's mean price ratio to the previous close, at every time one of its tickers has a bar.

    A ticker counts once it has a close above 0 from an earlier UTC date, also on days without a bar
    of its own, and stays at ratio 1 until its first bar of the day. Bars are turned into changes of
    the ticker's ratio, and a list's state is the running sum of its tickers' changes; the ratios are
    decimals there, so that they cancel out exactly.
    """
    members = broadcast_if_small(watchlist_symbols(watchlists, as_of).select("list_id", "symbol"))
    bars = prices.join(members.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "ts", "c", utc_date("ts").alias("date"))
    dates = bars.groupBy("symbol", "date").agg(F.max_by("c", "ts").alias("close"))
    dates = dates.withColumn("base", F.lag("close").over(Window.partitionBy("symbol").orderBy("date")))

    counts = lambda price: F.coalesce(F.col(price) > 0, F.lit(False)).cast("int")
    joining = dates.select("symbol", F.date_add("date", 1).alias("date"), (counts("close") - counts("base")).alias("joined"), F.lit(False).alias("traded"))
    trading = dates.select("symbol", "date", F.lit(0).alias("joined"), F.lit(True).alias("traded"))
    sizes = (joining.union(trading).join(members, "symbol").groupBy("list_id", "date").agg(F.sum("joined").alias("joined"), F.max("traded").alias("traded"))
             .withColumn("members", F.sum("joined").over(Window.partitionBy("list_id").orderBy("date"))).where("traded AND members > 0")
             .select("list_id", "date", "members"))

    in_day = Window.partitionBy("symbol", "date").orderBy("ts")
    change = lambda now, before: now - F.coalesce(F.lag(now).over(in_day), F.lit(before))
    above = F.col("base") > 0
    ratio = F.when(above, F.col("c").cast("double") / F.col("base").cast("double")).otherwise(1.0).cast("decimal(38,18)")
    moves = bars.join(dates.select("symbol", "date", "base"), ["symbol", "date"]).select(
        "symbol", "date", "ts", change(ratio, 1).cast("decimal(38,18)").alias("ratio"),
        change(F.coalesce(above & (F.col("c") > F.col("base")), F.lit(False)).cast("int"), 0).alias("rising"),
        change(F.coalesce(above & (F.col("c") < F.col("base")), F.lit(False)).cast("int"), 0).alias("falling"))
    columns = ("rising", "falling", "ratio")
    steps = moves.join(members, "symbol").groupBy("list_id", "date", "ts").agg(*[F.sum(c).alias(c) for c in columns])
    so_far = Window.partitionBy("list_id", "date").orderBy("ts")
    states = steps.select("list_id", "date", "ts", *[F.sum(c).over(so_far).alias(c) for c in columns])
    return states.join(sizes, ["list_id", "date"]).select(
        "list_id", "ts", "members", "rising", "falling", (1 + F.col("ratio").cast("double") / F.col("members")).alias("mean_ratio"))
