"""What the live alerts gave, against the final bars.

A bar version counts from the minute it landed, a final bar from its own minute, both to the end of a
rule's look-back. Later bars cover longer, so the greatest bar that has begun by some minute decides
the state there, and a state only changes where a bar begins or runs out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import to_price
from candela.operators.alerts import PRICE_METRICS, active_rules, prepare_rules, state_of
from candela.operators.feed import ARRIVAL_ORDER

_MINUTE = 60


def _minute_from(ts):
    """The first whole minute at or after a time, in epoch seconds."""
    return F.ceil(F.unix_micros(ts) / 60_000_000) * _MINUTE


def firing_runs(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule_id, live, start_s, end_s``: the longest runs of minutes at which a close or volume rule fires.

    ``valid`` are all landed versions of valid bars. Runs with ``live`` use what had landed by each
    minute, the others the final bars. A rule's rows are first reduced to one a minute, however
    often its bars were sent.
    """
    active, _ = prepare_rules(active_rules(rules, PRICE_METRICS).select("rule_id", "symbol", "metric", "op", "threshold", "lookback_s"))
    versions = (valid.join(active.select("symbol").distinct(), "symbol", "left_semi")
                .groupBy("symbol", "ts", _minute_from("fetched_at").alias("landed_s")).agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("arrival"))
                .withColumn("final", F.col("landed_s") == F.max("landed_s").over(Window.partitionBy("symbol", "ts"))))
    value = F.when(F.col("metric") == "close", to_price(F.col("arrival.c")).cast("double")).otherwise(F.col("arrival.v").cast("double"))
    until = F.floor((F.unix_micros("ts") + F.col("lookback_s").cast("long") * 1_000_000) / 60_000_000) * _MINUTE
    bar = F.struct("ts", "arrival", until.alias("until_s"), (state_of(value, F.col("op"), F.col("threshold")) == "firing").alias("fires"))
    begins = F.array(F.struct(F.lit(True).alias("live"), F.greatest("landed_s", _minute_from("ts")).alias("start_s")),
                     F.when(F.col("final"), F.struct(F.lit(False).alias("live"), _minute_from("ts").alias("start_s"))))
    begun = (versions.join(active, "symbol").select("rule_id", bar.alias("bar"), begins.alias("begins")).select("rule_id", "bar", F.inline(F.array_compact("begins")))
             .where("start_s <= bar.until_s").groupBy("rule_id", "live", "start_s").agg(F.max("bar").alias("bar")))

    in_order = Window.partitionBy("rule_id", "live").orderBy("start_s")
    states = begun.select("rule_id", "live", "start_s", F.max("bar").over(in_order).alias("bar"), F.lead("start_s").over(in_order).alias("next_s"))
    fires = states.where("bar.fires").select("rule_id", "live", "start_s", F.least(F.col("next_s") - _MINUTE, "bar.until_s").alias("end_s"))
    apart = F.coalesce(F.col("start_s") > F.lag("end_s").over(in_order) + _MINUTE, F.lit(True))
    return (fires.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
            .groupBy("rule_id", "live", "run").agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s")).drop("run"))


def review_alerts(runs: DataFrame) -> DataFrame:
    """``rule_id, started, ended, status, live_from`` from :func:`firing_runs`, a table that is read several times.

    Each true run is ``seen`` from the first of its minutes at which the rule also fired live, or
    ``missed``. A live run without any true minute is a ``false_alarm``.
    """
    true, live = (runs.where(F.col("live") == side).drop("live") for side in (False, True))
    # Runs of a rule meet by the hours that they touch.
    hours = F.explode(F.sequence(F.floor(F.col("start_s") / 3600), F.floor(F.col("end_s") / 3600))).alias("hour")
    a = true.select("*", hours)
    b = live.select("*", hours).withColumnsRenamed({"start_s": "live_s", "end_s": "live_end_s"})
    both = a.join(b, ["rule_id", "hour"]).where("live_s <= end_s AND live_end_s >= start_s")
    seen = both.groupBy("rule_id", "start_s").agg(F.min(F.greatest("start_s", "live_s")).alias("from_s"))
    reviewed = true.join(seen, ["rule_id", "start_s"], "left").withColumn("status", F.when(F.col("from_s").isNull(), "missed").otherwise("seen"))
    false = (live.join(both.select("rule_id", F.col("live_s").alias("start_s")), ["rule_id", "start_s"], "left_anti")
             .withColumns({"from_s": F.col("start_s"), "status": F.lit("false_alarm")}))
    at = F.timestamp_seconds
    return reviewed.unionByName(false).select("rule_id", at("start_s").alias("started"), at("end_s").alias("ended"), "status", at("from_s").alias("live_from"))
