"""Threshold alerts: point-in-time evaluation, per-minute replay and notification messages.

A rule watches one series (close or volume of a ticker, or a stored EMA / RSI
of a period), takes the latest value inside its look-back window (closed at
both ends) and fires when the value is strictly above (``gt``) or below
(``lt``) its threshold. An empty window is ``no_data``.

A state can only change where a bar's coverage begins or ends, so states are compared only there, in
windows of one day of a rule. The live stream does the same, but only around the bars that a
micro-batch changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import as_timestamp, canonical_symbol
from candela.plans.sizing import BROADCAST_MAX_ROWS, broadcast_if_small

STATES = ("normal", "firing", "no_data")
PRICE_METRICS = {"close": "c", "volume": "v"}
INDICATOR_METRICS = ("ema", "rsi")


def active_rules(rules: DataFrame, metrics=None) -> DataFrame:
    """Non-paused rules with their ticker canonicalised."""
    out = rules.filter(~F.col("paused")).withColumn("symbol", canonical_symbol("symbol"))
    if metrics is not None:
        out = out.filter(F.col("metric").isin(list(metrics)))
    return out


def prepare_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Rules ready for joining, plus their longest look-back, from one small aggregate.

    The rule table is broadcast only when its measured row count is within
    the broadcast bound.
    """
    n, max_lb = rules.agg(F.count(F.lit(1)), F.max("lookback_s")).collect()[0]
    ready = F.broadcast(rules) if n <= BROADCAST_MAX_ROWS else rules
    return ready, int(max_lb or 0)


def rule_series(rules: DataFrame, prices: DataFrame | None, indicators: DataFrame | None,
                ts_filter: Column | None = None) -> DataFrame:
    """(rule_id, ts, value) rows of every rule's series, optionally time-filtered.

    ``rules`` should come from :func:`prepare_rules` (broadcast when small).
    """
    parts = []
    if prices is not None:
        p = prices.select("symbol", "ts", "c", "v")
        if ts_filter is not None:
            p = p.filter(ts_filter)
        pr = rules.filter(F.col("metric").isin(list(PRICE_METRICS)))
        value = F.when(F.col("metric") == "close", F.col("c").cast("double")).otherwise(F.col("v").cast("double"))
        parts.append(p.join(pr, "symbol").select("rule_id", "ts", value.alias("value")))
    if indicators is not None:
        i = indicators.select("symbol", "ts", "indicator_type", "period", "value")
        if ts_filter is not None:
            i = i.filter(ts_filter)
        ir = (rules.filter(F.col("metric").isin(list(INDICATOR_METRICS)))
              .select("rule_id", "symbol", F.col("metric").alias("indicator_type"), "period"))
        parts.append(i.join(ir, ["symbol", "indicator_type", "period"])
                     .select("rule_id", "ts", F.col("value").cast("double").alias("value")))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def state_of(value: Column, op: Column, threshold: Column) -> Column:
    firing = F.when(op == "gt", value > threshold).when(op == "lt", value < threshold).otherwise(F.lit(False))
    return F.when(value.isNull(), F.lit("no_data")).when(firing, F.lit("firing")).otherwise(F.lit("normal"))


def evaluate_alerts(rules: DataFrame, prices: DataFrame, indicators: DataFrame, as_of) -> DataFrame:
    """State of every active rule at ``as_of``: rule_id, symbol, last_ts, last_value, state."""
    active, max_lb = prepare_rules(active_rules(rules))
    t = as_timestamp(as_of)
    window_filter = (F.col("ts") <= t) & (F.col("ts") >= t - F.make_dt_interval(secs=F.lit(max_lb)))
    series = rule_series(active, prices, indicators, window_filter)
    lb = active.select("rule_id", "lookback_s")
    inside = series.join(lb, "rule_id").filter(
        F.col("ts") >= t - F.make_dt_interval(secs=F.col("lookback_s")))
    last = inside.groupBy("rule_id").agg(F.max(F.struct("ts", "value")).alias("_l"))
    joined = active.join(last, "rule_id", "left")
    return joined.select(
        "rule_id", "symbol", F.col("_l.ts").alias("last_ts"), F.col("_l.value").alias("last_value"),
        state_of(F.col("_l.value"), F.col("op"), F.col("threshold")).alias("state"))


def _epoch_minute_ceil(micros: Column) -> Column:
    return F.ceil(micros / F.lit(60_000_000)) * F.lit(60)


def _epoch_minute_floor(micros: Column) -> Column:
    return F.floor(micros / F.lit(60_000_000)) * F.lit(60)


def _tick_bounds(start, end) -> tuple[Column, Column]:
    start_s = _epoch_minute_ceil(F.unix_micros(as_timestamp(start)))
    end_s = _epoch_minute_floor(F.unix_micros(as_timestamp(end)))
    return start_s, end_s


def changes(states: DataFrame) -> DataFrame:
    """The ticks of a rule's states where the state changed."""
    return (states.filter(F.col("from_state") != F.col("state"))
            .select("rule_id", "tick", "from_state", F.col("state").alias("to_state"), "value"))


def _beside(df: DataFrame, column: str, name: str, ahead: bool) -> DataFrame:
    """``df`` with ``name``: ``column`` of the rule's next (``ahead``) or previous row by ``tick_s``.

    Windows hold one day of a rule; neighbours across days come from one summary row per rule and day.
    """
    move, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    df = df.withColumn("day", F.floor(F.col("tick_s") / 86_400))
    days = df.groupBy("rule_id", "day").agg(edge(column, "tick_s").alias("edge")).select(
        "rule_id", "day", move("edge").over(Window.partitionBy("rule_id").orderBy("day")).alias("beyond"))
    inside = move(column).over(Window.partitionBy("rule_id", "day").orderBy("tick_s"))
    return (df.withColumn("inside", inside).join(days, ["rule_id", "day"])
            .withColumn(name, F.coalesce("inside", "beyond")).drop("day", "inside", "beyond"))


def transitions_from_series(series: DataFrame, active: DataFrame, start, end, known: DataFrame | None = None) -> DataFrame:
    """State changes of every active rule at each whole minute in [start, end].

    A state can only change at the first minute a bar covers or the first after its look-back, so
    only those minutes are compared. ``known`` (rule_id, state) is what held before ``start``;
    rules not in it were ``normal``.
    """
    start_s, end_s = _tick_bounds(start, end)
    us = F.unix_micros("ts")
    bars = series.join(active.select("rule_id", "lookback_s", "op", "threshold"), "rule_id").select(
        "rule_id", F.greatest(_epoch_minute_ceil(us), start_s).alias("tick_s"),
        F.struct("ts", "value", _epoch_minute_floor(us + F.col("lookback_s").cast("long") * F.lit(1_000_000)).alias("until_s"),
                 state_of(F.col("value"), F.col("op"), F.col("threshold")).alias("state")).alias("bar"))
    covering = (bars.filter(F.col("tick_s") <= F.least("bar.until_s", end_s))
                .groupBy("rule_id", "tick_s").agg(F.max("bar").alias("bar")))
    expiry = F.col("bar.until_s") + F.lit(60)
    expires = (expiry <= end_s) & (F.col("next_s").isNull() | (F.col("next_s") > expiry))
    none = F.lit(None).cast("double").alias("value")
    events = _beside(covering, "tick_s", "next_s", ahead=True).select("rule_id", F.explode(F.array_compact(F.array(
        F.struct("tick_s", F.col("bar.state").alias("state"), F.col("bar.value").alias("value")),
        F.when(expires, F.struct(expiry.alias("tick_s"), F.lit("no_data").alias("state"), none))))).alias("event"))
    opening = (active.select("rule_id").join(covering.filter(F.col("tick_s") == start_s), "rule_id", "left_anti")
               .filter(start_s <= end_s).select("rule_id", start_s.alias("tick_s"), F.lit("no_data").alias("state"), none))
    states = _beside(events.select("rule_id", "event.*").unionByName(opening), "state", "from_state", ahead=False)
    if known is not None:
        states = (states.join(known.select("rule_id", F.col("state").alias("known")), "rule_id", "left")
                  .withColumn("from_state", F.coalesce("from_state", "known")))
    return changes(states.select("rule_id", F.timestamp_seconds("tick_s").alias("tick"), "value", "state",
                                 F.coalesce("from_state", F.lit("normal")).alias("from_state")))


def changes_around(changed: DataFrame, bars: DataFrame, active: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The state changes that some changed bars can have an influence on, and the ticks they lie in.

    A bar counts from its own minute to the end of a rule's look-back, so only the states from there to
    one minute further are worked out again, for each rule and UTC date of ``changed`` (``symbol, ts``).
    ``bars`` are the final bars of these dates and their neighbours. The ticks come as ``rule_id,
    first_s, last_s``; before its first bar a rule has no data.
    """
    rules = active.select("rule_id", "symbol", "metric", "op", "threshold", F.col("lookback_s").cast("long").alias("lookback_s"))
    us, minute = F.unix_micros("ts"), F.lit(60)
    ticks = changed.select("symbol", "ts").join(rules, "symbol").groupBy("rule_id", F.to_date("ts").alias("day")).agg(
        F.min(_epoch_minute_ceil(us)).alias("first_s"), (F.max(_epoch_minute_floor(us + F.col("lookback_s") * 1_000_000)) + minute).alias("last_s"))
    series = rule_series(rules, bars, None).join(rules.drop("symbol", "metric"), "rule_id").join(ticks, "rule_id")
    # The state one minute before is needed too, and the look-back before that.
    near = series.filter((us >= (F.col("first_s") - minute - F.col("lookback_s")) * 1_000_000) & (us <= F.col("last_s") * 1_000_000))
    until = _epoch_minute_floor(us + F.col("lookback_s") * 1_000_000)
    own = F.struct("ts", "value", until.alias("until_s"), state_of(F.col("value"), F.col("op"), F.col("threshold")).alias("state"))
    span = ["rule_id", "day", "first_s", "last_s"]
    covering = near.filter(_epoch_minute_ceil(us) <= until).groupBy(*span, _epoch_minute_ceil(us).alias("tick_s")).agg(F.max(own).alias("bar"))
    in_span = Window.partitionBy(*span).orderBy("tick_s")
    expiry = F.col("bar.until_s") + minute
    expires = F.coalesce(F.col("next_s") > expiry, F.lit(True))
    events = covering.withColumn("next_s", F.lead("tick_s").over(in_span)).select(*span, F.explode(F.array_compact(F.array(
        F.struct("tick_s", F.col("bar.state").alias("state"), F.col("bar.value").alias("value")),
        F.when(expires, F.struct(expiry.alias("tick_s"), F.lit("no_data").alias("state"), F.lit(None).cast("double").alias("value")))))).alias("e")).select(*span, "e.*")
    states = events.withColumn("from_state", F.coalesce(F.lag("state").over(in_span), F.lit("no_data")))
    found = states.filter(F.col("tick_s").between(F.col("first_s"), F.col("last_s"))).select("rule_id", F.timestamp_seconds("tick_s").alias("tick"), "value", "state", "from_state")
    # Ticks around midnight can belong to two dates.
    return changes(found).distinct(), ticks.select("rule_id", "first_s", "last_s")


def feed_alert_transitions(rules: DataFrame, finals: DataFrame, start, end) -> DataFrame:
    """Replay of the close and volume rules over final feed bars (the streaming twin's batch form)."""
    active, _ = prepare_rules(active_rules(rules, PRICE_METRICS))
    series = rule_series(active, finals, None)
    return transitions_from_series(series, active, start, end)


def alert_transitions(rules: DataFrame, prices: DataFrame, indicators: DataFrame, start, end,
                      known: DataFrame | None = None) -> DataFrame:
    """Each state change at a whole minute of [start, end]; ``known`` states held before it, else ``normal``."""
    active, max_lb = prepare_rules(active_rules(rules))
    s, e = as_timestamp(start), as_timestamp(end)
    ts_filter = (F.col("ts") <= e) & (F.col("ts") >= s - F.make_dt_interval(secs=F.lit(max_lb)))
    series = rule_series(active, prices, indicators, ts_filter)
    return transitions_from_series(series, active, start, end, known)


def alert_messages(transitions: DataFrame, rules: DataFrame) -> DataFrame:
    """Notification rows for firing and resolved changes: rule_id, tick, status, subject, message."""
    r = broadcast_if_small(rules.select("rule_id", "title", "summary", canonical_symbol("symbol").alias("sym")))
    status = (F.when(F.col("to_state") == "firing", F.lit("firing"))
              .when(F.col("from_state") == "firing", F.lit("resolved")))
    text = F.coalesce(F.nullif(F.col("summary"), F.lit("")), F.col("title"))
    out = transitions.withColumn("status", status).filter(F.col("status").isNotNull()).join(r, "rule_id")
    return out.select(
        "rule_id", "tick", "status",
        F.concat(F.col("title"), F.lit(" ("), F.col("status"), F.lit(")")).alias("subject"),
        F.concat(F.lit("["), F.col("sym"), F.lit("] "), text, F.lit(" — state: "), F.col("status")).alias("message"))
