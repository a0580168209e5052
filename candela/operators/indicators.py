"""Technical indicators of the close: EMA, SMA and RSI, per session or over whole histories.

A *session* is a ticker and the UTC date of its bars. Session windows are
bounded by one trading day, so partitioning by ``(symbol, session_date)``
spreads work evenly even when one ticker holds a large share of all rows.

EMA is the bias-adjusted exponential mean: with ``r = 1 - 2/(span+1)``,
``ema[i] = sum_k r^k c[i-k] / sum_k r^k`` over ``k = 0..i``. It is computed
with window sums, not a row-by-row recursion. Positions are cut into epochs of
``B`` rows, where ``B`` is chosen so that ``r^-B`` stays far inside the double
range. Inside an epoch the weights ``r^-u`` are rebased to the epoch start.
The previous epoch's total enters scaled by ``r^B``. Anything older is damped
by at least ``r^(B+1)``, which is about ``e^-600``, so it cannot change a
double result. This is exact to double precision for any span and any history
length.

Histories run across sessions in two levels: exact per-session local sums
first, then a carry over per-day summaries (one row per ticker and day, so
bounded by the calendar rather than by the row count).

RSI uses simple means over the last ``period`` moves (the first move of a
series is 0). Gains and losses stay DECIMAL so flat windows are exactly zero
and the rounded RSI does not depend on floating-point noise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import utc_date
from candela.plans.sizing import broadcast_if_small

DEFAULT_SPANS = (9, 21, 50)
RSI_PERIOD = 14
SESSION_MIN_BARS = 20
# One-minute bars of a local day, which may have 25 hours.
DAY_MINUTES = 1500
# Stored indicator values are DECIMAL(10,4): magnitudes from here on do not fit.
VALUE_LIMIT = 1_000_000.0
# Exponent budget for rebased weights: r^-u never exceeds e^600 (doubles reach e^709).
_EXP_BUDGET = 600.0

SESSION_KEY = ["symbol", "session_date"]


def _decay(span: int) -> float:
    if span < 1:
        raise ValueError(f"EMA span must be at least 1, got {span}")
    return 1.0 - 2.0 / (span + 1.0)


def _epoch_rows(r: float) -> int:
    return max(1, int(_EXP_BUDGET / -math.log(r)))


def session_date(ts: Column | str, zone: str | None = None) -> Column:
    """The session a bar belongs to: its UTC date, or its local date in ``zone`` (e.g. an exchange's zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return utc_date(c) if zone is None else F.to_date(F.from_utc_timestamp(c, zone))


def with_session(prices: DataFrame, ts_col: str = "ts", zone: str | None = None) -> DataFrame:
    """Add ``session_date`` and the 0-based position ``i`` of each bar within its session."""
    w = Window.partitionBy(*SESSION_KEY).orderBy(ts_col)
    return (prices.withColumn("session_date", session_date(ts_col, zone))
            .withColumn("i", F.row_number().over(w) - 1))


def _local_ema_parts(c: Column, pos: Column, keys: list, r: float) -> tuple[Column, Column, int]:
    """Rebased numerator/denominator window sums within ``keys``; returns (num, den, B).

    ``num / den`` is the EMA over the rows of ``keys`` up to the current one,
    and ``r^u * num`` (``u`` the offset in the current epoch) is the
    undivided local sum ``sum_k r^k c[i-k]``.
    """
    block = _epoch_rows(r)
    epoch = F.floor(pos / F.lit(block))
    u = pos - epoch * F.lit(block)
    weight = F.pow(F.lit(r), -u)
    cur = (Window.partitionBy(*keys, epoch).orderBy(pos)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = Window.partitionBy(*keys).orderBy(epoch).rangeBetween(-1, -1)
    r_block = F.lit(r ** block)
    num = F.sum(weight * c).over(cur) + r_block * F.coalesce(F.sum(weight * c).over(prev), F.lit(0.0))
    den = F.sum(weight).over(cur) + r_block * F.coalesce(F.sum(weight).over(prev), F.lit(0.0))
    return num, den, block


def session_ema_column(span: int, c: Column | None = None, pos: Column | None = None,
                       keys: list | None = None) -> Column:
    """EMA of ``c`` restarting at every session (rows ordered by ``pos``).

    Spans whose sums can't overflow within the minutes of a day share one window, and so one sort;
    shorter spans are summed in epochs.
    """
    c = (c if c is not None else F.col("c")).cast("double")
    pos = pos if pos is not None else F.col("i")
    keys = keys or SESSION_KEY
    r = _decay(span)
    if r == 0.0:
        return c
    if _epoch_rows(r) >= DAY_MINUTES:
        w = Window.partitionBy(*keys).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        weight = F.pow(F.lit(r), -pos)
        return F.sum(weight * c).over(w) / F.sum(weight).over(w)
    num, den, _ = _local_ema_parts(c, pos, keys, r)
    return num / den


def ema(prices: DataFrame, spans=DEFAULT_SPANS, session_zone: str | None = None) -> DataFrame:
    """Session EMA of the close for every bar and span, without the length gate, unrounded.

    Sessions are UTC dates, or local dates in ``session_zone``.
    """
    base = with_session(prices.select("symbol", "ts", "c"), zone=session_zone)
    wide = base.select("symbol", "ts", *[session_ema_column(int(p)).alias(f"ema{p}")
                                         for p in spans])
    cols = [F.struct(F.lit(int(p)).alias("span"), F.col(f"ema{p}").alias("ema")) for p in spans]
    return (wide.select("symbol", "ts", F.explode(F.array(*cols)).alias("e"))
            .select("symbol", "ts", "e.span", "e.ema"))


def sma(prices: DataFrame, period: int = 20, session_zone: str | None = None) -> DataFrame:
    """Trailing mean of the close over ``period`` bars of a session, once the window is full."""
    if period < 1:
        raise ValueError("period must be positive")
    base = with_session(prices.select("symbol", "ts", "c"), zone=session_zone)
    w = Window.partitionBy(*SESSION_KEY).orderBy("ts").rowsBetween(1 - period, 0)
    return (base.withColumn("sma", F.avg(F.col("c").cast("double")).over(w))
            .filter(F.col("i") >= period - 1)
            .select("symbol", "ts", F.lit(int(period)).alias("period"), "sma"))


def _moves(c: Column, prev_c: Column) -> tuple[Column, Column]:
    delta = F.coalesce(c - prev_c, F.lit(0).cast("decimal(12,2)"))
    zero = F.lit(0).cast("decimal(12,2)")
    return F.greatest(delta, zero), F.greatest(-delta, zero)


def rsi_value(g: Column, l: Column) -> Column:
    """100 * G / (G + L) as a double; null when G + L = 0."""
    total = g + l
    return F.when(total != 0, F.lit(100.0) * g.cast("double") / total.cast("double"))


def rsi_rounded(g: Column, l: Column) -> Column:
    """100 * G / (G + L) rounded half-up to 4 places in exact decimal arithmetic.

    G and L may be in any unit (cents or currency); only their ratio matters.
    """
    g2, total = g.cast("decimal(24,2)"), (g + l).cast("decimal(24,2)")
    # Whole ten-thousandths, rounded once: (2 * 10^6 * G + T) div (2 * T).
    units = F.call_function("div", F.lit(2_000_000) * g2 + total, F.lit(2) * F.when(total != 0, total))
    return units.cast("double") / F.lit(10000.0)


def _cents(c: Column) -> Column:
    """A DECIMAL(10,2) price as whole cents in a long: exact, and cheap to sum in windows."""
    return (c * F.lit(100)).cast("long")


def _with_session_moves(base: DataFrame, period: int) -> DataFrame:
    w = Window.partitionBy(*SESSION_KEY).orderBy("ts")
    cents = _cents(F.col("c"))
    delta = F.coalesce(cents - F.lag(cents).over(w), F.lit(0).cast("long"))
    gain, loss = F.greatest(delta, F.lit(0).cast("long")), F.greatest(-delta, F.lit(0).cast("long"))
    frame = w.rowsBetween(1 - period, 0)
    return (base.withColumn("gain", gain).withColumn("loss", loss)
            .withColumn("G", F.sum("gain").over(frame))
            .withColumn("L", F.sum("loss").over(frame)))


def rsi(prices: DataFrame, period: int = RSI_PERIOD, session_zone: str | None = None) -> DataFrame:
    """Session RSI with simple means, no length gate; flat windows are dropped; unrounded."""
    if period < 1:
        raise ValueError("period must be positive")
    base = _with_session_moves(with_session(prices.select("symbol", "ts", "c"), zone=session_zone), period)
    return (base.filter(F.col("i") >= period - 1)
            .withColumn("rsi", rsi_value(F.col("G"), F.col("L")))
            .filter(F.col("rsi").isNotNull())
            .select("symbol", "ts", F.lit(int(period)).alias("period"), "rsi"))


def _round_value(col: Column) -> Column:
    return F.round(col, 4)


def compute_indicators(prices: DataFrame, spans=DEFAULT_SPANS, rsi_period: int = RSI_PERIOD,
                       min_bars: int = SESSION_MIN_BARS, ts_col: str = "ts",
                       session_zone: str | None = None) -> DataFrame:
    """Gated session indicators in long form: symbol, ts, indicator_type, period, value (double).

    Sessions under ``min_bars`` bars give nothing; EMA ``p`` is emitted for
    every bar once the session has ``p`` bars; RSI from position
    ``rsi_period - 1`` on, omitted for flat windows. Values are rounded to 4
    places; magnitudes of 1,000,000 or more are omitted. Sessions are UTC
    dates, or local dates in ``session_zone``.
    """
    base = prices.select("symbol", F.col(ts_col).alias("ts"), "c")
    base = with_session(base, zone=session_zone)
    n = F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEY))
    base = _with_session_moves(base.withColumn("n", n), rsi_period)
    base = base.select("symbol", "ts", "i", "n", "G", "L",
                       *[session_ema_column(int(p)).alias(f"ema{p}") for p in spans])
    base = base.filter(F.col("n") >= min_bars)
    entries = []
    for p in spans:
        entries.append(F.when(F.col("n") >= int(p), F.struct(
            F.lit("ema").alias("indicator_type"), F.lit(int(p)).alias("period"),
            _round_value(F.col(f"ema{p}")).alias("value"))))
    entries.append(F.when(F.col("i") >= rsi_period - 1, F.struct(
        F.lit("rsi").alias("indicator_type"), F.lit(int(rsi_period)).alias("period"),
        rsi_rounded(F.col("G"), F.col("L")).alias("value"))))
    out = (base.select("symbol", "ts", F.explode(F.array(*entries)).alias("x"))
           .filter(F.col("x").isNotNull() & F.col("x.value").isNotNull())
           .select("symbol", "ts", "x.indicator_type", "x.period", "x.value"))
    return out.filter(F.abs(F.col("value")) < F.lit(VALUE_LIMIT))


# ------------------------------------------------- sessions in instalments

# What is kept of a session: how many bars it had, the last close, the last moves and a sum for each span.
CONTINUED = ["n", "cents", "moves"]


def state_columns(spans=DEFAULT_SPANS) -> list[str]:
    return [*CONTINUED, *[f"s{int(p)}" for p in spans]]


def continue_sessions(bars: DataFrame, states: DataFrame, spans=DEFAULT_SPANS, rsi_period: int = RSI_PERIOD) -> DataFrame:
    """Indicators of further bars of sessions whose earlier bars are only known by their state.

    ``bars`` are ``symbol, session_date, ts, c`` and any other columns, and ``states`` one row for each
    session with :func:`state_columns`; a session without a state begins. Each bar gets its position
    ``i``, its position ``j`` among the new ones, ``ema<span>``, ``gains`` and ``losses`` of the last
    moves, and the state after it (``moves`` but for the last ``j + 1``, which are in ``delta``).
    """
    session = Window.partitionBy(*SESSION_KEY).orderBy("ts")
    zero = F.lit(0).cast("long")
    old = [F.col(c).alias(f"old_{c}") for c in state_columns(spans)]
    rows = (bars.join(states.select(*SESSION_KEY, *old), SESSION_KEY, "left")
            .withColumn("j", F.row_number().over(session) - 1).withColumn("i", F.coalesce("old_n", zero) + F.col("j"))
            .withColumn("cents", _cents(F.col("c"))).withColumn("moves", F.coalesce("old_moves", F.array().cast("array<bigint>"))))
    rows = rows.withColumn("delta", F.coalesce(F.col("cents") - F.coalesce(F.lag("cents").over(session), F.col("old_cents")), zero))
    sums = {}
    for p in map(int, spans):
        r = _decay(p)
        if r <= 0 or _epoch_rows(r) < DAY_MINUTES:
            raise ValueError(f"a session's EMA of span {p} can't be continued: its weights overflow within a day")
        run = F.sum(F.pow(F.lit(r), -F.col("j")) * F.col("c").cast("double")).over(session.rowsBetween(Window.unboundedPreceding, 0))
        sums[f"s{p}"] = F.pow(F.lit(r), F.col("j")) * (run + F.lit(r) * F.coalesce(f"old_s{p}", F.lit(0.0)))
    recent = session.rowsBetween(1 - rsi_period, 0)
    missing = F.lit(rsi_period - 1) - F.col("j")
    before = F.slice("moves", F.greatest(F.size("moves") - missing, F.lit(0)) + 1, F.greatest(missing, F.lit(0)))

    def total(sign: int) -> Column:
        part = lambda move: F.greatest(move * sign, zero)
        earlier = F.when(missing > 0, F.aggregate(before, zero, lambda t, move: t + part(move))).otherwise(zero)
        return F.sum(part(F.col("delta"))).over(recent) + earlier

    rows = rows.select("*", *[c.alias(name) for name, c in sums.items()], total(1).alias("gains"), total(-1).alias("losses"))
    weights = {p: (1 - F.pow(F.lit(_decay(p)), F.col("i") + 1)) / (1 - _decay(p)) for p in map(int, spans)}
    return rows.select("*", *[(F.col(f"s{p}") / w).alias(f"ema{p}") for p, w in weights.items()])


def states_after(rows: DataFrame, carry: list[str], spans=DEFAULT_SPANS, rsi_period: int = RSI_PERIOD) -> DataFrame:
    """The state of each session of :func:`continue_sessions` before its last bar, which may still change.

    That bar is kept as ``newest``, a struct of its ``carry`` columns.
    """
    rows = rows.withColumn("later", F.count("*").over(Window.partitionBy(*SESSION_KEY)) - 1 - F.col("j"))
    settled, kept = F.col("later") > 0, ["cents", *[f"s{int(p)}" for p in spans]]
    last = F.max(F.when(settled, F.struct("j", (F.col("i") + 1).alias("n"), *kept)))
    moves = F.array_sort(F.collect_list(F.when(settled & (F.col("later") < rsi_period), F.struct("j", "delta"))))
    per = rows.groupBy(*SESSION_KEY).agg(
        last.alias("last"), moves.alias("new"), F.first("moves").alias("earlier"), *[F.first(f"old_{c}").alias(f"old_{c}") for c in ("n", *kept)],
        F.max(F.when(~settled, F.struct(*carry))).alias("newest"))
    both = F.concat("earlier", F.transform("new", lambda x: x["delta"]))
    return per.select(*SESSION_KEY, F.coalesce("last.n", "old_n", F.lit(0)).cast("bigint").alias("n"), F.coalesce("last.cents", "old_cents").alias("cents"),
                      F.slice(both, F.greatest(F.size(both) - (rsi_period - 1), F.lit(0)) + 1, F.lit(rsi_period - 1)).alias("moves"),
                      *[F.coalesce(f"last.{c}", f"old_{c}").alias(c) for c in kept[1:]], "newest")


def ungated(rows: DataFrame, spans=DEFAULT_SPANS, rsi_period: int = RSI_PERIOD) -> DataFrame:
    """Bars of :func:`continue_sessions` in long form, before it is known how long their sessions get."""
    entries = [F.struct(F.lit("ema").alias("indicator_type"), F.lit(int(p)).alias("period"), _round_value(F.col(f"ema{int(p)}")).alias("value")) for p in spans]
    entries.append(F.when(F.col("i") >= rsi_period - 1, F.struct(
        F.lit("rsi").alias("indicator_type"), F.lit(int(rsi_period)).alias("period"), rsi_rounded(F.col("gains"), F.col("losses")).alias("value"))))
    return (rows.select("symbol", "ts", F.explode(F.array_compact(F.array(*entries))).alias("x")).select("symbol", "ts", "x.*")
            .filter(F.abs(F.col("value")) < F.lit(VALUE_LIMIT)))


def gated(rows: DataFrame, lengths: DataFrame, spans=DEFAULT_SPANS, min_bars: int = SESSION_MIN_BARS) -> DataFrame:
    """The rows of :func:`ungated` that sessions of the given ``lengths`` (``symbol, session_date, n``) show.

    Sessions that are long enough for every span show all of them, so only the others are looked up.
    """
    enough = F.greatest(F.lit(min_bars), F.when(F.col("indicator_type") == "ema", F.col("period")).otherwise(0))
    short = broadcast_if_small(lengths.filter(F.col("n") < max(min_bars, *map(int, spans))), max_rows=1_000_000)
    return (rows.withColumn("session_date", utc_date("ts")).join(short, SESSION_KEY, "left").filter(F.col("n").isNull() | (F.col("n") >= enough))
            .select("symbol", "ts", "indicator_type", "period", "value"))


# ---------------------------------------------------------------- histories

def _day_summary_window() -> Window:
    return Window.partitionBy("symbol").orderBy("session_date")


def ema_history(prices: DataFrame, spans=DEFAULT_SPANS) -> DataFrame:
    """EMA over each ticker's whole history, carried across sessions; unrounded."""
    base = with_session(prices.select("symbol", "ts", F.col("c").cast("double").alias("c")))
    n_day = F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEY))
    base = base.withColumn("n_day", n_day)
    local_cols = []
    for p in spans:
        r = _decay(int(p))
        if r == 0.0:
            local_cols.append(F.col("c").alias(f"L{p}"))
            continue
        num, _, block = _local_ema_parts(F.col("c"), F.col("i"), SESSION_KEY, r)
        epoch = F.floor(F.col("i") / F.lit(block))
        u = F.col("i") - epoch * F.lit(block)
        local_cols.append((F.pow(F.lit(r), u) * num).alias(f"L{p}"))
    rows = base.select("symbol", "ts", "session_date", "i", "n_day", "c", *local_cols)

    # One row per ticker and day: the day's full local sums and its length.
    last_in_day = F.col("i") == F.col("n_day") - 1
    days = rows.filter(last_in_day).select(
        "symbol", "session_date", "n_day", *[F.col(f"L{p}").alias(f"E{p}") for p in spans])
    wd = _day_summary_window()
    days = days.withColumn("x", F.sum("n_day").over(wd.rowsBetween(Window.unboundedPreceding, 0)))
    carries = []
    for p in spans:
        r = _decay(int(p))
        if r == 0.0:
            carries.append(F.lit(0.0).alias(f"S{p}"))
            continue
        block = _epoch_rows(r)
        epoch = F.floor(F.col("x") / F.lit(block))
        u = F.col("x") - epoch * F.lit(block)
        weight = F.pow(F.lit(r), -u)
        cur = (Window.partitionBy("symbol", epoch).orderBy("x")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        prev = Window.partitionBy("symbol").orderBy(epoch).rangeBetween(-1, -1)
        e_col = F.col(f"E{p}")
        inner = F.sum(weight * e_col).over(cur) + F.lit(r ** block) * F.coalesce(
            F.sum(weight * e_col).over(prev), F.lit(0.0))
        carries.append((F.pow(F.lit(r), u) * inner).alias(f"S{p}"))
    days = days.select("symbol", "session_date", "x", "n_day", *carries)
    prev_cols = [F.coalesce(F.lag(f"S{p}").over(wd), F.lit(0.0)).alias(f"P{p}") for p in spans]
    days = days.select("symbol", "session_date",
                       F.coalesce(F.lag("x").over(wd), F.lit(0)).alias("offset"), *prev_cols)

    joined = rows.join(days, SESSION_KEY, "inner")
    gpos = F.col("offset") + F.col("i")
    entries = []
    for p in spans:
        r = _decay(int(p))
        if r == 0.0:
            value = F.col("c")
        else:
            s = F.col(f"L{p}") + F.pow(F.lit(r), F.col("i") + 1) * F.col(f"P{p}")
            w = (F.lit(1.0) - F.pow(F.lit(r), gpos + 1)) / F.lit(1.0 - r)
            value = s / w
        entries.append(F.struct(F.lit(int(p)).alias("span"), value.alias("ema")))
    return (joined.select("symbol", "ts", F.explode(F.array(*entries)).alias("e"))
            .select("symbol", "ts", "e.span", "e.ema"))


def rsi_history(prices: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """RSI over each ticker's whole history; windows and moves run across sessions; unrounded.

    Cumulative gain and loss sums are exact decimals, so the windowed sums are
    differences of prefix sums: ``G[i] = CG[i] - CG[i - period]``. The prefix
    at ``i - period`` is found by an equi-join on the global position.
    """
    if period < 1:
        raise ValueError("period must be positive")
    base = with_session(prices.select("symbol", "ts", "c"))
    ws = Window.partitionBy(*SESSION_KEY).orderBy("i")
    zero = F.lit(0).cast("decimal(12,2)")
    in_gain, in_loss = _moves(F.col("c"), F.lag("c").over(ws))
    base = (base.withColumn("g_in", in_gain).withColumn("l_in", in_loss)
            .withColumn("n_day", F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEY))))
    run = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = (base.withColumn("cg_in", F.sum("g_in").over(run))
            .withColumn("cl_in", F.sum("l_in").over(run)))

    days = base.filter(F.col("i") == F.col("n_day") - 1).select(
        "symbol", "session_date", "n_day", F.col("c").alias("last_c"),
        F.col("cg_in").alias("dg"), F.col("cl_in").alias("dl"))
    firsts = base.filter(F.col("i") == 0).select("symbol", "session_date", F.col("c").alias("first_c"))
    days = days.join(firsts, SESSION_KEY)
    wd = _day_summary_window()
    prev_last = F.lag("last_c").over(wd)
    bgain, bloss = _moves(F.col("first_c"), prev_last)
    days = days.withColumn("bg", bgain).withColumn("bl", bloss)
    before = wd.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "symbol", "session_date", "bg", "bl",
        F.coalesce(F.sum("n_day").over(before), F.lit(0)).alias("offset"),
        F.coalesce(F.sum(F.col("dg") + F.col("bg")).over(before), zero).alias("cg0"),
        F.coalesce(F.sum(F.col("dl") + F.col("bl")).over(before), zero).alias("cl0"))

    rows = base.join(days, SESSION_KEY).select(
        "symbol", "ts",
        (F.col("offset") + F.col("i")).alias("pos"),
        (F.col("cg0") + F.col("bg") + F.col("cg_in")).alias("cg"),
        (F.col("cl0") + F.col("bl") + F.col("cl_in")).alias("cl"))
    back = rows.select("symbol", (F.col("pos") + period).alias("pos"),
                       F.col("cg").alias("cg_back"), F.col("cl").alias("cl_back"))
    joined = rows.filter(F.col("pos") >= period - 1).join(back, ["symbol", "pos"], "left")
    g = F.col("cg") - F.coalesce(F.col("cg_back"), zero)
    lo = F.col("cl") - F.coalesce(F.col("cl_back"), zero)
    return (joined.withColumn("rsi", rsi_value(g, lo))
            .filter(F.col("rsi").isNotNull())
            .select("symbol", "ts", F.lit(int(period)).alias("period"), "rsi"))


def sma_history(prices: DataFrame, period: int = 20) -> DataFrame:
    """Trailing mean of the close over the last ``period`` bars of each ticker's whole history.

    Windows run across sessions. The sum of a window is the difference of two
    exact DECIMAL prefix sums, ``C[i] - C[i - period]``. Prefixes come from
    per-session running sums plus a carry over per-day totals. The earlier
    prefix is found by an equi-join on the global position, so no task ever
    holds a whole ticker.
    """
    if period < 1:
        raise ValueError("period must be positive")
    base = with_session(prices.select("symbol", "ts", F.col("c").cast("decimal(38,2)").alias("c")))
    ws = Window.partitionBy(*SESSION_KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    base = (base.withColumn("cum_in", F.sum("c").over(ws))
            .withColumn("n_day", F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEY))))
    days = base.filter(F.col("i") == F.col("n_day") - 1).select("symbol", "session_date", "n_day",
                                                               F.col("cum_in").alias("day_sum"))
    before = _day_summary_window().rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,2)")
    days = days.select("symbol", "session_date",
                       F.coalesce(F.sum("n_day").over(before), F.lit(0)).alias("offset"),
                       F.coalesce(F.sum("day_sum").over(before), zero).alias("cum0"))
    rows = base.join(days, SESSION_KEY).select(
        "symbol", "ts", (F.col("offset") + F.col("i")).alias("pos"),
        (F.col("cum0") + F.col("cum_in")).alias("cum"))
    back = rows.select("symbol", (F.col("pos") + period).alias("pos"), F.col("cum").alias("cum_back"))
    joined = rows.filter(F.col("pos") >= period - 1).join(back, ["symbol", "pos"], "left")
    total = F.col("cum") - F.coalesce(F.col("cum_back"), zero)
    return joined.select("symbol", "ts", F.lit(int(period)).alias("period"),
                         (total.cast("double") / F.lit(float(period))).alias("sma"))
