"""Session indicators that go on from what is known of a session, instead of reading it again.

For every session the stream keeps one row: its sums and last moves up to the bar before the newest,
and the newest bar itself, which the provider still revises. A bar that follows, or a new version of the
newest one, needs no other stored bar. Only a session that gets a late or revised bar further back is
computed again from its stored bars.

Tables: ``indicator_bars``, all versions of bars that changed something; ``indicator_sessions``, the
rows kept; and ``stream_indicators``, the values of all bars but the newest of each session. A value
that a session shows only once it is long enough is stored all the same, and left out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import utc_date
from candela.operators import indicators as ind
from candela.operators.feed import ARRIVAL_ORDER, final_bars, latest_version
from candela.plans.store import TableStore, dates_of, release, stage

BARS, SESSIONS, VALUES = "indicator_bars", "indicator_sessions", "stream_indicators"
_BAR = ["ts", *ARRIVAL_ORDER]


def _latest(bars: DataFrame) -> DataFrame:
    """The winning version of each bar."""
    return latest_version(bars, [*ind.SESSION_KEY, "ts"], ARRIVAL_ORDER, ARRIVAL_ORDER)


def fold(store: TableStore, landed: DataFrame, epoch_id: int) -> None:
    """Bring the three tables up to date with a micro-batch of landed one-minute rows.

    A repeated epoch starts from the tables it found the first time.
    """
    store.begin(f"indicators/{epoch_id}", [BARS, SESSIONS, VALUES])
    batch = stage(final_bars(landed).withColumn("session_date", utc_date("ts")).select(*ind.SESSION_KEY, *_BAR), "bars")
    dates = dates_of(batch)
    known = store.version(SESSIONS)
    if known is None or not known.dates.keys() & {str(d) for d in dates}:
        # All sessions begin with these bars.
        if dates:
            _continue(store, batch, store.read(SESSIONS, []), None, [])
        release(batch)
        return
    states = store.read(SESSIONS, dates)
    order = F.struct(*ARRIVAL_ORDER)
    placed = batch.join(states.select(*ind.SESSION_KEY, "newest"), ind.SESSION_KEY, "left").withColumn("arrived", order)
    known = F.struct(*[F.col(f"newest.{c}") for c in ARRIVAL_ORDER])
    follows = F.col("newest").isNull() | (F.col("ts") > F.col("newest.ts")) | ((F.col("ts") == F.col("newest.ts")) & (F.col("arrived") > known))
    new = stage(placed.filter(follows).select(batch.columns), "bars")

    behind = stage(placed.filter(F.col("ts") < F.col("newest.ts")).select(*batch.columns, "arrived"), "bars")
    back = dates_of(behind)
    late = None
    if back:
        stored = store.read(BARS, back).join(behind.select("symbol", "ts"), ["symbol", "ts"], "left_semi")
        stored = stored.groupBy("symbol", "ts").agg(F.max(order).alias("stored"))
        late = stage(behind.join(stored, ["symbol", "ts"], "left").filter(F.col("stored").isNull() | (F.col("arrived") > F.col("stored"))).select(batch.columns), "bars")
    late_dates = dates_of(late) if late is not None else []
    if late_dates:
        _continue(store, new, states, late, late_dates)
    elif not new.isEmpty():
        _continue(store, new, states, None, [])
    release(batch, new, behind, late)


def _continue(store: TableStore, new: DataFrame, states: DataFrame, late: DataFrame | None, late_dates: list) -> None:
    """Compute what ``new`` bars add, and the sessions of ``late`` ones from their first bar on."""
    bars = new
    if not states.isEmpty():
        waiting = states.join(new.select(*ind.SESSION_KEY).distinct(), ind.SESSION_KEY, "left_semi").select(*ind.SESSION_KEY, "newest.*")
        bars = _latest(new.unionByName(waiting))
    if late is None:
        store.append(BARS, new, gathered=True)
    else:
        # The days of late bars are read anyway, so superseded versions go.
        store.append(BARS, new.unionByName(late))
        store.replace_dates(BARS, _latest(store.read(BARS, late_dates)))
        again = late.select(*ind.SESSION_KEY).distinct()
        bars = bars.join(again, ind.SESSION_KEY, "left_anti").unionByName(store.read(BARS, late_dates).join(again, ind.SESSION_KEY, "left_semi").select(bars.columns))
        states = states.join(again, ind.SESSION_KEY, "left_anti")
    # Computing the rows twice moves less data than storing them with all their sums and reading them by session.
    rows = ind.continue_sessions(bars, states)
    after = stage(ind.states_after(rows, _BAR), "session-states")
    last = F.max("ts").over(Window.partitionBy(*ind.SESSION_KEY))
    values = ind.ungated(rows.withColumn("last", last).filter(F.col("ts") < F.col("last")))
    if late is None:
        store.append(VALUES, values, gathered=True)
    else:
        values, on_late = stage(values, "indicator-values"), utc_date("ts").isin(late_dates)
        kept = store.read(VALUES, late_dates).withColumn("session_date", utc_date("ts")).join(again, ind.SESSION_KEY, "left_anti").drop("session_date")
        store.append(VALUES, values.filter(~on_late))
        store.replace_dates(VALUES, kept.unionByName(values.filter(on_late)), dates=late_dates)
        release(values)
    touched = dates_of(after, "session_date")
    others = store.read(SESSIONS, touched).join(after.select(*ind.SESSION_KEY), ind.SESSION_KEY, "left_anti")
    store.replace_dates(SESSIONS, others.unionByName(after), time_col="session_date")
    release(after)


def current(store: TableStore) -> DataFrame:
    """The indicators of all bars so far: ``symbol, ts, indicator_type, period, value``."""
    states = store.read(SESSIONS)
    newest = ind.ungated(ind.continue_sessions(states.select(*ind.SESSION_KEY, "newest.*"), states))
    return ind.gated(store.read(VALUES).unionByName(newest), states.select(*ind.SESSION_KEY, (F.col("n") + 1).alias("n")))
