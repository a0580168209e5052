"""State kept by the streaming jobs between micro-batches.

Landed responses arrive out of order (late backfills, repeated and revised
snapshots), so no stream may trust arrival order. Every stream first folds its
micro-batch into ``bar_versions``: the winning version per (symbol, ts) under
the same arrival order as the batch job (greatest fetched_at, then fetch_id,
then c, v, o, h, l). The fold is a grouped ``max``, which is associative,
commutative and idempotent. The state after any sequence of micro-batches is
therefore the batch job's final bars, however the stream was cut and however
often an epoch is replayed after a failure.

Only the date partitions a micro-batch touches are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candela.functions import utc_date
from candela.operators.feed import (ARRIVAL_ORDER, final_bars_of_valid, latest_version, quarantined_rows,
                                   valid_rows, validate_bars)
from candela.plans.defaults import max_time
from candela.plans.store import TableStore, dates_of, release, stage

VERSIONS = "bar_versions"
VERSION_COLUMNS = ["symbol", "ts", "o", "h", "l", "c", "v", "fetched_at", "fetch_id"]


def fold_batch(store: TableStore, raw_batch: DataFrame, epoch_id: int,
               quarantine: bool = True) -> tuple[DataFrame | None, list]:
    """Fold one micro-batch of landed rows into ``bar_versions``.

    Returns the batch's bars that are now the winning version of their key
    (staged; the caller releases them when done) and their UTC dates; a
    batch that changes nothing returns (None, []).
    Rejected rows are written to ``quarantine/epoch=<id>``; a replayed epoch
    overwrites its own quarantine file instead of adding to it.
    """
    validated = stage(validate_bars(raw_batch))
    if quarantine:
        store.write_plain(f"quarantine/epoch={epoch_id}", quarantined_rows(validated))
    batch = stage(final_bars_of_valid(valid_rows(validated)))
    release(validated)
    dates = dates_of(batch)
    if not dates:
        release(batch)
        return None, []
    old = store.version(VERSIONS)
    held = [d for d in dates if old is not None and str(d) in old.dates]
    if not held:
        store.replace_dates(VERSIONS, batch.select(*VERSION_COLUMNS))
        return batch, dates
    on_held = utc_date("ts").isin(held)
    combined = store.read(VERSIONS, held).select(*VERSION_COLUMNS).unionByName(batch.filter(on_held))
    merged = latest_version(combined, ["symbol", "ts"], ARRIVAL_ORDER,
                            ["o", "h", "l", "c", "v", "fetched_at", "fetch_id"]).select(*VERSION_COLUMNS)
    store.replace_dates(VERSIONS, merged.unionByName(batch.filter(~on_held)))
    # Only bars whose winning version came from this batch (new or revised) need downstream work:
    # a feed that re-sends the day so far changes just its newest minutes.
    winners = store.read(VERSIONS, dates).select(*VERSION_COLUMNS)
    changed = stage(batch.join(winners.select("symbol", "ts", "fetched_at", "fetch_id"),
                               ["symbol", "ts", "fetched_at", "fetch_id"], "left_semi"))
    release(batch)
    changed_dates = dates_of(changed)
    if not changed_dates:
        release(changed)
        return None, []
    return changed, changed_dates


def versions(store: TableStore, dates: list | None = None) -> DataFrame:
    return store.read(VERSIONS, dates).select(*VERSION_COLUMNS)


def batch_clock(batch: DataFrame):
    """A deterministic clock for a micro-batch: its newest landing time (same on replay)."""
    return max_time(batch, "fetched_at")
