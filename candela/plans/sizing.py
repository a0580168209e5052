"""Size checks that guard broadcast joins.

A side is broadcast only after its row count is measured to be under a
bound; otherwise the join is left to Catalyst (sort-merge or shuffle-hash),
so a configuration table that grows never turns into an oversized broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
