"""Each row together with the row before it in the order of a key, without one global sort task."""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICES_PER_PARTITION = 4


def with_previous(df: DataFrame, key: str, columns: list[str], name: str = "previous", around: bool = False) -> DataFrame:
    """``df`` with struct ``name``: ``columns`` of the row that comes before by ``key``.

    The first row has null there, or with ``around`` the last row. ``key`` should be unique and not
    null. Keys chosen by a hash bound slices of the order, each sorted by one task; their number
    follows the shuffle partitions. The row at the end of a slice is copied to the start of the
    next, so every row meets its predecessor after one shuffle.
    """
    spark = df.sparkSession
    slices = _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = df.select(key).orderBy(F.xxhash64(key), key).limit(slices).collect()
    last = df.agg(F.max(key)).first()[0]
    bounds = sorted({r[0] for r in chosen} | {last}) if last is not None else []

    @F.arrow_udf("array<int>")
    def slices_of(keys: pa.Array) -> pa.Array:
        out = []
        for k in keys.to_pylist():
            at = bisect_left(bounds, k)
            following = [(at + 1) % len(bounds)] if bounds[at] == k and (around or at + 1 < len(bounds)) else []
            out.append([at, *following])
        return pa.array(out, pa.list_(pa.int32()))

    order = Window.partitionBy("_slice").orderBy(F.desc("_copy"), key)
    return (df.select("*", F.posexplode(slices_of(F.col(key))).alias("_copy", "_slice"))
            .withColumn(name, F.lag(F.struct(*columns)).over(order))
            .where("_copy = 0").drop("_copy", "_slice"))
