"""Near-duplicate vectors by counting collisions on many random lines.

Vectors are projected on random directions. On one line, two near vectors fall close together, and
so do many others; but only near ones do so on most lines. For each vector a window of fixed width
around its place is laid on every line, and the lines where another vector falls into it are
counted. The least count that makes a pair a candidate follows from the wanted recall of pairs at
the threshold; candidates are verified by their cosine in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import components
from candela.plans.store import stage

LINES = 48
RECALL = 0.9999
BLOCK_ROWS = 1024

_WINDOW_DEVIATIONS = 1.6
_FIRST_DEVIATIONS = 4.5


def line_directions(dimensions: int, lines: int = LINES) -> np.ndarray:
    """Random directions, the same in every task; one column each."""
    return np.random.default_rng(dimensions).standard_normal((dimensions, lines))


def least_collisions(lines: int = LINES, recall: float = RECALL) -> int:
    """The largest count that pairs at the threshold reach with probability ``recall``.

    On a line, such a pair's places differ by a normal deviate whose spread is the pair's distance.
    """
    p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
    reached, count = 1.0, 0
    while reached >= recall:
        reached -= math.comb(lines, count) * p ** count * (1 - p) ** (lines - count)
        count += 1
    return count - 1


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``left`` and ``right`` collide often enough and reach the cosine ``threshold``."""
    directions = line_directions(left.shape[1])
    places, others = (left @ directions).astype(np.float32), (right @ directions).astype(np.float32)
    width = np.float32(_WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold))
    count = np.zeros((len(left), len(right)), np.uint8)
    for k in range(LINES):
        count += np.abs(places[:, k, None] - others[None, :, k]) <= width
    a, b = np.nonzero(count >= least_collisions())
    near = np.zeros(count.shape, bool)
    for i in range(0, len(a), 100_000):
        rows, columns = a[i:i + 100_000], b[i:i + 100_000]
        near[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns]) >= threshold
    return near


def _block_results(keys: np.ndarray, sizes: np.ndarray, vectors: np.ndarray, first: np.ndarray, threshold: float):
    """Links within a block, or across two (``first`` tells which rows are whose): counts and a root per row."""
    same = first.all()
    a, b = (np.arange(len(keys)),) * 2 if same else (np.flatnonzero(first), np.flatnonzero(~first))
    near = linked(vectors[a], vectors[b], threshold)
    if same:
        np.fill_diagonal(near, False)
    links = np.zeros(len(keys), np.int64)
    links[a] += near @ sizes[b]
    if not same:
        links[b] += near.T @ sizes[a]
    # Smallest key that each row reaches inside the block: enough to join the block's components.
    root, before = keys.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        for x, y, m in ((a, b, near), (b, a, near.T)):
            rows, columns = np.nonzero(m)
            np.minimum.at(root, x[rows], root[y[columns]])
    return links, root


def near_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``rows`` (``vec_id``, ``embedding``, ``label``).

    Vectors link when their labels are equal and their cosine is at least ``threshold``. A null or
    zero vector, one with null or non-finite components, and one without a label link with nothing.
    ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` whether that is the
    row itself. Vectors of different lengths never link.

    Equal vectors are one point with a weight. The points of a label are put in steps along the first
    line and those in blocks of about ``BLOCK_ROWS``; blocks within reach of each other meet in a task
    that returns link counts and joined rows, never pairs. One line separates few vectors, so the
    number of meetings still grows with the square of a label's points.
    """
    unit = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", unit.alias("embedding"))
    points = rows.where(F.coalesce(usable, F.lit(False))).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("point"), F.count("*").alias("weight"))

    @F.arrow_udf("double")
    def first_place(vectors: pa.Array) -> pa.Array:
        return pa.array([float(v @ line_directions(len(v), LINES)[:, 0] / np.linalg.norm(v)) for v in map(np.array, vectors.to_pylist())])

    group = [F.col("label"), F.size("embedding").alias("dimensions")]
    points = points.select("point", "weight", "embedding", *group, first_place("embedding").alias("place"))
    # Steps as wide as near vectors can lie apart on the line, so only neighbouring steps meet.
    reach = _FIRST_DEVIATIONS * math.sqrt(2 - 2 * threshold)
    points = stage(points.withColumn("step", F.floor(F.col("place") / reach)), "points")
    steps = ["label", "dimensions", "step"]
    shares = points.groupBy(*steps).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    cells = points.join(shares, steps).withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")))
    blocks = shares.select(*steps, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    a, b = (blocks.select("label", "dimensions", F.struct("step", "block").alias(s)) for s in "ab")
    meetings = (a.join(b, ["label", "dimensions"]).where((F.col("a") <= F.col("b")) & (F.col("b.step") - F.col("a.step") <= 1))
                .withColumn("meeting", F.xxhash64("label", "dimensions", "a", "b")))
    sides = (meetings.select("label", "dimensions", "meeting", "a", F.explode(F.array_distinct(F.array("a", "b"))).alias("side"))
             .select("label", "dimensions", "meeting", "side.step", "side.block", (F.col("side") == F.col("a")).alias("first")))

    def meet(table: pa.Table) -> pa.Table:
        vectors = np.array(table["embedding"].to_pylist())
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        keys, sizes, first = (table[c].to_numpy() for c in ("point", "weight", "first"))
        links, root = _block_results(keys, sizes, vectors, first, threshold)
        return pa.table({"point": keys, "links": links, "root": root})

    met = stage(cells.join(sides, [*steps, "block"]).select("meeting", "point", "weight", "embedding", "first")
                .groupBy("meeting").applyInArrow(meet, "point bigint, links bigint, root bigint"), "met")
    counts = met.groupBy("point").agg(F.sum("links").alias("links"))
    parts = components(met.select(F.col("point").alias("a"), F.col("root").alias("b")).where("a != b"))
    found = (points.select("point", "weight", "label", "embedding").join(counts, "point").join(parts, F.col("point") == F.col("node"), "left")
             .select("label", "embedding", (F.col("links") + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "point").alias("component_id")))
    return (rows.join(found, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
