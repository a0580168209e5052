"""Groups of documents that share most of their word shingles, found exactly.

Two sets with a Jaccard similarity of at least 0.75 differ in at most a seventh of their summed
sizes. Shingles are dealt into segments by their hash, more of them than two similar sets can
differ in, so similar sets have at least one segment with equal contents (pigeonhole). Documents
meet on the contents of a segment, and every pair that meets is verified on its whole sets.

Sizes fall into bands that reach from some size to its double; each band has its own number of
segments. A document files all its segments under its own band and, where larger documents of the
next band could be similar to it, also there. A document with so many empty segments that the rest
don't reach the number that the pigeonhole needs adds the neighbourhoods of its segments: their
contents with one shingle left out, each such segment then allowing one difference. If that isn't
enough either, its empty segments count as contents too.

Most documents file more segments than needed. What a segment costs is the number of documents that
meet there, so each document keeps the needed number of segments with the fewest others in them. Two
similar documents still meet on the rarest segment that they share, while a passage that a third of
all documents hold brings none of them together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import components
from candela.llm.words import HASHED_BYTES, chunks, in_small_batches, mix, shingle_hashes
from candela.plans.store import release, stage

SKETCH_LONGS = 16
_PROFILE_BUCKETS = 2048
_LEADERS = 3
# Classes with the same leader differ in size by this factor at most; the steps move by half with every round.
_SIZE_STEP = 1.1
# Classes are compared with new leaders while a round finds a link for so many rows that are left.
_ROWS_A_LINK = 500
# Signatures that a row of a class remembers, so that a pair isn't made on each one that it shares.
_REMEMBERED = 8
_SKETCH_BITS = 64 * SKETCH_LONGS
# Ids that one broadcast may hold: 8 MB.
_BROADCAST_IDS = 500_000

_ONE = np.uint64(1)
_SKETCHES = ", ".join(f"s{i} bigint" for i in range(SKETCH_LONGS))


def _combined(segments: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """A hash of each segment's contents, whatever their order."""
    out = np.zeros(n, np.uint64)
    np.add.at(out, segments, mix(shingles ^ np.uint64(0x5bd1e995)))
    return out


def most_differences(size: np.ndarray | int, other: np.ndarray | int):
    """The largest symmetric difference of two sets of these sizes with a similarity of 0.75 or more."""
    return (size + other) // 7


def _filings(shingles: np.ndarray):
    """Each band that a document of these shingles files its segments under.

    Gives the band's mark, each shingle's segment, the number of segments, and how many of them two
    similar sets may differ in, plus one.
    """
    n = len(shingles)
    own = n.bit_length() - 1
    for band in (own, own + 1):
        largest = (2 << band) - 1
        partner = min(largest, 4 * n // 3)
        if partner >= 1 << band:
            count = most_differences(largest, largest) + 1 + largest // 64
            yield band, ((shingles >> np.uint64(20)) % np.uint64(count)).astype(np.int64), count, most_differences(n, partner) + 1


def spare_signatures(shingles: np.ndarray) -> tuple[int, int]:
    """How many signatures more than needed a document files under even and under odd bands."""
    out = [0, 0]
    for band, segment, count, needed in _filings(shingles) if len(shingles) else ():
        out[band & 1] = max(0, int(np.count_nonzero(np.bincount(segment, minlength=count))) - needed)
    return tuple(out)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Hashes of segment contents on which a document of these distinct shingles meets all similar ones.

    The lowest bit tells whether the band is odd.
    """
    if not len(shingles):
        return np.zeros(0, np.uint64)
    out = []
    for band, segment, count, needed in _filings(shingles):
        sizes, contents = np.bincount(segment, minlength=count), _combined(segment, shingles, count)
        salt = mix(np.arange(count, dtype=np.uint64) | np.uint64(band << 40))
        filled = np.flatnonzero(sizes)
        found = [contents[filled] ^ salt[filled]]
        if len(filled) < needed:
            several = sizes[segment] > 1
            at = segment[several]
            found.append((contents[at] - mix(shingles[several] ^ np.uint64(0x5bd1e995))) ^ salt[at])
            if np.minimum(sizes, 2).sum() < needed:
                found.append(salt[sizes == 0])
        out.append(mix(np.concatenate(found)) & ~_ONE | np.uint64(band & 1))
    return np.unique(np.concatenate(out))


def distinct_shingles(texts: pa.Array):
    """Each text's distinct shingle hashes, sorted."""
    for _, some in chunks(texts, HASHED_BYTES):
        hashes, offsets = shingle_hashes(some)
        yield from (np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:]))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles in each of some buckets: one difference flips one bit at most."""
    odd = np.bincount((shingles % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each bucket, for sets that a sketch is too short for; else nothing.

    The counts of two sets differ by no more than the sets do.
    """
    if len(shingles) <= _SKETCH_BITS:
        return b""
    return np.bincount((shingles % np.uint64(_PROFILE_BUCKETS)).astype(np.int64), minlength=_PROFILE_BUCKETS).clip(0, 255).astype(np.uint8).tobytes()


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class_hash`` and a sketch of each document's set; no hash for an empty set."""
    def describe(batches):
        for batch in batches:
            sets = list(distinct_shingles(batch["text"]))
            hashes = np.array([mix(s.sum(keepdims=True) + np.uint64(len(s)))[0] if len(s) else 0 for s in sets], np.uint64).view(np.int64)
            sketches = np.array([_sketch(s) for s in sets], np.int64).reshape(-1, SKETCH_LONGS)
            sizes = np.array([len(s) for s in sets], np.int64)
            spare = np.array([spare_signatures(s) for s in sets], np.int32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(hashes, mask=sizes == 0), *[pa.array(c) for c in np.ascontiguousarray(spare.T)],
                 *[pa.array(c) for c in np.ascontiguousarray(sketches.T)]],
                ["doc_id", "n_shingles", "class_hash", "spare_even", "spare_odd", *[f"s{i}" for i in range(SKETCH_LONGS)]])
    return docs.mapInArrow(describe, f"doc_id bigint, n_shingles bigint, class_hash bigint, spare_even int, spare_odd int, {_SKETCHES}")


def _classes(described: DataFrame) -> DataFrame:
    """One row for all documents with equal sets, with the lowest of their ids."""
    return described.where("class_hash IS NOT NULL").groupBy("class_hash").agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "spare_even", "spare_odd", *[f"s{i}" for i in range(SKETCH_LONGS)])])


def _filed(docs: DataFrame) -> DataFrame:
    """``signature, class_hash`` of all documents; a task files equal sets once."""
    def file(batches):
        seen: set[int] = set()
        for batch in batches:
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for s in distinct_shingles(batch["text"]):
                if len(s):
                    own = mix(s.sum(keepdims=True) + np.uint64(len(s)))
                    if int(own[0]) not in seen:
                        seen.add(int(own[0]))
                        keys.append(signatures(s))
                        owners.append(np.repeat(own, len(keys[-1])))
            if len(seen) > 1_000_000:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (keys, owners)], ["signature", "class_hash"])
    return docs.mapInArrow(file, "signature bigint, class_hash bigint")


def _similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b`` of class hashes) whose whole sets have a similarity of 0.75 or more."""
    sketched = classes.select("class_hash", F.col("n_shingles").alias("n"), *[f"s{i}" for i in range(SKETCH_LONGS)])
    sides = pairs
    for side in "ab":
        sides = sides.join(sketched.select(*[F.col(c).alias(f"{side}_{c}" if c != "class_hash" else side) for c in sketched.columns]), side)
    possible = stage(sides.where(_may_be_similar("a_", "b_")).select("a", "b", (F.col("a_n") + F.col("b_n")).alias("size")), "candidates")
    wanted = found = stage(possible.select(F.explode(F.array("a", "b")).alias("class_hash")).distinct().join(classes, "class_hash")
                   .select("class_hash", F.col("first_id").alias("doc_id")), "wanted")
    if found.count() <= _BROADCAST_IDS:
        wanted = F.broadcast(found)

    @F.arrow_udf("struct<shingles binary, profile binary>")
    def packed(texts: pa.Array) -> pa.Array:
        sets = list(distinct_shingles(texts))
        return pa.StructArray.from_arrays([pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(map(_profile, sets), pa.binary())], ["shingles", "profile"])

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        profiles = ((np.frombuffer(v.as_buffer(), np.uint8).astype(np.int16) for v in pair) for pair in zip(left, right))
        return pa.array([len(a) != len(b) or int(np.abs(a - b).sum()) <= n // 7 for (a, b), n in zip(profiles, sizes.to_pylist())], pa.bool_())

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            common = int((b[at] == a).sum())
            out.append(100 * common >= 75 * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    sets = stage(docs.join(wanted, "doc_id").select("class_hash", packed("text").alias("set")).select("class_hash", "set.*"), "sets")
    left, right = (sets.select(F.col("class_hash").alias(s), F.col("profile").alias(f"{s}_profile")) for s in "ab")
    close = stage(possible.join(left, "a").join(right, "b").where(alike("a_profile", "b_profile", "size")).select("a", "b"), "candidates")
    release(possible, found)
    left, right = (sets.select(F.col("class_hash").alias(s), F.col("shingles").alias(f"{s}_set")) for s in "ab")
    links = stage(close.join(left, "a").join(right, "b").where(similar("a_set", "b_set")).select("a", "b"), "links")
    release(close, sets)
    return links


def _may_be_similar(a: str, b: str):
    """Whether sizes and sketches allow a similarity of 0.75; true for all similar pairs."""
    n, m = F.col(f"{a}n"), F.col(f"{b}n")
    flipped = sum((F.bit_count(F.col(f"{a}s{i}").bitwiseXOR(F.col(f"{b}s{i}"))) for i in range(SKETCH_LONGS)), F.lit(0))
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (7 * flipped <= n + m)


def _rare_shared(filed: DataFrame, classes: DataFrame) -> DataFrame:
    """``signature, class_hash, n_shingles``: signatures of several classes, without those each class can spare.

    A class spares those that most others have. All rows of a signature count it alike, so the order
    is the same for all classes.
    """
    together = Window.partitionBy("signature")
    several = (filed.select("*", F.min("class_hash").over(together).alias("low"), F.max("class_hash").over(together).alias("high"), F.count("*").over(together).alias("n"))
               .where("low < high").drop("low", "high"))
    # Copies filed by different tasks repeat a signature, so ranks are dense.
    common = F.dense_rank().over(Window.partitionBy("class_hash", "odd").orderBy(F.desc("n"), "signature"))
    spare = classes.select("class_hash", "n_shingles", "spare_even", "spare_odd")
    rare = (several.withColumn("odd", F.col("signature").bitwiseAND(1)).join(spare, "class_hash").withColumn("common", common)
            .where(F.col("common") > F.when(F.col("odd") == 1, F.col("spare_odd")).otherwise(F.col("spare_even"))))
    return stage(rare.select("signature", "class_hash", "n_shingles").distinct(), "shared")


def _apart(shared: DataFrame, parts: DataFrame | None) -> DataFrame:
    """The rows of signatures whose classes lie in several components.

    ``part`` is a class's component and ``low`` the lowest one of the signature.
    """
    together = Window.partitionBy("signature")
    rows = shared.withColumn("part", F.col("class_hash"))
    if parts is not None:
        rows = shared.join(parts.withColumnRenamed("node", "class_hash"), "class_hash", "left").select(*shared.columns, F.coalesce("component", "class_hash").alias("part"))
    rows = rows.select("*", F.min("part").over(together).alias("low"), F.max("part").over(together).alias("high"))
    return stage(rows.where("low < high").drop("high"), "apart")


def _with_leaders(apart: DataFrame, salt: int) -> DataFrame:
    """Pairs of each class with a few leaders of other components that it shares signatures with.

    Classes of about one size that share a signature have a leader, the first in an order by hash, and for
    the leader's own component the first of the others. Without the sizes, copies of a passage would be
    led by longer texts that quote it. A class takes the leaders that it meets on most signatures: those
    are its likely copies, and most of a group agree on them.
    """
    size = F.floor(F.log("n_shingles") / math.log(_SIZE_STEP) + salt / 2)
    together = Window.partitionBy("signature", "size")
    rows = (apart.select("signature", "class_hash", "part", size.alias("size"), F.struct(F.xxhash64("class_hash", F.lit(salt)).alias("order"), "class_hash", "part").alias("own"))
            .withColumn("first", F.min("own").over(together))
            .withColumn("other", F.min(F.when(F.col("part") != F.col("first.part"), F.col("own"))).over(together)))
    met = rows.groupBy("class_hash", F.when(F.col("part") == F.col("first.part"), F.col("other.class_hash")).otherwise(F.col("first.class_hash")).alias("leader")).count()
    most = F.row_number().over(Window.partitionBy("class_hash").orderBy(F.desc("count"), F.xxhash64("leader", F.lit(salt))))
    return (met.where("leader IS NOT NULL").withColumn("nth", most).where(F.col("nth") <= _LEADERS)
            .select(F.least("class_hash", "leader").alias("a"), F.greatest("class_hash", "leader").alias("b")).distinct())


def _still_apart(apart: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of different components that share a signature and may be similar, some more than once.

    Long copies share thousands of signatures. Each row knows the few before it in its class, and a pair
    that has met on one of those isn't made again; the first signature that two classes share always counts.
    """
    before = F.collect_list("signature").over(Window.partitionBy("class_hash").orderBy("signature").rowsBetween(-_REMEMBERED, -1))
    sizes = classes.select("class_hash", F.col("n_shingles").alias("n"), *[f"s{i}" for i in range(SKETCH_LONGS)])
    rows = apart.select("signature", "class_hash", "part", "low", before.alias("before")).join(sizes, "class_hash")
    a, b = (rows.select("signature", *[F.col(c).alias(f"{s}_{c}") for c in rows.columns if c != "signature"]) for s in "ab")
    # The largest component has the lowest label nearly always; its own members need not meet.
    once = (F.col("b_part") == F.col("b_low")) | (F.col("a_class_hash") < F.col("b_class_hash"))
    return (a.where("a_part != a_low").join(b, "signature")
            .where((F.col("a_part") != F.col("b_part")) & once & _may_be_similar("a_", "b_") & ~F.arrays_overlap("a_before", "b_before"))
            .select(F.least("a_class_hash", "b_class_hash").alias("a"), F.greatest("a_class_hash", "b_class_hash").alias("b")))


def _joined(links: DataFrame | None, found: DataFrame, parts: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """All links so far and their components; the tables given are deleted."""
    both = found if links is None else stage(links.union(found), "links")
    joined = components(both)
    release(*(t for t in (links, None if both is found else found, parts) if t is not None))
    return both, joined


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of case-folded 5-word shingles have a Jaccard similarity of at
    least 0.75; a component's id is the smallest ``doc_id`` reachable by links. Shorter texts are
    one shingle; null texts and texts without words have none and link with nothing.

    Equal sets are one class throughout, so copies are never paired. Where many classes share a
    signature, all are first compared with a few of them, chosen by hash. That joins large groups of
    near copies, more with every round, and only pairs that are still in different components are
    compared in the end.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stage(shingle_sets(docs), "shingle-sets")
    classes = stage(_classes(described), "classes")

    shared = _rare_shared(_filed(docs), classes)
    apart = _apart(shared, None)
    links, parts, rounds, new = None, None, 0, True
    while new:
        found = _similar(_with_leaders(apart, rounds), classes, docs)
        new, rounds = found.count() * _ROWS_A_LINK > apart.count(), rounds + 1
        links, parts = _joined(links, found, parts)
        release(apart)
        apart = _apart(shared, parts)
    links, parts = _joined(links, _similar(_still_apart(apart, classes).distinct(), classes, docs), parts)
    release(apart, shared, links)

    member = classes.select("class_hash", "first_id").join(parts.withColumnRenamed("node", "class_hash"), "class_hash", "left") \
        .withColumn("part", F.coalesce("component", "class_hash"))
    smallest = member.groupBy("part").agg(F.min("first_id").alias("component_id"))
    groups = stage(described.select("doc_id", "n_shingles", "class_hash")
                   .join(member.join(smallest, "part").select("class_hash", "component_id"), "class_hash", "left")
                   .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "near-copies")
    release(described, classes, parts)
    return groups
