"""Packing of documents into training sequences of a fixed length, planned on counts of lengths.

Best-fit-decreasing packing needs only how many pieces there are of each length, at most as many
numbers as a sequence has tokens. The plan says which places of which sequences the first, second
and following pieces of a length take; a piece finds its place by its rank within its length.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.tokens import crc32, encoder
from candela.llm.words import in_small_batches
from candela.plans.store import stage

SEQUENCE_TOKENS = 2048

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int"
_PLAN = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token pieces of each document of ``docs`` (``doc_id``, ``text``), its end id included.

    A document of more than ``capacity`` tokens is cut from its end into full pieces, so only its
    first piece may be shorter. Null text counts as empty and gives one piece, the end id.
    ``part`` is the task that made the row.
    """
    def cut(batches):
        part = TaskContext.get().partitionId()
        for batch in batches:
            ids, offsets = encoder(tokenizer_file).encode(batch["text"])
            rows = []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), offsets, offsets[1:]):
                own = np.r_[ids[a:b], np.int32(end_id)]
                edges = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                rows += [(doc, i, s, e - s, crc32(own[s:e]), part) for i, (s, e) in enumerate(zip(edges, edges[1:]))]
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "part")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                                             if rows else [pa.array([], k) for k in kinds], names)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Best-fit-decreasing places for ``counts`` pieces of each length.

    Each row (length, first_rank, end_rank, first_sequence, per_sequence, offset) places the pieces
    of those ranks, ``per_sequence`` to a sequence one after another from ``offset`` on. Sequences
    with equal room are handled together, so the plan's size depends on ``capacity`` alone.
    """
    open_groups: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    slots, sequences = [], 0

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_groups:
                bisect.insort(rooms, room)
            open_groups.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                add(capacity, sequences, n)
                sequences += n
                continue
            room = rooms[at]
            first, n = open_groups[room].pop()
            if not open_groups[room]:
                del open_groups[room], rooms[at]
            each = room // length
            full = min(n, left // each)
            for used, per in ((full, each), (min(n - full, 1), min(left - full * each, each))):
                if used and per:
                    slots.append((length, rank, rank + used * per, first, per, capacity - room))
                    add(room - per * length, first, used)
                    rank, left, first, n = rank + used * per, left - used * per, first + used, n - used
            add(room, first, n)
    return slots


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (``length``, ``part``, ``doc_id``, ``piece``) with ``sequence_id`` and ``offset``.

    ``pieces`` must be a stored table, as it is read twice. Ranks are counted within (length, part)
    and shifted by the counts of the parts before, so a length that most pieces share is still
    ranked by many tasks.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(totals, capacity), _PLAN)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("row", F.row_number().over(own) - 1).join(shifts, ["length", "part"])
              .withColumn("rank", F.col("row") + F.col("shift")))
    # The plan has a bounded number of rows whatever the input, so every task can hold it.
    p, r = F.broadcast(plan).alias("p"), ranked.alias("r")
    nth = F.col("rank") - F.col("first_rank")
    return (r.join(p, (F.col("r.length") == F.col("p.length")) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1))
            .select(*[f"r.{c}" for c in pieces.columns],
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("p.offset") + nth % F.col("per_sequence") * F.col("p.length")).alias("offset")))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into as few sequences of ``capacity`` tokens as best fit finds.

    One row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Null
    and empty texts are a single end id; repeated rows are packed each; an empty table packs to none.
    """
    pieces = stage(token_pieces(in_small_batches(docs), tokenizer_file, end_id, capacity), "pieces")
    return place_pieces(pieces, capacity).drop("part")
