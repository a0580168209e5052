"""Repair of damaged conversations by the cheapest edits that give a valid order of turns.

A valid conversation is an optional system turn and then pairs of a user and an assistant turn. Turns
may be kept, given another role or deleted, and empty turns inserted. The least cost of repairing
what follows a place depends only on which turn may come next there: four numbers, worked out from
the end backwards. Walking forward, the edits that stay on the least cost are chosen.

A conversation may be longer than one task can hold. So it is cut into blocks of about the square root
of its length, and the four numbers are kept only at the ends of blocks. A block is summed up by
what it costs to get through it from each state to each other; those few numbers give the kept ones,
and every block then finds its own edits, working out again what lies between.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.words import in_small_batches
from candela.plans.store import release, stage

REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3

# Shorter conversations are one block.
LEAST_BLOCK = 256

_NEVER = 1 << 40
# States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = ("u", "u", "a", "u")
_AFTER = {"s": 1, "u": 2, "a": 3}
# What is left to insert at the end of the conversation.
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
_NAMES = {"u": "user", "a": "assistant"}

_BLANKS = " \t\n\x0b\x0c\r"
_PLACES_IN_PART = 33

_REPORT = "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def row_moves(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that pass a turn in ``state``: initial, cost and the state after.

    A turn's code is the initial of its role, upper case if it is truncated, or ``x`` if it must go.
    """
    yield "D", DELETE_COST, state
    if code != "x":
        role, extra = code.lower(), TRUNCATED_COST * code.isupper()
        if role == _NEXT[state] or role == "s" and state == 0:
            yield "K", extra, _AFTER[role]
        yield "R", extra + REROLE_COST, _AFTER[_NEXT[state]]


def costs_before(code: str, after: tuple) -> tuple:
    """The least costs from each state on, given those after the turn; turns may be inserted before it."""
    own = [min(cost + after[to] for _, cost, to in row_moves(code, state)) for state in range(4)]
    user = min(own[2], INSERT_COST + own[3])
    return min(own[0], INSERT_COST + user), min(own[1], INSERT_COST + user), user, min(own[3], INSERT_COST + own[2])


def crossing_costs(codes: str) -> list[int]:
    """The least cost of getting through a block from each state (rows) to each other (columns)."""
    columns = []
    for end in range(4):
        costs = tuple(0 if state == end else _NEVER for state in range(4))
        for code in reversed(codes):
            costs = costs_before(code, costs)
        columns.append(costs)
    return [columns[end][state] for state in range(4) for end in range(4)]


def walk(codes: str, after: tuple, state: int) -> tuple[int, list[tuple[str, str]]]:
    """The ASCII-least cheapest edits through a block from ``state`` on, and the state they lead to.

    Each turn has its edits in order, and for each edit the initial of the role it gives or ``-``.
    """
    ahead = [after]
    for code in reversed(codes):
        ahead.append(costs_before(code, ahead[-1]))
    edits = []
    for i, code in enumerate(codes):
        before, behind = ahead[len(codes) - i], ahead[len(codes) - i - 1]
        own = given = ""
        while own[-1:] in ("", "I"):
            moves = [(edit, to) for edit, cost, to in row_moves(code, state) if cost + behind[to] == before[state]]
            inserted = _AFTER[_NEXT[state]]
            if INSERT_COST + before[inserted] == before[state]:
                moves.append(("I", inserted))
            edit, to = min(moves)
            own, given, state = own + edit, given + (_NEXT[state] if edit in "IR" else "-"), to
        edits.append((own, given))
    return state, edits


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, a number that rises through each conversation.

    Turns are ordered by number, null first, then by role and text. The order is cut into ranges, so a
    conversation that holds much of the table is sorted by many tasks. The upper bits of ``place`` tell
    the range.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(64)), F.xxhash64("text")]
    # The last key parts a large group of equal turns.
    ranged = turns.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order, "copy")
    return ranged.sortWithinPartitions(*order).drop("copy").withColumn("place", F.monotonically_increasing_id())


def coded(turns: DataFrame) -> DataFrame:
    """``conv_id, place, fault, code`` of each turn of :func:`in_order`.

    ``fault`` is the first of ``blank``, ``duplicate`` (role and text came before in the conversation)
    and ``truncated`` (no ``.``, ``!`` or ``?`` at its end) that holds, else null.
    """
    last = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    rows = turns.select("conv_id", "place", "role", last.alias("last"), F.sha2("text", 256).alias("said"))
    first = rows.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    return rows.join(first, "place", "left").withColumn("fault", fault).select("conv_id", "place", "fault", code.alias("code"))


def blocks_of(codes: DataFrame, least_block: int) -> DataFrame:
    """``conv_id, last, block, places, codes``: blocks of the square root of a conversation's length; ``last`` is its last one."""
    codes = codes.withColumn("part", F.shiftright("place", _PLACES_IN_PART))
    conversation = Window.partitionBy("conv_id")
    counts = codes.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.sum("n").over(conversation).alias("all"),
        (F.sum("n").over(conversation.orderBy("part")) - F.col("n")).alias("before"))
    size = F.greatest(F.lit(least_block), F.ceil(F.sqrt("all")))
    # One task has sorted the turns of a part before, so one can number them.
    nth = F.col("before") + F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("place")) - 1
    return (codes.withColumn("row", F.struct("place", "code")).join(counts, ["conv_id", "part"])
            .select("conv_id", F.floor((F.col("all") - 1) / size).alias("last"), F.floor(nth / size).alias("block"), "row")
            .groupBy("conv_id", "last", "block").agg(F.array_sort(F.collect_list("row")).alias("rows"))
            .select("conv_id", "last", "block", F.col("rows.place").alias("places"), F.array_join("rows.code", "").alias("codes")))


def _with_borders(blocks: DataFrame) -> DataFrame:
    """Blocks of long conversations with ``after``, the costs kept at their ends, and ``state``, where they begin."""
    @F.arrow_udf("array<bigint>")
    def crossing(codes: pa.Array) -> pa.Array:
        return pa.array(map(crossing_costs, codes.to_pylist()), pa.list_(pa.int64()))

    @F.arrow_udf("array<array<bigint>>")
    def costs_at_ends(crossings: pa.Array) -> pa.Array:
        out = []
        for blocks in crossings.to_pylist():
            costs = [_END]
            for c in reversed(blocks[1:]):
                costs.append([min(c[4 * state + end] + costs[-1][end] for end in range(4)) for state in range(4)])
            out.append(costs[::-1])
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf("array<int>")
    def leads_to(codes: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([[walk(c, tuple(a), state)[0] for state in range(4)] for c, a in zip(codes.to_pylist(), after.to_pylist())], pa.list_(pa.int32()))

    def gathered(df: DataFrame, column: str) -> DataFrame:
        """One array for each conversation, as long as the square root of its turns."""
        return df.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", column))).alias("all")).select("conv_id", F.col(f"all.{column}").alias("all"))

    costs = gathered(blocks.withColumn("crossing", crossing("codes")), "crossing")
    blocks = blocks.join(costs.select("conv_id", F.posexplode(costs_at_ends("all")).alias("block", "after")), ["conv_id", "block"])
    blocks = blocks.withColumn("to", leads_to("codes", "after"))
    begins = F.aggregate("all", F.array(F.lit(0)), lambda states, to: F.array_append(states, F.get(to, F.element_at(states, -1))))
    states = gathered(blocks, "to").select("conv_id", F.posexplode(begins).alias("block", "state"))
    return blocks.drop("to").join(states, ["conv_id", "block"])


def chosen_edits(blocks: DataFrame) -> DataFrame:
    """``place, edits, given`` for each turn in ``blocks``: its edits in order and the roles they give."""
    @F.arrow_udf("array<struct<edits: string, given: string>>")
    def edits(codes: pa.Array, after: pa.Array, first: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for c, a, state, end in zip(codes.to_pylist(), after.to_pylist(), first.to_pylist(), ends.to_pylist()):
            state, found = walk(c, tuple(a), state)
            while end and _END[state]:
                found[-1] = found[-1][0] + "I", found[-1][1] + _NEXT[state]
                state = _AFTER[_NEXT[state]]
            out.append([{"edits": e, "given": g} for e, g in found])
        return pa.array(out, pa.list_(pa.struct([("edits", pa.string()), ("given", pa.string())])))

    short = blocks.where("last = 0").withColumn("after", F.array(*[F.lit(c).cast("bigint") for c in _END])).withColumn("state", F.lit(0))
    both = short.unionByName(_with_borders(blocks.where("last > 0")))
    found = both.select("places", edits("codes", "after", "state", F.col("block") == F.col("last")).alias("found"))
    return found.select(F.explode(F.arrays_zip("places", "found")).alias("x")).select("x.places", "x.found.*").withColumnRenamed("places", "place")


def repair_edits(turns: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    Ordered by ``place`` and ``step`` within a conversation, the rows whose ``edit`` isn't ``D`` are the
    repaired conversation: ``role`` and ``text``. Edits are ``K`` (keep), ``R`` (another role), ``D``
    (delete; role and text are null) and ``I`` (insert an empty turn). ``found`` is the role that the
    turn had and ``fault`` what was wrong with it, both null for inserted turns.

    Blank turns and repeats of earlier ones must go; of all edits with the least cost, those whose
    initials come first in ASCII are taken. Null roles and texts are empty, so the turn is blank;
    roles other than system, user and assistant are told apart by their initials. An empty table gives
    no rows.
    """
    turns = in_small_batches(turns).select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    placed = stage(in_order(turns), "ordered-turns")
    codes = stage(coded(placed), "turn-codes")
    blocks = stage(blocks_of(codes, least_block), "turn-blocks")
    edits = stage(chosen_edits(blocks).join(codes.select("place", "fault"), "place"), "turn-edits")
    release(codes, blocks)
    rows = placed.join(edits, "place").select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    inserted, kept = F.col("edit") == "I", F.col("edit") == "K"
    role = F.when(kept, F.col("role")).when(F.substring("given", F.col("step") + 1, F.lit(1)) == "u", _NAMES["u"]).when(F.col("edit") != "D", _NAMES["a"])
    return rows.select("conv_id", "place", "step", "edit", role.alias("role"), F.when(inserted, "").when(F.col("edit") != "D", F.col("text")).alias("text"),
                       F.when(~inserted, F.col("role")).alias("found"), F.when(~inserted, F.col("fault")).alias("fault"))


def repair_report(turns: DataFrame, conversations: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """What was wrong with each conversation and how it was repaired; one row for each ``conv_id`` of ``conversations``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their
    fault, and ``illegal`` neighbouring turns in an order that no valid conversation has. ``cost`` and
    ``audit`` are the edits' cost and initials, and ``repaired_sha256`` is the digest of the repaired
    turns, each as ``role:text``, joined by line breaks. A conversation without turns has zeros, no
    edits and the digest of an empty text.

    A digest needs its text in order, so one task reads through a conversation, a batch at a time.
    """
    def digest(batches):
        conversation = None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text", "found", "fault"))):
                if conversation is None or conversation.conv_id != row[0]:
                    if conversation is not None:
                        yield conversation.summary()
                    conversation = _Digest(row[0])
                conversation.add(*row[1:])
        if conversation is not None:
            yield conversation.summary()

    edits = repair_edits(turns, least_block).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    found = edits.mapInArrow(digest, _REPORT)
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select(F.col("conv_id").cast("bigint")).distinct().join(numbers, "conv_id", "left").join(found, "conv_id", "left")
            .select("conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("gaps", *counts)], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


class _Digest:
    """Counts and digest of one conversation, whose edits come in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.audit, self.cost, self.illegal = conv_id, [], 0, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.sha, self.empty, self.before = hashlib.sha256(), True, None

    def add(self, edit: str, role: str | None, text: str | None, found: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST * (fault == "truncated" and edit != "D")
            self.illegal += self.before is not None and self.before + found[:1] not in ("su", "ua", "au")
            self.before = found[:1]
        if edit != "D":
            self.sha.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def summary(self) -> pa.RecordBatch:
        values = [self.conv_id, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in _REPORT.split(", ")])
