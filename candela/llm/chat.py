"""Conversations rendered as training text, with the parts to learn from marked.

A :class:`ChatTemplate` declares the marks around turns, which role may follow which, and whose
texts count for the loss. Everything is a column expression: a state machine over the roles checks
the order of the turns, and each turn gives text segments with a loss flag. Control strings inside
texts are escaped so that no text can pose as a mark, and the escape can be undone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
INVALID = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, turn order and loss roles of a chat format.

    ``control`` lists the strings that models read as marks; each begins with a character that
    occurs nowhere else in it. ``turn_start``, ``role_end`` and ``turn_end`` frame a turn; the
    first and last are control strings, and ``role_end`` is a line break.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })


def _control_pattern(template: ChatTemplate, between: str) -> str:
    """The first character of a control string and what may stand between it and the rest."""
    heads = "".join(re.escape(c) for c in sorted({c[0] for c in template.control}))
    rests = "|".join(re.escape(c[1:]) for c in template.control)
    return f"([{heads}]){between}(?={rests})"


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put a backslash behind the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, _control_pattern(template, r"(\\*)"), r"$1\\$2")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _control_pattern(template, r"\\(\\*)"), "$1$2")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One training text for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; ``segments``, an array of (text, loss) whose texts joined are the training
    text; ``valid``, whether the roles follow the template's order; and ``first_invalid``, the
    position (from 0) of the first turn that breaks it. Turns are ordered by number, then role and
    text, null numbers first; repeated turns stay. Null roles and texts are empty. Conversations in
    invalid order are formatted too, and an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    moves = F.create_map(*[F.lit(x) for state, roles in template.follows.items()
                           for r in roles for x in (f"{state}>{r}", r)])

    def step(state: Column, turn: Column) -> Column:
        """The machine's state is the last role, and how many turns it has accepted."""
        after = F.coalesce(F.try_element_at(moves, F.concat(state["state"], F.lit(">"), turn["role"])), F.lit(INVALID))
        return F.struct(after.alias("state"), (state["accepted"] + (after != INVALID).cast("int")).alias("accepted"))

    def segments(turn: Column) -> Column:
        # A role is one line: its own line breaks and backslashes are written as \n and \\.
        name = F.replace(F.replace(escape(turn["role"], template), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        mark = lambda c: F.struct(c.alias("text"), F.lit(False).alias("loss"))
        return F.array(mark(F.concat(F.lit(template.turn_start), name, F.lit(template.role_end))),
                       F.struct(escape(turn["text"], template).alias("text"), turn["role"].isin(*template.loss_roles).alias("loss")),
                       mark(F.lit(template.turn_end)))

    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("accepted"))
    end = F.aggregate("turns", start, step)
    return (chats.withColumn("end", end)
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    (F.col("end.accepted") == F.size("turns")).alias("valid"),
                    F.when(F.col("end.accepted") < F.size("turns"), F.col("end.accepted")).alias("first_invalid")))


def training_text(segments: Column) -> Column:
    """The whole text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that counts for the loss, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def parse_text(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a training text, read back from its marks."""
    def turn(part: Column) -> Column:
        at = F.instr(part, template.role_end)
        name = F.substring(part, F.lit(len(template.turn_start) + 1), at - len(template.turn_start) - 1)
        # \\ stands for a backslash and \n for a line break; U+0000 keeps the first apart meanwhile.
        name = F.replace(F.replace(F.replace(name, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
        return F.struct(unescape(name, template).alias("role"),
                        unescape(F.substring(part, at + 1, F.length(part)), template).alias("text"))
    parts = F.split(text, re.escape(template.turn_end))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)
