"""Removal of passages that were copied from one document into others.

Texts are cut into sentences, long ones at their commas too, so that a passage pasted into the
middle of a sentence still has whole parts of its own. From each part on, the run of the next
several parts is hashed; of all runs with the same hash, every one but the first is removed.

Long sentences and texts without punctuation have too few parts for that. So windows of a fixed number
of words are hashed too, chosen by their hashes so that any ``PASSAGE_WORDS`` words in a row hold a
chosen window, and the same one wherever they stand. No passage of that length escapes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.words import chunks, hash_words, in_small_batches, mix, utf8, word_bounds

RUN_SENTENCES = 3
RUN_WORDS = 20
PASSAGE_WORDS = 50

# Of so many neighbouring windows one is chosen; a copied passage can keep fewer words than that at either end.
_NEIGHBOURS = 8

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?,;:")] = True
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def sentence_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words (by index) that begin a sentence or a part of one."""
    if not len(starts):
        return starts
    breaks = np.r_[0, np.cumsum(data == 0x0A)]
    ended = np.r_[True, _ENDS[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])]
    ended[first[:-1][first[:-1] < len(starts)]] = True
    return np.flatnonzero(ended)


def chosen_windows(sums: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The hashes, first words and common word count of a text's chosen windows, from its running sums.

    The first and the last window are always chosen, so that a copy of a whole text goes whole. A text
    shorter than ``PASSAGE_WORDS`` is one window, or none below ``RUN_WORDS``.
    """
    n = len(sums) - 1
    if n < RUN_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    size = PASSAGE_WORDS - _NEIGHBOURS + 1 if n >= PASSAGE_WORDS else n
    # Inverted, as a window and a run of the same words would otherwise count as repeats of each other.
    hashes = mix(~((sums[size:] - sums[:-size]) * inverse[:n - size + 1]))
    begin = np.array([0, n - size])
    if n >= PASSAGE_WORDS:
        least = np.lib.stride_tricks.sliding_window_view(hashes, _NEIGHBOURS).argmin(1)
        begin = np.r_[begin, least + np.arange(len(least))]
    begin = np.unique(begin)
    return hashes[begin], begin, size


def runs(texts: pa.Array):
    """For each text: the hash, the first word and the word count of its runs and chosen windows, in order.

    A run has at least ``RUN_SENTENCES`` parts and ``RUN_WORDS`` words. The last one of a text is
    the shortest that reaches its end.
    """
    for _, some in chunks(texts, 2 << 20):
        data, bounds = utf8(some)
        starts, ends, first = word_bounds(data, bounds)
        parts = sentence_starts(data, starts, ends, first)
        words = hash_words(data, starts, ends)
        for a, b, p, q in zip(first, first[1:], np.searchsorted(parts, first), np.searchsorted(parts, first[1:])):
            edges = np.r_[parts[p:q], b] - a
            begin = np.arange(q - p)
            end = np.maximum(begin + RUN_SENTENCES, np.searchsorted(edges, edges[:-1] + RUN_WORDS))
            begin, end = begin[end <= q - p], end[end <= q - p]
            if len(begin) and end[-1] < q - p:
                last = min(q - p - RUN_SENTENCES, int(np.searchsorted(edges, b - a - RUN_WORDS, "right")) - 1)
                begin, end = np.r_[begin, last], np.r_[end, q - p]
            power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(b - a, _BASE)])
            inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(b - a, _INVERSE)])
            sums = np.r_[np.uint64(0), np.cumsum(words[a:b] * power[:b - a])]
            begin, end = edges[begin], edges[end]
            hashes, start, size = chosen_windows(sums, inverse)
            found = np.r_[mix((sums[end] - sums[begin]) * inverse[begin]), hashes], np.r_[begin, start], np.r_[end - begin, np.full(len(start), size)]
            order = np.argsort(found[1], kind="stable")
            yield tuple(x[order] for x in found)


def _all_runs(docs: DataFrame) -> DataFrame:
    """``run, doc_id, word, words, known``: ``known`` rows repeat an earlier run of the same batch.

    Where a repeat overlaps the first place in its own text, only the words after that place count.
    """
    def find(batches):
        for batch in batches:
            order = np.argsort(batch["doc_id"].to_numpy(zero_copy_only=False), kind="stable")
            found = list(runs(batch["text"]))
            sizes = [len(found[i][0]) for i in order]
            run, word, words = (np.concatenate([np.zeros(0, t), *[found[i][k] for i in order]]) for k, t in enumerate((np.uint64, np.int64, np.int64)))
            text = np.repeat(order, sizes)
            _, first, same = np.unique(run, return_index=True, return_inverse=True)
            first = first[same]
            known = first != np.arange(len(run))
            end = word + words
            begin = np.where(known & (text[first] == text), np.maximum(word, end[first]), word)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), batch["doc_id"].take(pa.array(text)), pa.array(begin, pa.int32()), pa.array(end - begin, pa.int32()), pa.array(known)],
                ["run", "doc_id", "word", "words", "known"])
    return docs.mapInArrow(find, "run bigint, doc_id bigint, word int, words int, known boolean")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with repeated passages cut out of ``text``.

    The first place of a passage, by ``doc_id`` and position, keeps it. Texts without repeats come
    back unchanged, null stays null, and a document that is a copy may lose its whole text.
    ``doc_id`` should be unique: rows that share one lose each other's repeats.

    Repeats inside a batch are settled there; they go through the shuffle under keys of their own,
    so a passage found in a third of all documents doesn't gather in one task.
    """
    texts = in_small_batches(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    same_run = Window.partitionBy("run", F.when(F.col("known"), F.struct("doc_id", "word"))).orderBy("doc_id", "word")
    repeated = (_all_runs(texts).withColumn("nth", F.row_number().over(same_run)).where("known OR nth > 1")
                .groupBy("doc_id").agg(F.collect_list(F.struct("word", "words")).alias("repeats")))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        kept = []
        for i, spans in enumerate(repeats.to_pylist()):
            own = texts.slice(i, 1)
            if not spans:
                kept.append(own[0].as_py())
                continue
            data, bounds = utf8(own)
            starts, _, _ = word_bounds(data, bounds)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, [s["word"] for s in spans], 1)
            np.add.at(change, [s["word"] + s["words"] for s in spans], -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.r_[starts, len(data)]
            edges[0] = 0
            kept.append(data[np.repeat(~gone, np.diff(edges))].tobytes().decode())
        return pa.array(kept, pa.string())

    rest = docs.join(repeated, docs["doc_id"] == repeated["doc_id"], "left")
    return rest.select(*[cut(docs["text"], repeated["repeats"]).alias(c) if c == "text" else docs[c] for c in docs.columns])
