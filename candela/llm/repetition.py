"""Quality rules on repetition: how much of a text lies inside word runs and lines that it repeats.

A text is bad for training if it says the same again and again. Runs of several lengths are hashed
with rolling sums over all texts of a batch at once, and the characters inside any run or line that
a text holds twice are added up. Short runs repeat by chance more often, so they allow more.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.words import chunks, hash_words, in_small_batches, mix, utf8, word_bounds

# The run length whose repeated words are counted for the base rule.
WINDOW_WORDS = 5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", "dup_line_chars")


@dataclass(frozen=True)
class RepetitionRules:
    """The largest shares, in percent, that a text worth keeping reaches.

    ``run_chars`` maps a run length in words to the share of word characters inside runs of that length
    that came before (the first place doesn't count), ``dup_line_chars`` is the share of line characters in repeats of earlier lines, and
    ``repeat_words`` the share of words inside repeated runs of ``WINDOW_WORDS`` words.
    """

    least_words: int = 10
    repeat_words: int = 20
    dup_line_chars: int = 20
    run_chars: dict[int, int] = field(default_factory=lambda: {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10})


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them come after an equal one."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    equal = ordered[1:] == ordered[:-1]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = equal
    several[order] = np.r_[equal, False] | np.r_[False, equal] if len(keys) else False
    return several, later


def _covered(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words inside runs of ``size`` words that their text holds more than once, and those in its later ones."""
    if len(words) < size:
        return (np.zeros(len(words), bool),) * 2
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * _BASE + words[k:k + len(runs)]
    # A run belongs to one text; runs across two texts get keys of their own.
    whole = np.flatnonzero(text[size - 1:] == text[:len(runs)])

    def inside(begin: np.ndarray) -> np.ndarray:
        change = np.zeros(len(words) + 1, np.int32)
        change[begin] += 1
        change[begin + size] -= 1
        return np.cumsum(change[:-1]) > 0

    several, later = _repeats(mix(runs[whole]) ^ mix(text[whole].astype(np.uint64)))
    return inside(whole[several]), inside(whole[later])


def _lines(data: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte of each line that holds a word, and its text."""
    edge = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds)
    begin, end = edge[:-1], edge[1:]
    filled = np.searchsorted(words, end) > np.searchsorted(words, begin)
    begin, end = begin[filled], end[filled]
    return begin, end - (data[end - 1] == 0x0A), np.searchsorted(bounds, begin, "right") - 1


def measure(texts: pa.Array, run_sizes: tuple[int, ...]) -> np.ndarray:
    """One row for each text: the measures, then the characters inside later repeats of runs of each size."""
    sizes = tuple(dict.fromkeys((WINDOW_WORDS, *run_sizes)))
    out = np.zeros((len(texts), len(_MEASURES) + len(run_sizes)), np.int64)
    for row, some in chunks(texts, 2 << 20):
        data, bounds = utf8(some)
        starts, ends, _ = word_bounds(data, bounds)
        if not len(starts):
            continue
        # Running counts of characters: a byte that continues one adds none.
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        text = np.searchsorted(bounds, starts, "right") - 1
        total = lambda of, weights=None, n=len(some): np.bincount(of, weights, n).astype(np.int64)
        own = out[row:row + len(some)]
        word_chars = chars[ends] - chars[starts]
        own[:, 0], own[:, 1] = total(text), total(text, word_chars)
        own[:, 2] = total(np.searchsorted(bounds, np.flatnonzero(_SYMBOLS[data]), "right") - 1)
        begin, end, of = _lines(data, bounds, starts)
        line_chars = chars[end] - chars[begin]
        _, again = _repeats(hash_words(data, begin, end, fold_case=False) ^ mix(of.astype(np.uint64)))
        own[:, 3], own[:, 5], own[:, 6] = total(of[again]), total(of, line_chars), total(of[again], line_chars[again])
        words = hash_words(data, starts, ends, fold_case=False)
        for size in sizes:
            inside, again = _covered(words, text, size)
            if size == WINDOW_WORDS:
                own[:, 4] = total(text[inside])
            if size in run_sizes:
                own[:, len(_MEASURES) + run_sizes.index(size)] = total(text[again], word_chars[again])
    return out


def repetition(text: Column, run_sizes: tuple[int, ...]) -> Column:
    """Struct of the measures of ``text`` and ``run_chars``, an array in the order of ``run_sizes``; null counts as empty."""
    kinds = ", ".join(f"{m}: bigint" for m in _MEASURES)

    @F.arrow_udf(f"struct<{kinds}, run_chars: array<bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        found = measure(texts, run_sizes)
        runs = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(run_sizes), pa.int32()), pa.array(found[:, len(_MEASURES):].ravel()))
        return pa.StructArray.from_arrays([*map(pa.array, np.ascontiguousarray(found[:, :len(_MEASURES)].T)), runs], [*_MEASURES, "run_chars"])
    return of(text)


def judge_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The measures of each row of ``docs`` (``doc_id``, ``text``) and whether the text is worth keeping.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``
    and the characters that the verdict rests on. Words are runs of characters other than ASCII white
    space, compared as written. ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in any run of ``WINDOW_WORDS`` words that occurs twice, its first place
    included. ``base_failed`` marks texts with too few words or too many repeated ones; null, empty and
    blank texts fail it with all counts zero. ``kept`` also asks that no share of ``rules`` is exceeded.
    Each row stands alone, so repeated rows give repeated results and an empty table gives none.
    """
    sizes = tuple(rules.run_chars)
    found = in_small_batches(docs).select("doc_id", repetition(F.col("text").cast("string"), sizes).alias("m")).select("doc_id", "m.*")
    base_failed = (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.repeat_words * F.col("n_words"))
    bad = 100 * F.col("dup_line_chars") > rules.dup_line_chars * F.col("line_chars")
    for i, percent in enumerate(rules.run_chars.values()):
        bad = bad | (100 * F.col("run_chars")[i] > percent * F.col("word_chars"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        base_failed.alias("base_failed"), (~base_failed & ~bad).alias("kept"), "line_chars", "dup_line_chars", "run_chars")
