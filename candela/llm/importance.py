"""Importance resampling: draw the documents that look most like a target collection.

Words and pairs of words are hashed into buckets. How much more common a bucket is in the target than
in the corpus is its gain; a document's weight is the mean gain of its features. Gumbel noise on the
weights turns "take the highest" into drawing without replacement in proportion to the weights.

Corpora repeat whole lines: menus, licences, copies. So texts are cut at their line breaks, which no
word crosses. The features of each distinct line are counted once and multiplied by its occurrences;
only the pairs that reach from one line to the next are counted where they stand.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.words import chunks, in_small_batches, utf8, word_bounds
from candela.plans.store import stage

BUCKETS = 10_000

# Letters, digits and everything beyond ASCII belong to words, A-Z as a-z; the rest parts them.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20

# The checksum's step for each byte value.
_STEP = np.array([zlib.crc32(bytes([b])) ^ 0xFF000000 for b in range(256)], np.uint32)
_STEP ^= _STEP[0]
_LONG_WORD = 48


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _shift_tables() -> list[np.ndarray]:
    """What 1, 2, 4, ... following bytes make of a checksum, as tables for each of its four bytes."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [_STEP[values & 255] ^ values >> 8]
    while len(tables) < 31:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables()


def _joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The checksums of texts put together, from those of their parts and the length of the second."""
    out = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        on = np.flatnonzero(length >> k & 1)
        out[on] = _through(_SHIFTS[k], out[on])
    return out ^ second


def _checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word, a byte of all words at a time."""
    order = np.argsort(-lengths, kind="stable")
    begin, size = starts[order], lengths[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    # Long words are few and come first.
    long = int(np.searchsorted(-size, -_LONG_WORD))
    for k in range(int(size[long]) if long < len(size) else 0):
        on = slice(long, int(np.searchsorted(-size, -k)))
        crc[on] = _STEP[(crc[on] ^ data[begin[on] + k]) & 255] ^ crc[on] >> 8
    crc ^= np.uint32(0xFFFFFFFF)
    crc[:long] = [zlib.crc32(data[a:a + n]) for a, n in zip(begin[:long], size[:long])]
    out = np.empty_like(crc)
    out[order] = crc
    return out


class Lines:
    """The features of each of some lines: single words and pairs inside the line, as bucket numbers.

    ``words`` counts each line's words; its buckets are ``buckets`` from ``offsets`` on. The first and
    last words are kept for the pairs that cross a line break.
    """

    def __init__(self, lines: pa.Array):
        data, bounds = utf8(lines)
        data = _FOLDED[data]
        starts, ends, first = word_bounds(data, bounds)
        self.words = np.diff(first)
        self.offsets = np.r_[0, np.cumsum(np.maximum(2 * self.words - 1, 0))]
        self._first, self._lengths = first, ends - starts
        self._crc = _checksums(data, starts, self._lengths)

    @cached_property
    def buckets(self) -> np.ndarray:
        inside = np.ones(len(self._crc), bool)
        inside[self._first[:-1][self.words > 0]] = False
        second = np.flatnonzero(inside)
        line = np.repeat(np.arange(len(self.words)), self.words)
        order = np.argsort(np.r_[line, line[second]], kind="stable")
        return np.r_[self._crc % BUCKETS, self._pairs(second - 1, second)][order]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        spaced = _joined(self._crc[left], np.full(len(left), zlib.crc32(b" "), np.uint32), np.ones(len(left), np.int64))
        return _joined(spaced, self._crc[right], self._lengths[right]) % BUCKETS

    def crossing(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The buckets of the pairs made of the last word of one line and the first of another."""
        return self._pairs(self._first[before + 1] - 1, self._first[after])


def _cut(texts: pa.Array) -> tuple[Lines, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct lines of some texts, and where they stand.

    Gives the lines' features, each line place's text and distinct line, and for the pairs across
    line breaks their text and bucket. Lines without words have no place.
    """
    parts = pc.split_pattern(texts.fill_null(""), "\n")
    found = pc.dictionary_encode(parts.flatten())
    lines, line = Lines(found.dictionary), found.indices.to_numpy()
    text = pc.list_parent_indices(parts).to_numpy()
    filled = lines.words[line] > 0
    text, line = text[filled], line[filled]
    follows = np.flatnonzero(text[1:] == text[:-1])
    return lines, text, line, text[follows], lines.crossing(line[follows], line[follows + 1])


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's features occur in all rows of ``texts`` (``text``).

    Distinct lines are found for the whole table: a task passes each line on once with its count, and
    a line's features are counted after all of its occurrences have met.
    """
    def lines_and_crossings(batches):
        crossing = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, some in chunks(batch["text"], 4 << 20):
                lines = pc.value_counts(pc.split_pattern(some.fill_null(""), "\n").flatten())
                yield pa.RecordBatch.from_arrays([lines.field(0), pa.nulls(len(lines), pa.int32()), lines.field(1)], ["line", "bucket", "n"])
                crossing += np.bincount(_cut(some)[4], minlength=BUCKETS)
        yield _count_rows(crossing)

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            ready = pc.is_null(batch["line"])
            buckets, n = (batch[c].filter(ready).to_numpy() for c in ("bucket", "n"))
            np.add.at(total, buckets, n)
            rest = batch.filter(pc.invert(ready))
            for row, some in chunks(rest["line"], 4 << 20):
                lines, n = Lines(some), rest["n"].slice(row, len(some)).to_numpy()
                total += np.bincount(lines.buckets, np.repeat(n, np.diff(lines.offsets)), BUCKETS).astype(np.int64)
        yield _count_rows(total)

    rows = in_small_batches(texts).select(F.col("text").cast("string").alias("text")).mapInArrow(lines_and_crossings, "line string, bucket int, n bigint")
    distinct = rows.groupBy("line", "bucket").agg(F.sum("n").alias("n"))
    counts = distinct.mapInArrow(count, "line string, bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    # One row for each bucket at most.
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def _count_rows(counts: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])], ["line", "bucket", "n"])


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target to that in the corpus, floored."""
    of, all_of = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((all_of + 1) * (of.sum() + BUCKETS) / ((of + 1) * (all_of.sum() + BUCKETS)))).astype(np.int64)


def feature_weight(text: Column, gains: np.ndarray) -> Column:
    """Struct of the number of words and features of ``text`` and the floored mean gain of its features."""
    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def of(texts: pa.Array) -> pa.Array:
        words, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for row, some in chunks(texts, 4 << 20):
            lines, at, line, crossed, buckets = _cut(some)
            sums = np.r_[0, np.cumsum(gains[lines.buckets])]
            own = sums[lines.offsets[1:]] - sums[lines.offsets[:-1]]
            np.add.at(words, row + at, lines.words[line])
            np.add.at(total, row + at, own[line])
            np.add.at(total, row + crossed, gains[buckets])
        features = np.maximum(2 * words - 1, 0)
        return pa.StructArray.from_arrays([pa.array(x) for x in (words, features, total // np.maximum(features, 1))], ["n_words", "n_features", "weight"])
    return of(text)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id``, ``text``).

    Of the rows with at least ``least_words`` words, ``percent`` percent (floored) are drawn to follow
    the texts of ``target`` (``text``). ``rank`` counts the drawn rows from 1, highest score and then
    smallest ``doc_id`` first, and is null for the others. Null texts and texts without words have no
    features and weight 0. The noise follows from ``seed`` and ``doc_id`` alone, so a row drawn once is
    drawn again and rows that share an id differ only by their text; rows equal in both get ranks in any
    order. An empty target favours nothing but rare features.

    The noise spreads scores so far that no score holds more than a 2,700th of equally weighted rows,
    so each score is ranked by one task, after the counts of the higher ones.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    share = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((share + 0.5) / 4294967296.0)))
    found = in_small_batches(docs).select("doc_id", feature_weight(F.col("text").cast("string"), gains).alias("f"))
    scored = stage(found.select("doc_id", "f.*", (F.col("f.weight") + noise).alias("score"))
                   .withColumn("eligible", F.col("n_words") >= least_words), "scores")
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    # Scores are whole numbers of a bounded range, so this window and broadcast have a bounded number of rows.
    places = (scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
              .select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"), F.lit(True).alias("eligible"),
                      F.sum("n").over(Window.partitionBy()).alias("all")))
    within = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    rank = F.col("before") + F.col("within")
    return (scored.withColumn("within", within).join(F.broadcast(places), ["score", "eligible"], "left")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= F.floor(F.lit(percent) * F.col("all") / 100), rank).alias("rank")))
