"""Vectorised hashing of the words of many texts at once.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r. A batch of texts is one UTF-8
buffer, so words are found and hashed with a few array operations and no loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHINGLE_WORDS = 5
BATCH_ROWS = 1000
# Text hashed at once: the arrays made on the way are several times as large and stay with a worker.
HASHED_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WINDOW_BYTES = 1 << 17

_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE ** i and its inverse modulo 2 ** 64, for i below at least ``size``."""
    if size > _WINDOW_BYTES or size not in _powers:
        size = max(size, _WINDOW_BYTES)
        if size not in _powers:
            tables = tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                           for b in (_BASE, _BASE_INVERSE))
            if size > _WINDOW_BYTES:
                return tables
            _powers[size] = tables
    return _powers[size]


def word_bounds(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte of each word, and the index of each text's first word."""
    inside = np.r_[~_SEPARATOR[data], False]
    edge = np.zeros(len(inside), bool)
    edge[texts] = True
    before = np.r_[False, inside[:-1]] & ~edge
    starts = np.flatnonzero(inside & ~before)
    after = np.r_[inside[1:] & ~edge[1:], False]
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, texts)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """One 64-bit hash for each word; ``fold_case`` treats A-Z as a-z.

    A word's hash is a polynomial of its bytes, taken as a difference of running sums. Windows of
    whole words keep the memory in proportion to the window, not to the longest text.
    """
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _WINDOW_BYTES, "right")))
        part = data[first:ends[j - 1]]
        power, inverse = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[:len(part)], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * inverse[starts[i:j] - first]
        i = j
    return mix(out)


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, case folded, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    data, bounds = utf8(texts)
    starts, ends, first = word_bounds(data, bounds)
    words = hash_words(data, starts, ends)
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, n > 0)
    offsets = np.r_[0, np.cumsum(counts)]
    out = np.empty(offsets[-1], np.uint64)
    factors = np.multiply.accumulate(np.full(size, _BASE, np.uint64))
    if len(words) >= size:
        runs = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * factors[k]
        last = np.repeat(first[1:], n)[:len(runs)]
        out[np.repeat(n >= size, counts)] = runs[np.arange(len(runs)) + size <= last]
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        out[offsets[short]] = sum(words[first[short] + i] * factors[i] for i in range(k)) + np.uint64(k)
    return mix(out), offsets


def chunks(texts: pa.Array, limit: int = 8 << 20):
    """Slices of ``texts`` of about ``limit`` bytes each, with their first row; a longer text stands alone."""
    sizes = np.cumsum(np.diff(utf8(texts)[1]))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + limit, "right")))
        yield i, texts.slice(i, j - i)
        i = j


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling its session to hand rows to Python ``BATCH_ROWS`` at a time.

    Spark's default of 10,000 rows suits numbers; as many whole texts would take much of a worker's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df
