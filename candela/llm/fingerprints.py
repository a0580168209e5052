"""Small fingerprints of texts whose agreement estimates the overlap of their word shingles.

One-permutation MinHash: each shingle is hashed once, the hash picks a bin, and a bin keeps its
smallest hash. An empty bin takes the value of the first filled bin in a pseudo-random order of
its own (optimal densification), which keeps the estimate unbiased for short texts. Only the low
bits of each bin are stored; the agreement they have by chance is taken out of the estimate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.llm.words import chunks, mix, shingle_hashes

BINS = 512
BITS = 4

_EMPTY = np.uint64(2 ** 64 - 1)
_CHUNK_BYTES = 1 << 20


def _densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row that has a filled one."""
    out, tries = bins.copy(), 0
    rows, at = np.nonzero((bins == _EMPTY) & (bins != _EMPTY).any(1)[:, None])
    while len(rows):
        tries += 1
        other = mix(at.astype(np.uint64) << np.uint64(32) | np.uint64(tries)) % np.uint64(bins.shape[1])
        found = bins[rows, other.astype(np.int64)]
        out[rows, at] = found
        open_ = found == _EMPTY
        rows, at = rows[open_], at[open_]
    return out


def fingerprints(texts: pa.Array) -> list[bytes]:
    """The packed fingerprint of each text; a text without words has an empty one."""
    out = []
    for _, some in chunks(texts, _CHUNK_BYTES):
        hashes, offsets = shingle_hashes(some)
        rows = np.repeat(np.arange(len(some)), np.diff(offsets))
        bins = np.full(len(some) * BINS, _EMPTY)
        np.minimum.at(bins, rows * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
        low = (_densify(bins.reshape(-1, BINS)) & np.uint64(2 ** BITS - 1)).astype(np.uint8)
        packed = low[:, 0::2] << BITS | low[:, 1::2]
        out += [p.tobytes() if n else b"" for p, n in zip(packed, np.diff(offsets))]
    return out


def fingerprint(text: Column) -> Column:
    """A text column's fingerprints (``binary``): equal for equal texts, null counts as empty."""
    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts), pa.binary())
    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints.

    Two texts without words are alike (1), one without words is unlike any other (0).
    """
    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        out, chance = [], 2.0 ** -BITS
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            if not x or not y:
                out.append(float((x or b"") == (y or b"")))
                continue
            differ = np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)
            equal = 1 - (np.count_nonzero(differ >> BITS) + np.count_nonzero(differ & (2 ** BITS - 1))) / BINS
            out.append(max(0.0, (equal - chance) / (1 - chance)))
        return pa.array(out, pa.float64())
    return of(a, b)
