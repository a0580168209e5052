"""Texts in compressed form, for plans that must shuffle whole texts."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F


def compress(text: Column) -> Column:
    """Each text on its own as zstandard bytes, about a third smaller than in a shuffle file; null stays null."""
    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        write = zstandard.ZstdCompressor(level=1).compress
        return pa.array((None if t is None else write(t.encode()) for t in texts.to_pylist()), pa.binary())
    return of(text)


def decompress(data: Column) -> Column:
    """The texts behind :func:`compress`."""
    @F.arrow_udf("string")
    def of(parts: pa.Array) -> pa.Array:
        read = zstandard.ZstdDecompressor().decompress
        return pa.array((None if p is None else read(p).decode() for p in parts.to_pylist()), pa.string())
    return of(data)
