"""Token ids on disk, each document compressed by itself with a shared dictionary.

A folder of token files has two Parquet tables. ``dictionary`` is one row: a zstandard dictionary
trained on serialised ids, and its hash. ``blocks`` holds documents in ascending order of id, in
blocks of about ``BLOCK_BYTES``: the compressed documents one after another, the offset of each,
their ids and token counts, and the hash of the dictionary they need. A single short document is
read by finding its block through the column statistics, cutting out its bytes and decompressing
only those. Spark's own writers put the files in place, in any store and after lost tasks too.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tokens import encode_text, encoder, id_arrays

DICTIONARY_BYTES = 64 << 10
TRAINING_DOCUMENTS = 1000
BLOCK_BYTES = 1 << 20
_TRAINING_IDS = 4096
_BLOCK_DOCUMENTS = 4096

_BLOCKS = ("first_id bigint, last_id bigint, shard int, block int, tokens_before bigint, tokens bigint, "
           "dictionary_sha256 string, doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, payload binary")


def train_dictionary(docs: DataFrame, tokenizer_file: str, documents: int = TRAINING_DOCUMENTS) -> bytes:
    """A dictionary for serialised ids, trained on ``documents`` documents chosen by a hash of their id.

    With too few documents to train on, their ids themselves serve; without any it is empty.
    """
    chosen = [r[0] for r in docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).collect()]
    rows = docs.where(F.col("doc_id").isin(chosen)).select(encode_text(F.col("text"), tokenizer_file).alias("ids"))
    pieces = rows.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(_TRAINING_IDS)),
        lambda i: F.slice("ids", i + 1, _TRAINING_IDS))).alias("ids")).limit(2 * documents).toArrow()
    samples = sorted(x.astype("<u4").tobytes() for c in pieces["ids"].chunks for x in id_arrays(c) if len(x))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@functools.lru_cache(2)
def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    Each document is its ids and ``end_id``; null text counts as empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    content = train_dictionary(docs, tokenizer_file)
    digest = hashlib.sha256(content).hexdigest()
    (spark.createDataFrame([(digest, content)], "dictionary_sha256 string, content binary").coalesce(1)
     .write.parquet(f"{path}/dictionary"))

    def blocks(batches):
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(content))
        shard, block, before, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def finish():
            ids, counts, frames = zip(*held)
            ends = np.cumsum([len(f) for f in frames])
            row = {"first_id": ids[0], "last_id": ids[-1], "shard": shard, "block": block, "tokens_before": before,
                   "tokens": sum(counts), "dictionary_sha256": digest, "doc_ids": ids, "n_tokens": counts,
                   "offsets": np.r_[0, ends[:-1]].tolist(), "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            tokens, offsets = encoder(tokenizer_file).encode(batch["text"])
            for doc, a, b in zip(batch["doc_id"].to_pylist(), offsets, offsets[1:]):
                frame = compressor.compress(np.r_[tokens[a:b], end_id].astype("<u4").tobytes())
                held.append((doc, int(b - a) + 1, frame))
                size += len(frame)
                if size >= BLOCK_BYTES or len(held) >= _BLOCK_DOCUMENTS:
                    yield finish()
                    block, before, held, size = block + 1, before + sum(n for _, n, _ in held), [], 0
        if held:
            yield finish()

    many = pa.list_(pa.int64())
    schema = pa.schema([("first_id", pa.int64()), ("last_id", pa.int64()), ("shard", pa.int32()), ("block", pa.int32()),
                        ("tokens_before", pa.int64()), ("tokens", pa.int64()), ("dictionary_sha256", pa.string()),
                        ("doc_ids", many), ("n_tokens", many), ("offsets", many), ("payload", pa.binary())])
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, _BLOCKS)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """``doc_id, start, ids`` of the documents in ``path``, or only of those from ``first_id`` to ``last_id``.

    ``start`` counts the ids of all documents before it. Only blocks that hold wanted documents are
    read, and only wanted documents are decompressed.
    """
    files = spark.read.parquet(f"{path}/blocks")
    digest, content = spark.read.parquet(f"{path}/dictionary").first()
    # One row for each task that wrote: few enough for one window and for every reader.
    shards = files.groupBy("shard").agg(F.sum("tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    low, high = first_id, last_id
    if low is not None:
        files = files.where(F.col("last_id") >= low)
    if high is not None:
        files = files.where(F.col("first_id") <= high)
    files = files.join(F.broadcast(shards), "shard").select(
        "dictionary_sha256", (F.col("shard_start") + F.col("tokens_before")).alias("start"), "doc_ids", "n_tokens", "offsets", "payload")

    def documents(batches):
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch[name][row].as_py() for name in batch.schema.names}
                if own["dictionary_sha256"] != digest:
                    raise ValueError(f"{path}: a block needs dictionary {own['dictionary_sha256']}, found {digest}")
                starts = own["start"] + np.cumsum([0, *own["n_tokens"][:-1]])
                edges = [*own["offsets"], len(own["payload"])]
                wanted = [i for i, d in enumerate(own["doc_ids"])
                          if (low is None or d is not None and d >= low) and (high is None or d is not None and d <= high)]
                ids = [np.frombuffer(reader.decompress(own["payload"][edges[i]:edges[i + 1]]), "<u4") for i in wanted]
                ends = np.r_[0, np.cumsum([len(x) for x in ids])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own["doc_ids"][i] for i in wanted], pa.int64()), pa.array(starts[wanted], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)))],
                    ["doc_id", "start", "ids"])
    return files.mapInArrow(documents, "doc_id bigint, start bigint, ids array<int>")
