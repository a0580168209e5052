"""Each operator over the tables of a data folder, with production settings.

A function takes ``(spark, data_dir)``; tokenizer files are found in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import language, packing, token_files, tokens
from candela.llm.importance import resample
from candela.llm.near_copies import near_copy_groups
from candela.llm.pages import extract_pages
from candela.llm.repeats import remove_repeats
from candela.llm.repetition import judge_repetition
from candela.llm.vectors import near_vectors
from candela.llm.words import in_small_batches
from candela.session import new_scratch_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    ids = read(spark, data_dir, "documents").select("doc_id", tokens.encode_text(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(tokens.decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and give each document's place and checksum."""
    path = new_scratch_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), tokens.ids_crc32(F.col("ids")).alias("ids_crc32"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies."""
    return near_copy_groups(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(read(spark, data_dir, "pages"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label."""
    return near_vectors(read(spark, data_dir, "embeddings"))


def repetitive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it is worth keeping."""
    return judge_repetition(read(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to follow the benchmark texts; the others have no rank."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
