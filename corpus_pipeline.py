"""From raw documents to packed training sequences, in stages that each read what the one before kept.

Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import language, packing
from candela.llm.near_copies import near_copy_groups
from candela.llm.queries import read, tokenizer_file
from candela.llm.repeats import remove_repeats
from candela.plans.store import release, stage


# Ids of dropped documents that are sent to every task, 32 MB of them, so that no text is shuffled for the few that go.
BROADCAST_IDS = 4_000_000


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labelled ones."""
    model = language.train(docs.select("doc_id", "text", "lang"))
    return docs.where(~language.identify(F.col("text"), model)["rejected"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies."""
    copies = near_copy_groups(docs).where("component_id != doc_id").select("doc_id")
    if copies.count() <= BROADCAST_IDS:
        copies = F.broadcast(copies)
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", in_known_language),
    ("n-gram Jaccard join", one_of_near_copies),
    ("substring dedup", without_repeats),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored and read again."""
    docs, stored = read(spark, sf_dir, "documents"), None
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
        release(stored)
        stored = docs
    return docs
