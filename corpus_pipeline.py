"""A training corpus from raw documents: toxic and poor texts go, repeats go, the rest is packed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellmetry.llm import packing, passages, quality, simhash, toxicity
from cellmetry.llm.queries import SEQUENCE, table, tokenizer
from cellmetry.llm.stored import shared_folder


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, root, "labels")))


def of_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is good enough."""
    return quality.keep_good(docs, quality.train(docs, table(spark, root, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, words=4, distance=4)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one has as well."""
    return passages.remove_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in sequences for training."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), SEQUENCE)


#: Each stage takes the session, the documents that the one before kept, and the folder of tables.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("quality", of_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents; each writes a table that the next one reads."""
    docs, folder = table(spark, root, "documents"), shared_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(path := f"{folder}/stage-{number}")
        docs = spark.read.parquet(path)
    return docs
