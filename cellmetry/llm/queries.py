"""The operators over the tables of a folder, with the parameters used in production.

Each function takes the session and a folder that holds the Parquet tables `documents`, `labels`,
`embeddings` and `pages`. Tokenizer files are in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmetry.llm import bpe, exact_search, licenses, neighbours, packing, quality, simhash, token_counts, toxicity, warc

#: Tokens of a packed sequence.
SEQUENCE = 2048


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, most=20)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, root, "documents")
    return quality.score_quality(docs, quality.train(docs, table(spark, root, "labels")))


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest whole-number products of every hundredth vector with all others."""
    return exact_search.exact_search(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, most=10, scale=1024)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    coded = bpe.encode_decode(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))
    kind = coded.schema["doc_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column(1)]
            columns = [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([sha256(x.tobytes()).hexdigest() for x in ids], pa.string())]
            columns.append(pa.array([sha256(x.as_py().encode()).hexdigest() for x in batch.column(2)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return coded.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), limit=512)


def stated_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents state."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"), words=4, distance=4)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), SEQUENCE)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, table(spark, root, "labels")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, as read back from the archives that it was written to."""
    return warc.archived(table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
