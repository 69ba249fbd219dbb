"""Labelled documents for the classifiers, and which of them are held out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are not learned from, so that a sample's size is bounded.
LONGEST = 20_000


def held_out(column: str) -> Column:
    """Whether a document is kept from learning: one in five, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """`text` and `label` of all documents in `known` (doc_id, label) that aren't held out, dealt out by doc_id.

    Rows without an id or a text are left out; of rows that share an id, one is taken.
    """
    # Learning takes far longer than the texts' bytes suggest, so no tasks are joined here.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select("doc_id", "text").filter(~held_out("doc_id") & F.col("text").isNotNull())
    # Dealt out before the labels join them, texts move only once.
    found = own.repartition(tasks, "doc_id").join(known, "doc_id").groupBy("doc_id")
    return found.agg(F.min("text").alias("text"), F.min("label").alias("label")).select("text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """`text` and `label` (0 or 1) of documents that aren't held out, in a fixed random order.

    At most `rows` of each class, and none of over LONGEST characters. Rows without an id, a text
    or a label are left out; of rows that share an id, one is taken.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).filter(~held_out("doc_id") & F.col("label").isin(0, 1))
    order = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("label") == k).orderBy(order, "doc_id").limit(rows) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))
    found = docs.select("doc_id", "text").join(chosen, "doc_id").filter(F.length("text") <= LONGEST)
    return found.toPandas().drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)[["text", "label"]]
