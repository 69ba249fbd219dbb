"""Exact top-k search by inner product, term at a time.

Vectors become whole numbers. A block of them is held as postings: for each dimension the rows
where it isn't 0, with their weights. A query's own nonzero dimensions are taken one after the
other, each scattering its weighted postings into one dense array of scores. The highest scores
of every block are selected by partition and merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.llm import vectors
from cellmetry.llm.stored import stored


def exact_search(table: DataFrame, queries: Column, vector: str = "embedding", most: int = 10, scale: int = 1024) -> DataFrame:
    """The `most` highest scores of each query against all other rows.

    `table` has vec_id and a column of vectors, whose components x count as floor(scale * x).
    `queries` says which rows are queries. Returns query_id, rank (from 1), vec_id and score (long),
    of equal scores the smaller vec_id first. Rows without an id or with a null vector, or one that
    holds a null or non-finite component, take no part. Other columns aren't read.
    """
    rows = vectors.usable(table, vector).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    rows = stored(rows.withColumn("asked", F.coalesce(queries, F.lit(False))))
    many, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    parts, groups = max(1, -(-many // vectors.ENTRIES)), max(1, -(-asked // vectors.QUERIES))
    entries = rows.select("vec_id", "vector", vectors.dealt("vec_id", parts).alias("part"), vectors.each(groups).alias("group"))
    wanted = rows.filter("asked").select("vec_id", "vector", vectors.each(parts).alias("part"), vectors.dealt("vec_id", groups).alias("group"))

    def search(key: tuple, entry: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        if entry.empty or query.empty:
            return vectors.frame([], np.int64)
        ids, terms = entry["vec_id"].to_numpy(), np.stack(entry["vector"]).T
        postings = [(at := np.flatnonzero(weights), weights[at]) for weights in terms]
        found = []
        for own, asks in zip(query["vec_id"], query["vector"]):
            score = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(asks):
                at, weights = postings[term]
                score[at] += asks[term] * weights
            found.append((own, *vectors.best(score, ids, own, most)))
        return vectors.frame(found, np.int64)

    keys = ("part", "group")
    found = entries.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    return vectors.ranked(found, most)
