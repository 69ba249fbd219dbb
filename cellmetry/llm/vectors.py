"""What both vector searches share: usable vectors, blocks of a grid, and the final ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task at most, on average.
ENTRIES, QUERIES = 8192, 2048


def usable(table: DataFrame, vector: str) -> DataFrame:
    """`vec_id` and `vector` (array of double) of rows with an id and a finite vector.

    Vectors of another length than most take no part.
    """
    rows = table.select("vec_id", F.col(vector).cast("array<double>").alias("vector")).filter("vec_id is not null").filter(F.coalesce(F.size("vector") > 0, F.lit(False)) & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (sizes["size"] if sizes else 0))


def dealt(column: str, parts: int | Column) -> Column:
    """A part from 0 on for each row, by its id."""
    return F.pmod(F.xxhash64(column, F.lit(1)), parts).cast("int")


def each(parts: int | Column) -> Column:
    """One row for each part from 0 on."""
    return F.explode(F.sequence(F.lit(0), F.lit(parts) - 1 if isinstance(parts, int) else parts - 1))


def best(score: np.ndarray, ids: np.ndarray, own: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the highest scores but that of the id `own`; of equal ones the smaller ids."""
    other = np.flatnonzero(ids != own)
    score, ids = score[other], ids[other]
    if len(score) > most:
        at = np.flatnonzero(score >= np.partition(score, -most)[-most])
        score, ids = score[at], ids[at]
    order = np.lexsort((ids, -score))[:most]
    return ids[order], score[order]


def frame(found: list[tuple[int, np.ndarray, np.ndarray]], kind: type) -> pd.DataFrame:
    """Rows of query_id, vec_id and score from what `best` gave for each query."""
    size = [len(ids) for _, ids, _ in found]
    columns = [np.repeat(np.array([q for q, _, _ in found], np.int64), size)]
    columns += [np.concatenate([np.zeros(0, t), *(x[k] for x in found)]).astype(t) for k, t in ((1, np.int64), (2, kind))]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def ranked(found: DataFrame, most: int) -> DataFrame:
    """query_id, rank from 1, vec_id and score of each query's highest scores over all parts."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
