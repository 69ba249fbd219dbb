"""Approximate nearest neighbours by an inverted multi-index.

The halves of every vector are quantised apart, each to one of a few centroids, so that a pair
of centroids names a cell. A query visits cells by the summed distance of its halves to the
pair: a heap yields the pairs in that order, without sorting them all, until the cells visited
hold enough vectors. These are then ranked by their true inner products.

Nearness is the inner product, but cells are visited by distance. So each half gets one more
component that gives all halves the same length; a query's is zero. Then the nearest points are
those of the largest inner product, whatever the vectors' lengths.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.llm import vectors
from cellmetry.llm.stored import stored

#: Centroids for each half, vectors they are learned from at most, and rounds of learning.
CENTROIDS, SAMPLE, ROUNDS = 16, 20_000, 10
#: Share of all vectors that the visited cells hold at least, though never fewer than are asked for. Lower it where vectors lie in clusters.
SHARE = 0.7


def centroids(points: np.ndarray, many: int, seed: int = 7) -> np.ndarray:
    """Centres of `many` clusters of the points, by k-means."""
    chance = np.random.default_rng(seed)
    centres = points[chance.choice(len(points), min(many, len(points)), replace=False)]
    for _ in range(ROUNDS):
        near = nearest(points, centres)
        for k in np.unique(near):
            centres[k] = points[near == k].mean(0)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the centre next to each point."""
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def levelled(side: np.ndarray, longest: float) -> np.ndarray:
    """Halves of vectors with one more component, which brings each to the length `longest`."""
    return np.column_stack([side, np.sqrt(np.maximum(longest**2 - (side**2).sum(1), 0))])


def visited(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Pairs of centroids by rising sum of their distances, until they hold `enough` vectors."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, out, total = [(first[one[0]] + second[two[0]], 0, 0)], [], 0
    while heap and total < enough:
        _, i, k = heapq.heappop(heap)
        out.append((int(one[i]), int(two[k])))
        total += held[one[i], two[k]]
        if k + 1 < len(two):
            heapq.heappush(heap, (first[one[i]] + second[two[k + 1]], i, k + 1))
        if k == 0 and i + 1 < len(one):
            heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
    return out


def neighbours(table: DataFrame, queries: Column, vector: str = "embedding", most: int = 20, share: float = SHARE) -> DataFrame:
    """The `most` nearest rows found for each query, by largest inner product, among all other rows.

    `table` has vec_id and a column of vectors; `queries` says which rows are queries. Returns
    query_id, rank (from 1), vec_id and score (double, the exact product of the original vectors),
    of equal scores the smaller vec_id first. Rows without an id or with a null or zero vector, or
    one that holds a null or non-finite component, take no part. Other columns aren't read.
    """
    rows = vectors.usable(table, vector).filter(F.exists("vector", lambda x: x != 0)).withColumn("asked", F.coalesce(queries, F.lit(False)))
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0d as score").limit(0)
    points = np.stack(sample["vector"])
    half = (points.shape[1] + 1) // 2
    squares = [F.aggregate(side, F.lit(0.0), lambda total, x: total + x * x) for side in (F.slice("vector", 1, half), F.slice("vector", half + 1, max(1, points.shape[1] - half)))]
    longest = [x**0.5 for x in rows.agg(*map(F.max, squares)).first()]
    books = [centroids(levelled(side, top), CENTROIDS) for side, top in zip((points[:, :half], points[:, half:]), longest)]

    @F.pandas_udf("struct<first int, second int>")
    def cell(vector: pd.Series) -> pd.DataFrame:
        own = np.stack(vector)
        sides = zip((own[:, :half], own[:, half:]), longest, books)
        return pd.DataFrame(dict(zip(("first", "second"), (nearest(levelled(side, top), book) for side, top, book in sides)))).astype("int32")

    rows = stored(rows.withColumn("cell", cell("vector")).select("vec_id", "vector", "asked", "cell.*"))
    counts = rows.groupBy("first", "second").agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).toPandas()  # a row for each cell
    held = np.zeros((len(books[0]), len(books[1])), np.int64)
    held[counts["first"], counts["second"]] = counts["n"]
    enough, groups = max(share * held.sum(), most + 1), max(1, -(-int(counts["asked"].sum()) // vectors.QUERIES))
    parts = np.maximum(1, -(-held.sum(1) // vectors.ENTRIES))
    parts_of = F.element_at(F.array(*map(F.lit, parts.tolist())), F.col("first") + 1)

    @F.pandas_udf("array<struct<first int, seconds array<int>>>")
    def plan(vector: pd.Series) -> pd.Series:
        own = np.stack(vector)
        far = [(book**2).sum(1) - 2 * side @ book[:, :-1].T for side, book in zip((own[:, :half], own[:, half:]), books)]
        out = []
        for one, two in zip(*far):
            cells: dict[int, list[int]] = {}
            for i, k in visited(one, two, held, enough):
                cells.setdefault(i, []).append(k)
            out.append([{"first": i, "seconds": k} for i, k in cells.items()])
        return pd.Series(out)

    entries = rows.select("vec_id", "vector", "first", "second", vectors.dealt("vec_id", parts_of).alias("part"), vectors.each(groups).alias("group"))
    wanted = rows.filter("asked").select("vec_id", "vector", F.inline(plan("vector")))
    wanted = wanted.select("*", vectors.dealt("vec_id", groups).alias("group"), vectors.each(parts_of).alias("part"))

    def rank(key: tuple, entry: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        if entry.empty or query.empty:
            return vectors.frame([], np.float64)
        entry = entry.sort_values("second", ignore_index=True)
        ids, own = entry["vec_id"].to_numpy(), np.stack(entry["vector"])
        bounds = np.searchsorted(entry["second"], np.arange(len(books[1]) + 1))
        found = []
        for who, asks, seconds in zip(query["vec_id"], query["vector"], query["seconds"]):
            at = np.concatenate([np.arange(bounds[k], bounds[k + 1]) for k in seconds])
            found.append((who, *vectors.best(np.einsum("ed,d->e", own[at], asks), ids[at], who, most)))
        return vectors.frame(found, np.float64)

    keys = ("first", "part", "group")
    found = entries.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
    return vectors.ranked(found, most)
