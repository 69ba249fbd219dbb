"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmetry.llm.exact_search import exact_search
from cellmetry.llm.neighbours import neighbours, visited


@pytest.fixture(scope="module")
def table(spark):
    chance = np.random.default_rng(1)
    points = chance.normal(size=(400, 8)).astype(np.float32)
    points[50:90] = points[0]  # many ties
    rows = [(k, x.tolist(), 1.0) for k, x in enumerate(points)]
    odd = [(400, None, 1.0), (401, [None] * 8, 1.0), (402, [float("nan")] * 8, 1.0), (403, [float("inf")] * 8, 1.0), (404, [1.0], 1.0), (405, [], 1.0), (None, [1.0] * 8, 1.0)]
    return points.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, vector double")


def best(points, query, most):
    score = points @ points[query]
    order = [k for k in np.lexsort((np.arange(len(points)), -score)) if k != query]
    return order[:most]


def test_exact_search(table):
    points, frame = table
    got = exact_search(frame, F.col("vec_id") % 100 == 0, most=7).toPandas()
    whole = np.floor(1024 * points)
    assert sorted(set(got.query_id)) == [0, 100, 200, 300]
    for query, rows in got.sort_values("rank").groupby("query_id"):
        assert rows.vec_id.tolist() == best(whole, query, 7)
        assert rows.score.tolist() == (whole[rows.vec_id] @ whole[query]).tolist()


def test_neighbours(table):
    points, frame = table
    got = neighbours(frame, F.col("vec_id") % 20 == 0, most=10).toPandas()
    hits = [len(set(rows.vec_id) & set(best(points, query, 10))) for query, rows in got.groupby("query_id")]
    assert len(hits) == 20 and np.mean(hits) >= 9
    assert np.allclose(got.score, (points[got.query_id] * points[got.vec_id]).sum(1))
    everything = neighbours(frame, F.col("vec_id") == 0, most=5, share=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in everything] == best(points, 0, 5)


def test_neighbours_of_differing_lengths(spark):
    chance = np.random.default_rng(3)
    points = chance.normal(size=(1500, 8)) * np.exp(chance.normal(size=(1500, 1)))
    frame = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(points)], "vec_id long, embedding array<double>")
    got = neighbours(frame, F.col("vec_id") % 50 == 0, most=10).toPandas()
    assert np.mean([len(set(rows.vec_id) & set(best(points, query, 10))) for query, rows in got.groupby("query_id")]) >= 9


def test_small_tables_give_all_that_is_asked_for(table):
    points, frame = table
    got = neighbours(frame.filter("vec_id < 24"), F.lit(True), most=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in got] == [20] * 24


def test_empty_tables(table):
    none = table[1].limit(0)
    assert exact_search(none, F.lit(True)).count() == 0
    assert neighbours(none, F.lit(True)).count() == 0


def test_cells_come_by_rising_distance():
    first, second = np.array([3.0, 1.0]), np.array([0.5, 0.0, 9.0])
    assert visited(first, second, np.ones((2, 3)), 6) == [(1, 1), (1, 0), (0, 1), (0, 0), (1, 2), (0, 2)]
