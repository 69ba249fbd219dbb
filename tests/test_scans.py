"""Segmented scans against brute force on random data with tiny segments."""

import random

import pytest

from cellmetry.operators import scan


def brute_ffill(rows):
    out = []
    for r in rows:
        k, t, v = r
        if v is not None:
            out.append((k, t, v))
            continue
        cands = [(t2, v2) for k2, t2, v2 in rows if k2 == k and t2 <= t and v2 is not None]
        if cands:
            best_t = max(t2 for t2, _ in cands)
            out.append((k, t, max(v2 for t2, v2 in cands if t2 == best_t)))
        else:
            out.append((k, t, None))
    return sorted(out, key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fill_forward_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(300):
        k = rnd.randint(1, 3)
        t = rnd.randint(0, 60) * 10
        v = None if rnd.random() < 0.5 else float(rnd.randint(0, 5))
        rows.append((k, t, v))
    df = spark.createDataFrame(rows, "k long, ts long, value double").distinct()
    rows = [tuple(r) for r in df.collect()]
    df = df.withColumn("tie", df["value"])
    out = scan.fill_forward(df, ["k"], "ts", ["value"], segment_ms=rnd.choice([7, 30, 70]), tie="tie")
    got = sorted(((r["k"], r["ts"], r["value"]) for r in out.collect()), key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))
    assert got == brute_ffill(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_neighbours_and_previous_rows(spark, seed):
    rnd = random.Random(seed)
    rows = {}
    for _ in range(200):
        k, t = rnd.randint(1, 2), rnd.randint(0, 500)
        rows[(k, t)] = None if rnd.random() < 0.7 else float(rnd.randint(0, 9))
    data = [(k, t, v) for (k, t), v in rows.items()]
    df = spark.createDataFrame(data, "k long, ts long, c double")
    seg = rnd.choice([5, 13, 50])
    n = scan.neighbours(df, ["k"], "ts", ["c"], seg, want_next=True).collect()
    p = scan.previous_rows(df, ["k"], "ts", ["c"], seg, depth=2).collect()
    prev = {(r["k"], r["ts"]): r for r in p}
    for r in n:
        k, t = r["k"], r["ts"]
        obs = sorted((t2, v) for (k2, t2), v in rows.items() if k2 == k and v is not None)
        before = [o for o in obs if o[0] <= t]
        after = [o for o in obs if o[0] >= t]
        assert (tuple(r["_prev_c"]) if r["_prev_c"] else None) == (before[-1] if before else None)
        assert (tuple(r["_next_c"]) if r["_next_c"] else None) == (after[0] if after else None)
        assert r["_first_c"] == (obs[0][1] if obs else None)
        times = sorted(t2 for (k2, t2) in rows if k2 == k and t2 < t)
        q = prev[(k, t)]
        assert q["_p1_ts"] == (times[-1] if times else None)
        assert q["_p2_ts"] == (times[-2] if len(times) > 1 else None)
        assert q["_p1_c"] == (rows[(k, times[-1])] if times else None)
        assert q["_p2_c"] == (rows[(k, times[-2])] if len(times) > 1 else None)


def test_row_ids_are_distinct_and_repeatable(spark):
    from cellmetry.operators.clean import add_row_id

    df = spark.range(2000).selectExpr("id % 7 AS a", "id AS b")
    one = {(r["a"], r["b"]): r["id"] for r in add_row_id(df, ["a", "b"]).collect()}
    two = {(r["a"], r["b"]): r["id"] for r in add_row_id(df.repartition(5).orderBy("b"), ["a", "b"]).collect()}
    assert one == two
    assert len(set(one.values())) == len(one)


@pytest.mark.parametrize("seed", [7, 8])
def test_group_median_matches_sorting_even_with_a_coarse_sketch(spark, seed):
    from cellmetry.operators.quantile import group_median

    rnd = random.Random(seed)
    rows = []
    for g in range(4):
        n = rnd.choice([rnd.randint(1, 9), rnd.randint(10, 400), 5000])
        for _ in range(n):
            # Many ties and a few extreme values.
            v = rnd.choice([rnd.randint(0, 20), rnd.random() * 1e6, -rnd.random() * 1e-3])
            rows.append((g, float(v)))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g long, x double")
    got = {r["g"]: r["median"] for r in group_median(df, ["g"], "x", accuracy=100).collect()}
    for g in range(4):
        vals = sorted(x for k, x in rows if k == g and x is not None)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == pytest.approx(want, rel=1e-12, abs=0)
    assert 9 not in got


def test_discrete_median_matches_sorting(spark):
    from cellmetry.operators.quantile import discrete_median

    rnd = random.Random(11)
    rows = [(g, rnd.choice([10, 12, 13, 60, None])) for g in range(5) for _ in range(rnd.randint(1, 50))]
    df = spark.createDataFrame(rows, "g long, x long")
    got = {r["g"]: r["median"] for r in discrete_median(df, ["g"], "x").collect()}
    for g in range(5):
        vals = sorted(x for k, x in rows if k == g and x is not None)
        if not vals:
            assert g not in got
            continue
        n = len(vals)
        assert got[g] == (vals[(n - 1) // 2] + vals[n // 2]) / 2


def test_row_ids_within_groups_are_distinct_and_repeatable(spark):
    from cellmetry.operators.clean import add_row_id

    df = spark.range(1000).selectExpr("id % 7 AS a", "id AS b")
    # Two buckets for seven groups, so that groups share one.
    one, two = ({r.b: r.id for r in add_row_id(d, ["a", "b"], bucket_bits=1, groups=["a"]).collect()} for d in (df, df.repartition(5, "b")))
    assert one == two and len(set(one.values())) == 1000
