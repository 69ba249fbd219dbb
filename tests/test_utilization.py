"""Busy, overlapping and idle time per day, against a count of every 100 ms of the day."""

import random

from cellmetry.operators.summary import DAY_MS, robot_utilization
from cellmetry.plans.pipeline import load_spec

SCHEMA = "run_uuid long, robot_id long, run_starttime long, run_endtime long"


def plain(runs, robot, day):
    step = 100
    depth = [0] * (DAY_MS // step)
    for _, r, start, end in runs:
        if r == robot:
            for k in range(max(start - day * DAY_MS, 0) // step, min(end - day * DAY_MS, DAY_MS) // step):
                depth[k] += 1
    idle = longest = 0
    for d in depth:
        idle = 0 if d else idle + 1
        longest = max(longest, idle)
    return tuple(n * step / 1000 for n in (sum(d > 0 for d in depth), sum(d > 1 for d in depth), longest))


def test_utilization(spark, data_dir):
    spec = load_spec(spark, f"{data_dir}/sf0.001")
    rng = random.Random(5)
    first = 20_000 * DAY_MS
    runs = []
    for k in range(60):
        start = first + rng.randrange(3 * DAY_MS // 100) * 100
        runs.append((k, 1, start, start + rng.choice([0, 100, 50_000, 3_600_000, 9_000_000])))
    runs += [(70, 1, first + DAY_MS, first + DAY_MS), (71, 2, first + DAY_MS - 1000, first + 2 * DAY_MS), (72, 2, first + 5 * DAY_MS, first + 5 * DAY_MS)]
    runs += [(73, 1, first + 4 * DAY_MS + 100, first + 4 * DAY_MS + 200), (74, 1, first + 4 * DAY_MS + 200, first + 4 * DAY_MS + 300)]
    got = {(r.robot_id, r.date): tuple(r)[2:] for r in robot_utilization(spark.createDataFrame(runs, SCHEMA), spec).collect()}
    days = [f"2024-10-{4 + k:02d}" for k in range(6)]
    assert got == {(robot, name): plain(runs, robot, 20_000 + k) for robot in (1, 2) for k, name in enumerate(days)}
    assert robot_utilization(spark.createDataFrame([], SCHEMA), spec).collect() == []
