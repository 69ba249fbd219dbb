"""One run, robot 1, worked by hand (positions in mm, forces in N, 1 s steps).

The run id and readings are made up for the test.
"""

import math

import pytest

from cellmetry.operators import align, clean, features, summary
from cellmetry.spec import SensorSpec
from tests.util import by_key, iso, readings

RUN = 8910095844186657261
# Three tiny segments (1.5 s) so every carry crosses segment boundaries.
SPEC = SensorSpec(segment_ms=1500)


@pytest.fixture(scope="module")
def grid(spark):
    rows = []
    for ms, x, y, z in [(1000, 10, 20, 30), (2000, 13, 24, 30), (4000, 15, 27, 36)]:
        for f, v in (("x", x), ("y", y), ("z", z)):
            rows.append((iso(ms), float(v), f, 1, RUN, "encoder"))
    for ms, fx, fy, fz in [(0, 2, 3, 6), (3000, 4, 4, 7)]:
        for f, v in (("fx", fx), ("fy", fy), ("fz", fz)):
            rows.append((iso(ms), float(v), f, 1, RUN, "load_cell"))
    unfilled = clean.unfilled_readings(readings(spark, rows), SPEC)
    return align.pivot_channels(unfilled, SPEC)


def column(df, name):
    rows = by_key(df)
    return [rows[k][name] for k in sorted(rows)]


def close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-6))
               for x, y in zip(a, b, strict=True))


def test_fills(grid):
    assert column(align.forward_fill_channels(grid, SPEC), "x_1") == [None, 10, 13, 13, 15]
    assert column(align.first_value_fill(grid, SPEC), "x_1") == [10] * 5
    assert column(align.align_hold(grid, SPEC), "x_1") == [10, 10, 13, 13, 15]
    assert column(align.blend_fills(grid, SPEC), "x_1") == [10, 10, 11.5, 11.5, 12.5]
    assert column(align.align_nearest(grid, SPEC), "x_1") == [10, 10, 13, 13, 15]
    assert column(align.align_nearest(grid, SPEC), "fx_1") == [2, 2, 4, 4, 4]
    assert close(column(align.align_linear(grid, SPEC), "x_1"), [10, 10, 13, 14, 15])
    assert close(column(align.align_linear(grid, SPEC), "fx_1"), [2, 2.666667, 3.333333, 4, 4])


def test_kinematics_on_hold(grid):
    hold = align.align_hold(grid, SPEC)
    feats = features.positional_features(hold, SPEC)
    assert column(feats, "vx_1") == [None, 0, 3, 0, 2]
    assert column(feats, "ax_1") == [None, None, 3, -3, 2]
    assert close(column(features.total_velocity(feats, SPEC), "v1_total"), [None, 0, 5, 0, 7])
    assert close(column(features.total_acceleration(feats, SPEC), "a1_total"), [None, None, 5, 5, 7])
    assert close(column(features.total_force(hold, SPEC), "f1_total"), [7, 7, 7, 9, 9])


def test_blend_force_and_distances(grid):
    blend = align.blend_fills(grid, SPEC)
    assert close(column(features.total_force(blend, SPEC), "f1_total"), [7, 7, 7, 7.968689, 7.968689])
    dist = {r["robot_id"]: r["distance"] for r in summary.total_distance(align.align_hold(grid, SPEC), SPEC).collect()}
    assert math.isclose(dist[1], 12.0) and dist[2] is None
    for aligned in (align.align_nearest(grid, SPEC), align.align_linear(grid, SPEC)):
        d = {r["robot_id"]: r["distance"] for r in summary.total_distance(aligned, SPEC).collect()}
        assert math.isclose(d[1], 12.0)
    blended = {r["robot_id"]: r["distance"] for r in summary.total_distance(blend, SPEC).collect()}
    assert math.isclose(blended[1], 6.0)


def test_backward_tolerance(grid):
    out = column(align.align_backward_tolerance(grid, SPEC, tolerance_ms=1000), "x_1")
    assert out == [None, 10, 13, 13, 15]
    out = column(align.align_backward_tolerance(grid, SPEC, tolerance_ms=50), "fx_1")
    assert out == [2, None, None, 4, None]


def test_asof_directions_and_tolerance(grid):
    assert column(align.align_asof(grid, SPEC, "forward"), "x_1") == [10, 10, 13, 15, 15]
    assert column(align.align_asof(grid, SPEC, "backward"), "x_1") == [None, 10, 13, 13, 15]
    assert column(align.align_asof(grid, SPEC, "nearest", tolerance_ms=500), "fx_1") == [2, None, None, 4, None]
    assert column(align.align_asof(grid, SPEC, "nearest", tolerance_ms=1000), "fx_1") == [2, 2, 4, 4, 4]
