"""Kinematic features of the aligned wide frame.

Velocities and accelerations are backward differences along each run's
grid: ``v[i] = (p[i] - p[i-1]) / dt[i]`` and ``a[i] = (v[i] - v[i-1]) /
dt[i]`` with ``dt[i] = (ts[i] - ts[i-1]) / 1000`` seconds. Both need the
previous two grid rows, which come from one segmented scan
(:func:`cellmetry.operators.scan.previous_rows`); everything after that is
a single projection, so velocities, accelerations and all magnitudes are
produced together in one pass instead of one table per quantity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmetry.functions.numeric import magnitude
from cellmetry.operators.scan import SEG, carry_join, previous_rows
from cellmetry.spec import SensorSpec

KEYS = ["run_uuid"]
TS = "ts"


def _p1(c: str) -> Column:
    return F.col(f"_p1_{c}")


def _p2(c: str) -> Column:
    return F.col(f"_p2_{c}")


def _dt() -> Column:
    return (F.col(TS) - _p1(TS)) / F.lit(1000.0)


def _dt_prev() -> Column:
    return (_p1(TS) - _p2(TS)) / F.lit(1000.0)


def _velocity(c: str) -> Column:
    return (F.col(c) - _p1(c)) / _dt()


def _velocity_prev(c: str) -> Column:
    return (_p1(c) - _p2(c)) / _dt_prev()


def _acceleration(c: str) -> Column:
    return (_velocity(c) - _velocity_prev(c)) / _dt()


def _step(x: str, y: str, z: str) -> Column:
    dx, dy, dz = F.col(x) - _p1(x), F.col(y) - _p1(y), F.col(z) - _p1(z)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _with_history(wide: DataFrame, spec: SensorSpec, cols: Sequence[str], depth: int) -> DataFrame:
    return previous_rows(wide, KEYS, TS, cols, spec.segment_ms, depth=depth)


def _positions(wide: DataFrame, spec: SensorSpec) -> list[str]:
    return [c for c in spec.position_channels if c in wide.columns]


def _narrow(wide: DataFrame, cols: Sequence[str]) -> DataFrame:
    # Keep the segment column when present so the scan reuses its partitioning.
    return wide.select("run_uuid", "ts", *cols, *([SEG] if SEG in wide.columns else []))


def time_delta(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """Seconds since the previous grid row of the run (null on the first)."""
    h = _with_history(_narrow(wide, []), spec, [], depth=1)
    return h.select("run_uuid", "ts", _dt().alias("ts_delta"))


def velocity(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """Per-axis velocity ``v<channel>`` of every position channel, mm/s."""
    pos = _positions(wide, spec)
    h = _with_history(_narrow(wide, pos), spec, pos, depth=1)
    return h.select("run_uuid", "ts", *[_velocity(c).alias(f"v{c}") for c in pos])


def acceleration(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """Per-axis acceleration ``a<channel>`` from the latest two steps, mm/s^2."""
    pos = _positions(wide, spec)
    h = _with_history(_narrow(wide, pos), spec, pos, depth=2)
    return h.select("run_uuid", "ts", *[_acceleration(c).alias(f"a{c}") for c in pos])


def step_distance(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """Distance each robot's tool moved since the previous grid row, mm."""
    pos = _positions(wide, spec)
    h = _with_history(_narrow(wide, pos), spec, pos, depth=1)
    robots = spec.robots_with("position")
    return h.select(
        "run_uuid", "ts", *[_step(*spec.vector(r, "position")).alias(f"distance{r}_total") for r in robots]
    )


def distance_names(spec: SensorSpec) -> dict[int, str]:
    """Column of each robot's distance so far."""
    return {r: f"distance_{r}" for r in spec.robots_with("position")}


def distance_so_far(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """The frame plus ``distance_<robot>``, the mm that its tool has travelled in the run up to each row.

    Null while no step is defined. Each time segment sums up its own steps and adds
    those of the segments before it.
    """
    names, part = distance_names(spec), [*KEYS, SEG]
    h = _with_history(wide, spec, _positions(wide, spec), depth=1)
    steps = h.select(*wide.columns, *[c for c in [SEG] if c not in wide.columns], *[_step(*spec.vector(r, "position")).alias(n) for r, n in names.items()])
    before = Window.partitionBy(*KEYS).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = steps.groupBy(*part).agg(*[F.sum(n).alias(n) for n in names.values()])
    carry = carry.select(*part, *[F.sum(n).over(before).alias(f"_before_{n}") for n in names.values()])
    so_far = Window.partitionBy(*part).orderBy(TS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = steps.select(*[c for c in steps.columns if c not in names.values()], *[F.sum(n).over(so_far).alias(n) for n in names.values()])
    total = [F.coalesce(F.col(f"_before_{n}") + F.col(n), f"_before_{n}", n).alias(n) for n in names.values()]
    return carry_join(local, carry, part).select(*wide.columns, *total)


def positional_features(wide: DataFrame, spec: SensorSpec, keep_segment: bool = False) -> DataFrame:
    """The aligned frame plus per-axis velocities and accelerations."""
    pos = _positions(wide, spec)
    h = _with_history(wide, spec, pos, depth=2)
    base = [c for c in wide.columns if c != SEG or keep_segment]
    return h.select(
        *base,
        *[_velocity(c).alias(f"v{c}") for c in pos],
        *[_acceleration(c).alias(f"a{c}") for c in pos],
    )


def _vec(spec: SensorSpec, robot: int, quantity: str, prefix: str = "") -> tuple[str, str, str]:
    return tuple(f"{prefix}{c}" for c in spec.vector(robot, quantity))


def total_velocity(features: DataFrame, spec: SensorSpec) -> DataFrame:
    """Speed ``v<r>_total`` of each robot (norm of its velocity vector)."""
    robots = spec.robots_with("position")
    return features.select(
        "run_uuid", "ts", *[magnitude(*_vec(spec, r, "position", "v")).alias(f"v{r}_total") for r in robots]
    )


def total_acceleration(features: DataFrame, spec: SensorSpec) -> DataFrame:
    """Norm ``a<r>_total`` of each robot's acceleration vector."""
    robots = spec.robots_with("position")
    return features.select(
        "run_uuid", "ts", *[magnitude(*_vec(spec, r, "position", "a")).alias(f"a{r}_total") for r in robots]
    )


def total_force(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """Norm ``f<r>_total`` of each robot's measured force vector, N."""
    robots = spec.robots_with("force")
    return wide.select(
        "run_uuid", "ts", *[magnitude(*_vec(spec, r, "force")).alias(f"f{r}_total") for r in robots]
    )


def feature_table(features: DataFrame, spec: SensorSpec) -> DataFrame:
    """Channels, per-axis kinematics and every magnitude in one table.

    Adds ``v<r>, a<r>, f<r>`` to the positional features in one projection;
    no join between per-quantity tables is needed.
    """
    pos_robots = spec.robots_with("position")
    force_robots = spec.robots_with("force")
    base = [c for c in features.columns if c != SEG]
    return features.select(
        *base,
        *[magnitude(*_vec(spec, r, "position", "v")).alias(f"v{r}") for r in pos_robots],
        *[magnitude(*_vec(spec, r, "position", "a")).alias(f"a{r}") for r in pos_robots],
        *[magnitude(*_vec(spec, r, "force")).alias(f"f{r}") for r in force_robots],
    )


def kinematics(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """Speed and acceleration magnitude of each robot over any aligned frame."""
    pos = _positions(wide, spec)
    h = _with_history(_narrow(wide, pos), spec, pos, depth=2)
    robots = spec.robots_with("position")
    cols = []
    for r in robots:
        x, y, z = spec.vector(r, "position")
        cols.append(magnitude(_velocity(x), _velocity(y), _velocity(z)).alias(f"v{r}"))
    for r in robots:
        x, y, z = spec.vector(r, "position")
        cols.append(magnitude(_acceleration(x), _acceleration(y), _acceleration(z)).alias(f"a{r}"))
    return h.select("run_uuid", "ts", *cols)


def select_channels(df: DataFrame, spec: SensorSpec, quantity: str = "force") -> DataFrame:
    """Keep ``run_uuid, ts`` and one declared family of channel columns."""
    return df.select("run_uuid", "ts", *spec.channels_of(quantity))
