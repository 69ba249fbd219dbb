"""Long readings to the wide, aligned frame.

The four sensors tick on their own clocks, so the wide frame's grid is the
union of a run's timestamps and most cells start empty. ``pivot_channels``
builds the grid; the ``align_*`` operators fill it by different rules:

* ``align_hold`` (default): keep measured values, hold the last one, and
  back-fill only the leading gap with the channel's first value.
* ``forward_fill_channels`` / ``first_value_fill`` / ``blend_fills``: the two
  fills that ``align_hold`` combines, and the older blended rule that
  averages them (it changes measured values and halves position steps; kept
  to reproduce earlier published numbers).
* ``align_nearest`` / ``align_backward_tolerance`` / ``align_linear``: as-of
  lookups and interpolation between the neighbouring observations.

Every fill is a segmented scan (:mod:`cellmetry.operators.scan`), so a run
with many hours of data is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.functions.labels import channel_name
from cellmetry.operators.scan import SEG, cluster_by_segment, neighbours
from cellmetry.spec import SensorSpec

KEYS = ["run_uuid"]
TS = "ts"


def channel_label(df: DataFrame, out: str = "channel") -> DataFrame:
    """Add ``<field>_<robot>`` channel names (null when field is null)."""
    return df.withColumn(out, channel_name("field", "robot_id"))


def pivot_channels(long: DataFrame, spec: SensorSpec, keep_segment: bool = False, cluster: bool = True) -> DataFrame:
    """One row per ``(run_uuid, ts)``, one column per declared channel.

    A cell is the largest non-null value of that channel's readings at that
    run and time, null if none. The declared channel list fixes the columns
    (no discovery job, absent channels still get a column). Rows are
    clustered by ``(run, segment)`` first, so the aggregation and every
    later segmented scan share this one exchange; pass ``cluster=False``
    when the input already carries that clustering (and its segment column).
    """
    d = long.select("run_uuid", "ts", "robot_id", "field", "value", *([SEG] if SEG in long.columns else []))
    d = cluster_by_segment(d, KEYS, TS, spec.segment_ms) if cluster else d
    aggs = []
    for ch in sorted(spec.channels, key=lambda c: c.channel):
        hit = (F.col("field") == ch.field) & (F.col("robot_id") == ch.robot_id)
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(ch.channel))
    grid = d.groupBy("run_uuid", SEG, "ts").agg(*aggs)
    cols = ["run_uuid", "ts", *spec.channel_names]
    return grid.select(*cols, SEG) if keep_segment else grid.select(*cols)


def _wide(df: DataFrame, spec: SensorSpec, cols: Sequence[str] | None) -> list[str]:
    return list(cols) if cols is not None else [c for c in spec.channel_names if c in df.columns]


def _fill(df: DataFrame, spec: SensorSpec, cols, rule, want_next: bool = False) -> DataFrame:
    cols = _wide(df, spec, cols)
    n = neighbours(df, KEYS, TS, cols, spec.segment_ms, want_next=want_next)
    keep = [c for c in df.columns if c not in cols and c != SEG]
    out = n.select(*keep, *[rule(c).alias(c) for c in cols], *([SEG] if SEG in df.columns else []))
    return out.select(*[c for c in df.columns])


def forward_fill_channels(wide: DataFrame, spec: SensorSpec, cols=None) -> DataFrame:
    """Each cell: the channel's latest measured value at or before its ts."""
    return _fill(wide, spec, cols, lambda c: F.col(f"_prev_{c}.v"))


def first_value_fill(wide: DataFrame, spec: SensorSpec, cols=None) -> DataFrame:
    """Each cell, measured or not: the run's first measured value of the channel."""
    return _fill(wide, spec, cols, lambda c: F.col(f"_first_{c}"))


def align_hold(wide: DataFrame, spec: SensorSpec, cols=None) -> DataFrame:
    """Keep measured values, hold the last one, back-fill the leading gap."""
    return _fill(wide, spec, cols, lambda c: F.coalesce(F.col(f"_prev_{c}.v"), F.col(f"_first_{c}")))


def blend_fills(wide: DataFrame, spec: SensorSpec, cols=None) -> DataFrame:
    """Mean of the held value and the run's first value (first alone if no held value)."""

    def rule(c: str) -> Column:
        h, first = F.col(f"_prev_{c}.v"), F.col(f"_first_{c}")
        return F.when(h.isNull(), first).otherwise((h + first) / F.lit(2.0))

    return _fill(wide, spec, cols, rule)


def align_nearest(wide: DataFrame, spec: SensorSpec, cols=None) -> DataFrame:
    """Each cell: the channel's measurement nearest in time; ties go earlier."""
    return align_asof(wide, spec, "nearest", None, cols)


def align_asof(
    wide: DataFrame,
    spec: SensorSpec,
    direction: str = "backward",
    tolerance_ms: int | None = None,
    cols=None,
) -> DataFrame:
    """As-of alignment of every channel.

    ``backward`` takes the latest measurement at or before the row's time,
    ``forward`` the earliest at or after it, ``nearest`` the closer of the
    two (ties go to the earlier). With ``tolerance_ms`` a measurement further
    away than that leaves the cell null. Measured cells keep their value.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown direction {direction!r}")
    ts = F.col(TS)

    def within(obs: Column, gap: Column) -> Column:
        if tolerance_ms is None:
            return obs["v"]
        return F.when(gap <= F.lit(int(tolerance_ms)), obs["v"])

    def rule(c: str) -> Column:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        back = within(p, ts - p["t"])
        ahead = within(n, n["t"] - ts)
        if direction == "backward":
            return back
        if direction == "forward":
            return ahead
        prefer_back = p.isNotNull() & (n.isNull() | ((ts - p["t"]) <= (n["t"] - ts)))
        return F.when(prefer_back, back).otherwise(ahead)

    return _fill(wide, spec, cols, rule, want_next=direction != "backward")


def align_backward_tolerance(wide: DataFrame, spec: SensorSpec, tolerance_ms: int = 50, cols=None) -> DataFrame:
    """Each cell: the latest measurement at or before its ts, if at most ``tolerance_ms`` old."""
    return align_asof(wide, spec, "backward", tolerance_ms, cols)


def align_linear(wide: DataFrame, spec: SensorSpec, cols=None) -> DataFrame:
    """Linear interpolation in time between neighbouring measurements; edges held."""

    def rule(c: str) -> Column:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        ts = F.col(TS)
        interp = p["v"] + (n["v"] - p["v"]) * (ts - p["t"]) / (n["t"] - p["t"])
        return (
            F.when(p.isNull(), n["v"])
            .when(n.isNull(), p["v"])
            .when(p["t"] == ts, p["v"])
            .otherwise(interp)
        )

    return _fill(wide, spec, cols, rule, want_next=True)


def union_frames(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every row of both frames, columns matched by name, duplicates kept."""
    return a.unionByName(b)


def order_by_time(wide: DataFrame) -> DataFrame:
    """Rows sorted by run, then time (a total order: the pair is unique)."""
    return wide.orderBy("run_uuid", "ts")
