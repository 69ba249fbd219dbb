"""Per-run statistics and reports.

Everything here is a keyed aggregation (with Spark's map-side partial
aggregation, so a hot run costs a handful of partial rows per task rather
than a hot task) or a join of two such aggregates, whose size grows with
the number of runs, not readings. Per-robot columns become rows with an
``explode`` over a literal array, never a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmetry.functions.labels import channel_name, robot_from_label
from cellmetry.operators.features import _narrow, _p1, _step, _with_history
from cellmetry.operators.quantile import discrete_median
from cellmetry.operators.scan import SEG, cluster_by_segment, neighbours, previous_rows
from cellmetry.spec import SensorSpec

STREAM_KEY = ["run_uuid", "robot_id", "sensor_type"]
DAY_MS = 86_400_000


def _robot_rows(df: DataFrame, ids: list[str], per_robot: dict[int, dict[str, Column]]) -> DataFrame:
    """Explode per-robot columns into one row per robot (nulls kept)."""
    structs = [
        F.struct(F.lit(r).cast("long").alias("robot_id"), *[c.alias(n) for n, c in cols.items()])
        for r, cols in sorted(per_robot.items())
    ]
    return df.select(*ids, F.explode(F.array(*structs)).alias("_r")).select(*ids, "_r.*")


def runtime_stats(long: DataFrame) -> DataFrame:
    """First and last reading time per run and robot, and the runtime in seconds."""
    g = long.groupBy("run_uuid", "robot_id").agg(
        F.min("ts").alias("run_starttime"), F.max("ts").alias("run_endtime")
    )
    return g.select(
        "run_uuid",
        "robot_id",
        "run_starttime",
        "run_endtime",
        ((F.col("run_endtime") - F.col("run_starttime")) / F.lit(1000.0)).alias("total_runtime_s"),
    )


def distance_columns(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """One row per run: ``distance<r>_total``, each robot's summed step length."""
    pos = [c for c in spec.position_channels if c in wide.columns]
    h = _with_history(_narrow(wide, pos), spec, pos, depth=1)
    robots = spec.robots_with("position")
    return h.groupBy("run_uuid").agg(
        *[F.sum(_step(*spec.vector(r, "position"))).alias(f"distance{r}_total") for r in robots]
    )


def total_distance(wide: DataFrame, spec: SensorSpec) -> DataFrame:
    """Path length per run and declared robot (null when no step is defined)."""
    per_run = distance_columns(wide, spec)
    have = set(spec.robots_with("position"))
    per_robot = {
        r: {"distance": F.col(f"distance{r}_total") if r in have else F.lit(None).cast("double")}
        for r in spec.robots
    }
    return _robot_rows(per_run, ["run_uuid"], per_robot)


def unpivot_metrics(df: DataFrame, ids: list[str], cols: list[str]) -> DataFrame:
    """Metric columns to ``(ids, label, value)`` rows, keeping nulls."""
    return df.unpivot(ids, cols, "label", "value")


def metric_labels(robots: DataFrame) -> DataFrame:
    """Per-robot metric labels (``distance<r>_total`` and friends) with their robot."""
    names = [
        F.concat(F.lit(prefix), F.col("robot_id").cast("string"), F.lit("_total"))
        for prefix in ("distance", "v", "a", "f")
    ]
    labels = robots.select(F.explode(F.array(*names)).alias("label"))
    return extract_robot_id(labels)


def segment_sizes(long: DataFrame, lengths_s: Sequence[int]) -> DataFrame:
    """Rows per run and time segment for each segment length in seconds; empty segments have no row."""
    length = F.explode(F.array(*[F.lit(s).cast("long") for s in lengths_s]))
    start = F.col("ts") - F.pmod("ts", F.col("segment_s") * 1000)
    rows = long.select("run_uuid", "ts", length.alias("segment_s"))
    return rows.groupBy("segment_s", "run_uuid", start.alias("segment_start")).agg(F.count(F.lit(1)).alias("n_rows"))


def extract_robot_id(labels: DataFrame, col: str = "label") -> DataFrame:
    """Robot id embedded in a label: its first run of decimal digits."""
    return labels.select(col, robot_from_label(col).alias("robot_id"))


def list_robots(long: DataFrame) -> DataFrame:
    """Distinct robots present in the readings."""
    return long.select("robot_id").distinct()


def run_summary(runtime: DataFrame, distance: DataFrame) -> DataFrame:
    """Runtime statistics with each robot's path length (null when undefined)."""
    return runtime.join(distance, ["run_uuid", "robot_id"], "left").select(
        "run_uuid", "robot_id", "run_starttime", "run_endtime", "total_runtime_s", "distance"
    )


def run_summary_per_run(summary: DataFrame) -> DataFrame:
    """One row per run: earliest start, latest end, runtime, summed distance."""
    g = summary.groupBy("run_uuid").agg(
        F.min("run_starttime").alias("run_starttime"),
        F.max("run_endtime").alias("run_endtime"),
        F.sum("distance").alias("distance"),
    )
    return g.select(
        "run_uuid",
        "run_starttime",
        "run_endtime",
        ((F.col("run_endtime") - F.col("run_starttime")) / F.lit(1000.0)).alias("total_runtime_s"),
        "distance",
    )


def run_displacement(wide: DataFrame, distance: DataFrame, spec: SensorSpec) -> DataFrame:
    """Straight-line displacement from a run's first to last grid row, vs path length."""
    robots = spec.robots_with("position")
    pos = [c for r in robots for c in spec.vector(r, "position")]
    row = F.struct(*[F.col(c).alias(c) for c in pos])
    ends = wide.groupBy("run_uuid").agg(
        F.min_by(row, F.col("ts")).alias("_a"), F.max_by(row, F.col("ts")).alias("_b")
    )
    per_robot = {}
    for r in robots:
        x, y, z = spec.vector(r, "position")
        d = [F.col(f"_b.{c}") - F.col(f"_a.{c}") for c in (x, y, z)]
        per_robot[r] = {"displacement": F.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])}
    disp = _robot_rows(ends, ["run_uuid"], per_robot)
    j = distance.join(disp, ["run_uuid", "robot_id"], "left")
    straight = F.when(F.col("distance") != 0, F.col("displacement") / F.col("distance"))
    return j.select("run_uuid", "robot_id", "displacement", "distance", straight.alias("straightness"))


def robot_start_offsets(runtime: DataFrame, first: int = 1, second: int = 2) -> DataFrame:
    """Start and end offsets of robot ``second`` relative to robot ``first`` per run."""
    g = runtime.groupBy("run_uuid").agg(
        *[
            F.max(F.when(F.col("robot_id") == r, F.col(c))).alias(f"{c}_{r}")
            for r in (first, second)
            for c in ("run_starttime", "run_endtime")
        ]
    )
    both = g.filter(F.col(f"run_starttime_{first}").isNotNull() & F.col(f"run_starttime_{second}").isNotNull())
    return both.select(
        "run_uuid",
        (F.col(f"run_starttime_{second}") - F.col(f"run_starttime_{first}")).alias("start_offset_ms"),
        (F.col(f"run_endtime_{second}") - F.col(f"run_endtime_{first}")).alias("end_offset_ms"),
    )


def top_runs_by_distance(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest tool paths (ties by run, then robot), ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of
    ``k`` rows per partition, never a global sort.
    """
    order = [F.col("distance").desc(), F.col("run_uuid").asc(), F.col("robot_id").asc()]
    top = summary.filter(F.col("distance").isNotNull()).orderBy(*order).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return ranked.select("rank", "run_uuid", "robot_id", "distance")


def peak_force_per_run(force: DataFrame, spec: SensorSpec) -> DataFrame:
    """Largest total force per run and robot, and the first time it occurs."""
    robots = spec.robots_with("force")
    rows = _robot_rows(force, ["run_uuid", "ts"], {r: {"f": F.col(f"f{r}_total")} for r in robots})
    best = F.max(F.struct(F.col("f"), (-F.col("ts")).alias("nts")))
    g = rows.filter(F.col("f").isNotNull()).groupBy("run_uuid", "robot_id").agg(best.alias("_m"))
    return g.select("run_uuid", "robot_id", F.col("_m.f").alias("peak_force"), (-F.col("_m.nts")).alias("peak_ts"))


def force_percentiles_approx(force: DataFrame, spec: SensorSpec, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of total force per run and robot, exact count and max.

    ``percentile_approx`` keeps a bounded, mergeable sketch per group, so a
    hot run costs memory proportional to ``accuracy``, not to its rows.
    """
    robots = spec.robots_with("force")
    rows = _robot_rows(force, ["run_uuid", "ts"], {r: {"f": F.col(f"f{r}_total")} for r in robots})
    g = rows.filter(F.col("f").isNotNull()).groupBy("run_uuid", "robot_id").agg(
        F.count("f").alias("n_values"),
        F.percentile_approx("f", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("f").alias("max_force"),
    )
    return g.select(
        "run_uuid",
        "robot_id",
        "n_values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_force",
    )


def daily_activity(clean: DataFrame) -> DataFrame:
    """Runs worked on and clean readings produced per UTC day and robot."""
    return clean.groupBy("date", "robot_id").agg(
        F.countDistinct("run_uuid").alias("n_runs"), F.count(F.lit(1)).alias("n_readings")
    )


def approx_runs_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact readings and HyperLogLog++ distinct runs per UTC day."""
    return clean.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("run_uuid", rsd).alias("approx_runs"),
    )


def channel_coverage(unfilled: DataFrame, spec: SensorSpec) -> DataFrame:
    """Readings, nulls and silence per run and declared channel (twelve rows per run).

    Counted with one conditional aggregation per run and unpivoted with an
    ``explode``: the declared channel list never needs a join.
    """
    ch = channel_name("field", "robot_id")
    aggs = []
    names = spec.channel_names
    for c in names:
        hit = ch == c
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"n_{c}"))
        aggs.append(F.count(F.when(hit & F.col("value").isNull(), F.lit(1))).alias(f"z_{c}"))
    g = unfilled.groupBy("run_uuid").agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("channel"),
            F.col(f"n_{c}").alias("n_readings"),
            F.col(f"z_{c}").alias("n_null"),
            (F.col(f"n_{c}") == F.col(f"z_{c}")).alias("is_missing"),
        )
        for c in names
    ]
    return g.select("run_uuid", F.explode(F.array(*rows)).alias("_c")).select("run_uuid", "_c.*")


def _tick_intervals(unfilled: DataFrame, spec: SensorSpec) -> DataFrame:
    """Consecutive distinct tick times per run, robot and sensor."""
    keys = ["run_uuid", "robot_id", "sensor_type"]
    d = cluster_by_segment(unfilled.select(*keys, "ts"), keys, "ts", spec.segment_ms)
    ticks = d.select(*keys, SEG, "ts").distinct()
    h = previous_rows(ticks, keys, "ts", [], spec.segment_ms, depth=1)
    return h.select(*keys, "ts", (F.col("ts") - _p1("ts")).alias("interval_ms"), _p1("ts").alias("prev_ts"))


def stream_health(unfilled: DataFrame, spec: SensorSpec) -> DataFrame:
    """Ticks, first/last tick and median/largest interval per sensor stream.

    Intervals are whole milliseconds, so the exact median comes from a
    per-stream histogram of distinct intervals
    (:func:`cellmetry.operators.quantile.discrete_median`): a long stream's
    ticks are never gathered in one task.
    """
    keys = ["run_uuid", "robot_id", "sensor_type"]
    iv = _tick_intervals(unfilled, spec)
    base = iv.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_packets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("interval_ms").alias("max_gap_ms"),
    )
    med = discrete_median(iv, keys, "interval_ms").withColumnRenamed("median", "median_interval_ms")
    out = base.join(med, keys, "left")
    return out.select(*keys, "n_packets", "first_ts", "last_ts", "median_interval_ms", "max_gap_ms")


def _nominal_interval(spec: SensorSpec) -> Column:
    """Declared milliseconds between ticks of a row's sensor."""
    known = [
        F.when((F.col("robot_id") == robot) & (F.col("sensor_type") == sensor), F.lit(ms))
        for (robot, sensor), ms in sorted(spec.sensor_intervals().items())
    ]
    return F.coalesce(*known)


def sensor_gaps(unfilled: DataFrame, spec: SensorSpec, factor: int = 5) -> DataFrame:
    """Dropouts longer than ``factor`` times the sensor's nominal tick interval."""
    iv = _tick_intervals(unfilled, spec)
    gaps = iv.filter(F.col("interval_ms") > F.lit(factor) * _nominal_interval(spec))
    return gaps.select(
        "run_uuid",
        "robot_id",
        "sensor_type",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        F.col("interval_ms").alias("gap_ms"),
    )


def gap_recovery(gaps: DataFrame, late: DataFrame, spec: SensorSpec, factor: int = 5) -> DataFrame:
    """How much of each dropout a later delivery filled.

    ``gaps`` are dropouts as of :func:`sensor_gaps`, ``late`` the accepted readings
    of the delivery. ``longest_silence_ms`` is what remains of the gap between
    late ticks; it is closed once that is no dropout any more.

    A gap's start and the late ticks are one ordered stream, so each tick finds
    its gap and the tick before it by a scan per time segment, not a range join.
    """
    starts = gaps.select(*STREAM_KEY, F.col("gap_start").alias("ts"), "gap_end")
    ticks = late.select(*STREAM_KEY, "ts", F.lit(None).cast("long").alias("gap_end"))
    rows = cluster_by_segment(starts.unionByName(ticks), STREAM_KEY, "ts", spec.segment_ms)
    rows = rows.groupBy(*STREAM_KEY, SEG, "ts").agg(F.max("gap_end").alias("gap_end"))
    rows = previous_rows(rows, STREAM_KEY, "ts", [], spec.segment_ms, depth=1)
    gap = F.col("_prev_gap_end")
    inside = neighbours(rows, STREAM_KEY, "ts", ["gap_end"], spec.segment_ms).filter(F.col("ts") < gap["v"])
    is_late = F.col("ts") > gap["t"]
    found = inside.groupBy(*STREAM_KEY, gap["t"].alias("gap_start"), gap["v"].alias("gap_end")).agg(
        F.count(F.when(is_late, F.lit(1))).alias("n_late_ticks"),
        F.max(F.when(is_late, F.col("ts") - _p1("ts"))).alias("longest"),
        F.max("ts").alias("last"),
    )
    silence = F.greatest("longest", F.col("gap_end") - F.col("last"))
    return found.select(
        *STREAM_KEY,
        "gap_start",
        "gap_end",
        (F.col("gap_end") - F.col("gap_start")).alias("gap_ms"),
        "n_late_ticks",
        silence.alias("longest_silence_ms"),
        (silence <= F.lit(factor) * _nominal_interval(spec)).alias("is_closed"),
    )


def robot_utilization(runtime: DataFrame, spec: SensorSpec) -> DataFrame:
    """Busy, overlapping and idle time of every declared robot per UTC day, in seconds.

    ``runtime`` holds the first and last time of each run and robot. Runs are cut at
    midnight. Within a day their starts and ends are summed up in order of time,
    which tells how many runs a robot works on between any two of them. Days
    without work, from the first run's to the last's, are listed too.
    """
    day = ["robot_id", "day"]

    def day_of(ts: Column) -> Column:
        return F.floor(ts / F.lit(DAY_MS))

    def event(at: Column, change: int) -> Column:
        return F.struct(at.cast("long").alias("at"), F.lit(change).alias("change"))

    start, end = F.col("run_starttime"), F.col("run_endtime")
    span = runtime.agg(F.min(start).alias("first"), F.max(end).alias("last"))
    days = span.select(F.explode(F.sequence(day_of(F.col("first")), day_of(F.col("last")))).alias("day"))
    days = days.select(F.explode(F.array(*[F.lit(r).cast("long") for r in spec.robots])).alias("robot_id"), "day")
    edges = days.select(*day, F.explode(F.array(event(F.lit(0), 0), event(F.lit(DAY_MS), 0))).alias("e"))
    worked = runtime.filter(start < end).select("robot_id", F.explode(F.sequence(day_of(start), day_of(end - 1))).alias("day"), start, end)
    midnight = F.col("day") * DAY_MS
    turns = F.array(event(F.greatest(start - midnight, F.lit(0)), 1), event(F.least(end - midnight, F.lit(DAY_MS)), -1))
    events = edges.unionByName(worked.select(*day, F.explode(turns).alias("e"))).groupBy(*day, "e.at").agg(F.sum("e.change").alias("change"))

    in_order = Window.partitionBy(*day).orderBy("at")
    stretches = events.select(
        *day,
        (F.lead("at").over(in_order) - F.col("at")).alias("ms"),
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("runs"),
    )

    def seconds(total: Column) -> Column:
        return F.coalesce(total, F.lit(0)) / F.lit(1000.0)

    per_day = stretches.groupBy(*day).agg(
        seconds(F.sum(F.when(F.col("runs") >= 1, F.col("ms")))).alias("busy_s"),
        seconds(F.sum(F.when(F.col("runs") >= 2, F.col("ms")))).alias("overlap_s"),
        seconds(F.max(F.when(F.col("runs") == 0, F.col("ms")))).alias("longest_idle_s"),
    )
    date = F.date_from_unix_date(F.col("day").cast("int")).cast("string")
    return per_day.select("robot_id", date.alias("date"), "busy_s", "overlap_s", "longest_idle_s")
