"""Ingest hygiene: headers, schema, labels, time, validation, dedupe, fill, ids.

Raw readings arrive dirty: upper-case headers, keys as text or doubles,
labels in mixed case with padding, several time notations, non-finite and
null values, unknown robots and repeated packets. These operators turn them
into the clean long table, one narrow projection or one keyed aggregation at
a time, so Catalyst collapses the projections and each aggregation costs at
most one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmetry.functions.labels import normalize_label, text_to_bigint
from cellmetry.functions.numeric import double_to_bigint, finite_or_null
from cellmetry.functions.time import epoch_ms, utc_date_of_ms
from cellmetry.operators.scan import SEG, carry_join, cluster_by_segment, fill_forward, with_segment
from cellmetry.spec import RAW_SCHEMA, RAW_TABLE_SCHEMA, READING_KEY, SensorSpec

LABEL_COLUMNS = ("field", "sensor_type")
KEY_COLUMNS = ("robot_id", "run_uuid")

# Rejection reasons, in the order they are tested (the first failure wins).
REJECT_REASONS = ("bad_time", "null_key", "unknown_robot", "unknown_sensor", "field_mismatch")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name; raise if two names would collide."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for orig, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {orig!r} collide as {low!r}")
        seen[low] = orig
    return df.toDF(*lowered)


def schema_differences(df: DataFrame, expected: T.StructType = RAW_TABLE_SCHEMA) -> list[tuple[str, str | None, str | None, bool]]:
    """``(column, expected type, actual type, ok)`` of every column that is expected or present."""
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    act = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    names = [f.name for f in expected.fields] + [n for n in act if n not in exp]
    return [(n, exp.get(n), act.get(n), n in exp and n in act and exp[n] == act[n]) for n in names]


def check_schema(spark: SparkSession, df: DataFrame, expected: T.StructType = RAW_TABLE_SCHEMA) -> DataFrame:
    """Compare a frame's columns with an expected schema, one row per name.

    ``expected`` and ``actual`` are simple type names (null when the column
    is not expected or absent); ``ok`` holds when both exist and agree.
    """
    return spark.createDataFrame(schema_differences(df, expected), "column string, expected string, actual string, ok boolean")


def _cast_to(c: F.Column, source: T.DataType, target: T.DataType) -> F.Column:
    if source == target:
        return c
    if isinstance(target, T.LongType) and isinstance(source, T.StringType):
        return text_to_bigint(c)
    if isinstance(target, T.LongType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return double_to_bigint(c)
    return c.try_cast(target)


def enforce_schema(
    df: DataFrame,
    schema: T.StructType = RAW_SCHEMA,
    required: Iterable[str] = KEY_COLUMNS,
) -> DataFrame:
    """Project a frame onto a declared schema, casting without raising.

    Each declared column is cast to its type (text to bigint only when it is
    a sign and digits after trimming spaces; a double to the bigint of equal
    value; anything that cannot be cast becomes null). A missing optional
    column becomes a typed null; a missing required column raises.
    Undeclared columns are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(_cast_to(F.col(f.name), present[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def cast_keys(df: DataFrame, keys: Sequence[str] = ("run_uuid",)) -> DataFrame:
    """Cast key columns stored as doubles (or text) to bigint, losing nothing more."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({k: _cast_to(F.col(k), types[k], T.LongType()) for k in keys})


def normalize_labels(df: DataFrame, cols: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Lower-case labels and strip surrounding spaces (tabs, NBSP stay)."""
    return df.withColumns({c: normalize_label(c) for c in cols})


def parse_epoch_ms(df: DataFrame, time_col: str = "time", out: str = "ts", drop: bool = True) -> DataFrame:
    """Parse ISO-8601 text to epoch milliseconds; unparseable text gives null."""
    d = df.withColumn(out, epoch_ms(time_col))
    return d.drop(time_col) if drop and time_col != out else d


def derive_date(df: DataFrame, time_col: str = "time", out: str = "date") -> DataFrame:
    """UTC calendar date (yyyy-MM-dd) of the instant in ``time_col``."""
    return df.withColumn(out, utc_date_of_ms(epoch_ms(time_col)))


def null_non_finite(df: DataFrame, cols: Sequence[str] = ("value",)) -> DataFrame:
    """Turn NaN and +/-Infinity into null so fills treat them as gaps."""
    return df.withColumns({c: finite_or_null(c) for c in cols})


def prepare_readings(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Normalise labels, parse ``ts`` and null non-finite values.

    Keeps ``time`` and returns ``time, ts, value, field, robot_id, run_uuid,
    sensor_type`` (plus any ``carry`` columns): the shape validation works on.
    """
    return raw.select(
        "time",
        epoch_ms("time").alias("ts"),
        finite_or_null("value").alias("value"),
        normalize_label("field").alias("field"),
        "robot_id",
        "run_uuid",
        normalize_label("sensor_type").alias("sensor_type"),
        *carry,
    )


def reject_reason(spec: SensorSpec) -> F.Column:
    """First rule a prepared reading fails, or null when it is accepted."""
    robots = list(spec.robots)
    sensors = list(spec.sensor_types)
    sep = "\u0001"
    combos = [f"{c.robot_id}{sep}{c.sensor_type}{sep}{c.field}" for c in spec.channels]
    combo = F.concat_ws(sep, F.col("robot_id").cast("string"), F.col("sensor_type"), F.col("field"))
    return (
        F.when(F.col("ts").isNull(), "bad_time")
        .when(F.col("run_uuid").isNull() | F.col("robot_id").isNull(), "null_key")
        .when(~F.col("robot_id").isin(robots), "unknown_robot")
        .when(F.col("sensor_type").isNull() | ~F.col("sensor_type").isin(sensors), "unknown_sensor")
        .when(F.col("field").isNull() | ~combo.isin(combos), "field_mismatch")
    )


def validate_readings(raw: DataFrame, spec: SensorSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Tag every raw reading with the first rule it fails (null = accepted).

    One row per input row. Checks are literal ``isin`` tests against the
    declared spec, so validation is a projection: no join, no shuffle.
    ``carry`` names extra columns passed through unchanged.
    """
    prepared = prepare_readings(raw, carry)
    return prepared.withColumn("reject_reason", reject_reason(spec))


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reject_reason").isNotNull())


def dealt_out(df: DataFrame) -> DataFrame:
    """Rows dealt to tasks by their values, so that equal ones meet there.

    Stored readings take few bytes each, and a task reads many millions of them. Comparing
    them only once they are dealt out bounds what a task holds by the size of its share.
    """
    # Floating-point columns are left out, since equal numbers (0.0 and -0.0) may have different hashes.
    exact = [name for name, kind in df.dtypes if kind not in ("float", "double")]
    # Readings of one moment are alike, so they take less room when they are moved together.
    if {"run_uuid", "robot_id", "time"} <= set(exact):
        exact = ["run_uuid", "robot_id", "time"]
    return df.repartition(*exact) if exact else df


def dedupe_readings(df: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """One row per distinct reading key (null equals null, NaN equals NaN)."""
    return dealt_out(df.select(*keys)).distinct()


def forward_fill_readings(
    df: DataFrame,
    spec: SensorSpec,
    keys: Sequence[str] = ("run_uuid", "robot_id", "field"),
) -> DataFrame:
    """Fill null values from the latest earlier-or-equal reading of the key.

    Among several candidates at the latest ``ts`` the largest wins. Keys
    default to run, robot and field, so values never pass between robots;
    ``keys=("run_uuid", "field")`` gives the cross-robot variant. Carried
    values are joined on ``(run, segment)``, the clustering of the
    deduplicated readings.
    """
    d = df.withColumn("_raw_value", F.col("value"))
    out = fill_forward(d, keys, "ts", ["value"], spec.segment_ms, tie="_raw_value", cluster=["run_uuid"])
    return out.drop("_raw_value")


def add_row_id(
    df: DataFrame,
    key_cols: Sequence[str],
    bucket_bits: int = 22,
    out: str = "id",
    groups: Sequence[str] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Distinct, repeatable bigint id for rows distinct in ``key_cols``.

    The id is ``bucket << 40 | rank``: ``bucket`` is a hash of the key (so
    buckets are uniform whatever the key skew), ``rank`` the row's position
    within its bucket in key order. It depends only on the rows, never on
    partitioning or file order. 2**22 buckets of up to 2**40 rows each keep
    every window partition small even at trillions of rows.

    Rows that lie clustered by ``groups`` (columns without nulls) can stay where they are:
    the bucket is then a hash of the group, and the rank goes on from one group of
    a bucket to the next. ``counted`` may name a frame with as many rows in each
    group that is cheaper to count.
    """
    bucket = F.pmod(F.xxhash64(*(groups or key_cols)), F.lit(1 << bucket_bits))
    order = [F.col(c).asc_nulls_first() for c in key_cols]
    cols = [c for c in df.columns if c != out]
    if groups is None:
        w = Window.partitionBy("_idb").orderBy(*order)
        rid = F.shiftleft(F.col("_idb"), 40) + F.row_number().over(w) - F.lit(1)
        return df.withColumn("_idb", bucket).select(rid.alias(out), *cols)
    sizes = (df if counted is None else counted).groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).withColumn("_idb", bucket)
    before = Window.partitionBy("_idb").orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    first = F.shiftleft(F.col("_idb"), 40) + F.coalesce(F.sum("_n").over(before), F.lit(0))
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    placed = carry_join(df.withColumn("_rank", rank), sizes.select(*groups, first.alias("_first")), groups)
    return placed.select((F.col("_first") + F.col("_rank") - F.lit(1)).alias(out), *cols)


def ids_after(df: DataFrame, stored: DataFrame, id_bits: int = 40) -> DataFrame:
    """Move the ids of :func:`add_row_id` behind those of a stored table, so that none occurs twice.

    Ids count up within a hash bucket; the rows go on from the highest id stored in
    theirs. Only the stored ids are read.
    """
    bucket = F.shiftright("id", id_bits)
    taken = stored.groupBy(bucket.alias("_idb")).agg((F.max("id") - F.shiftleft(F.max(bucket), id_bits) + 1).alias("_used"))
    moved = (F.col("id") + F.coalesce("_used", F.lit(0))).alias("id")
    return df.withColumn("_idb", bucket).join(taken, "_idb", "left").select(moved, *[c for c in df.columns if c != "id"])


def run_row_id(df: DataFrame, ids: DataFrame, order_cols: Sequence[str], segment_ms: int, out: str = "id") -> DataFrame:
    """Ids from each run's own range: the range's first id plus the row's position in the run.

    ``ids`` gives every run the first id of a range that no other run uses
    (``run_uuid, first_id``), so runs recomputed separately never collide.
    The position is the row's rank within its run in ``order_cols`` order
    (``ts`` first), computed per ``(run, segment)`` plus the row count of the
    run's earlier segments, so a long run is not ranked in one task.
    """
    d = with_segment(df, "ts", segment_ms)
    part = ["run_uuid", SEG]
    counts = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("run_uuid").orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    base = offsets.join(ids, "run_uuid").select(*part, (F.col("first_id") + F.col("_off")).alias("_base"))
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    local = d.withColumn("_rn", F.row_number().over(w))
    renamed = base.select(*[F.col(k).alias(f"_b_{k}") for k in part], "_base")
    joined = local.join(renamed, [F.col(k) == F.col(f"_b_{k}") for k in part], "inner")
    rid = F.col("_base") + F.col("_rn") - F.lit(1)
    keep = [c for c in df.columns if c != out]
    return joined.select(rid.alias(out), *keep)


@dataclass
class CleanResult:
    """Outputs of the cleaning stage."""

    tagged: DataFrame  # every raw row with its reject reason
    unfilled: DataFrame  # accepted, deduplicated rows before gap filling
    clean: DataFrame  # the clean table


def clean_stage(raw: DataFrame, spec: SensorSpec, materialize=None) -> CleanResult:
    """Raw readings to the clean table.

    Plan: one projection (labels, ts, non-finite values, validation), one
    exchange on ``(run, segment)`` that serves the deduplication, the
    segmented forward fill, the repeatable row id and any later pivot of the
    same rows.
    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the
    deduplicated readings, which several branches read.
    """
    tagged = validate_readings(raw, spec)
    ok = accepted(tagged).drop("time")
    keyed = cluster_by_segment(ok, ["run_uuid"], "ts", spec.segment_ms)
    unfilled = keyed.dropDuplicates([*READING_KEY, SEG])
    if materialize is not None:
        unfilled = materialize(unfilled)
    filled = fill_forward(
        unfilled.withColumn("_raw_value", F.col("value")),
        ["run_uuid", "robot_id", "field"],
        "ts",
        ["value"],
        spec.segment_ms,
        tie="_raw_value",
        cluster=["run_uuid"],
    )
    # The id keys on the reading as delivered (before filling), which is unique.
    id_keys = ["run_uuid", "robot_id", "sensor_type", "field", "ts", "_raw_value"]
    with_id = add_row_id(filled, id_keys, groups=["run_uuid", SEG], counted=unfilled)
    clean = with_id.select(
        "id",
        "run_uuid",
        "ts",
        utc_date_of_ms("ts").alias("date"),
        "robot_id",
        "field",
        "sensor_type",
        "value",
    )
    return CleanResult(tagged=tagged, unfilled=unfilled, clean=clean)


def clean_by_run(unfilled: DataFrame, spec: SensorSpec, ids: DataFrame) -> DataFrame:
    """Clean rows from accepted, deduplicated readings of whole runs.

    Same rows and values as :func:`clean_stage`; the ids come from
    :func:`run_row_id`, so runs recomputed on their own (incremental or
    streaming refreshes) never collide with ids stored for other runs.
    """
    d = unfilled.withColumn("_raw_value", F.col("value"))
    filled = fill_forward(
        d, ["run_uuid", "robot_id", "field"], "ts", ["value"], spec.segment_ms, tie="_raw_value", cluster=["run_uuid"]
    )
    order = ["ts", "robot_id", "sensor_type", "field", "_raw_value"]
    with_id = run_row_id(filled, ids, order, spec.segment_ms)
    return with_id.select(
        "id", "run_uuid", "ts", utc_date_of_ms("ts").alias("date"), "robot_id", "field", "sensor_type", "value"
    )


def clean_readings(raw: DataFrame, spec: SensorSpec, materialize=None) -> DataFrame:
    """The clean table from raw readings (see :func:`clean_stage`)."""
    return clean_stage(raw, spec, materialize).clean


def unfilled_readings(raw: DataFrame, spec: SensorSpec) -> DataFrame:
    """Accepted, deduplicated readings before gap filling."""
    tagged = validate_readings(raw, spec)
    return dedupe_readings(accepted(tagged).drop("time"))
