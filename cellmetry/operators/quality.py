"""Data-quality accounting, outlier masking and late-delivery reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.functions.labels import normalize_label
from cellmetry.functions.time import epoch_ms, epoch_us, utc_date_of_ms
from cellmetry.operators.clean import dealt_out
from cellmetry.operators.quantile import group_median
from cellmetry.operators.scan import SEG, with_segment
from cellmetry.sources.store import ensure_checkpoint_dir
from cellmetry.spec import READING_KEY

RAW_COLUMNS = ("time", "value", "field", "robot_id", "run_uuid", "sensor_type")
STREAM_KEY = ("run_uuid", "robot_id", "field")


def reject_summary(tagged: DataFrame) -> DataFrame:
    """Rejected rows per run and reason (duplicates included)."""
    rej = tagged.filter(F.col("reject_reason").isNotNull())
    return rej.groupBy("run_uuid", "reject_reason").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Exact repeats and repeats that appear only after normalisation, per run."""
    exact = dealt_out(readings.select(*RAW_COLUMNS)).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_run = exact.groupBy("run_uuid").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_n_distinct")
    )
    normalised = readings.select(
        "run_uuid",
        "robot_id",
        normalize_label("sensor_type").alias("sensor_type"),
        normalize_label("field").alias("field"),
        epoch_ms("time").alias("ts"),
        "value",
    )
    deduped = dealt_out(normalised).distinct().groupBy("run_uuid").agg(F.count(F.lit(1)).alias("_n_dedupe"))
    j = per_run.join(deduped, "run_uuid", "left")
    return j.select(
        "run_uuid",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("_n_distinct")).cast("long").alias("n_exact_duplicates"),
        (F.col("_n_distinct") - F.coalesce(F.col("_n_dedupe"), F.lit(0))).cast("long").alias("n_label_duplicates"),
    )


def clean_reconciliation(tagged: DataFrame, unfilled: DataFrame) -> DataFrame:
    """Every raw reading per run: rejected, dropped as duplicate, or kept clean."""
    raw = tagged.groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count("reject_reason").alias("n_rejected")
    )
    kept = unfilled.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n_clean"))
    j = raw.join(kept, "run_uuid", "left").withColumn("n_clean", F.coalesce("n_clean", F.lit(0)))
    return j.select(
        "run_uuid",
        "n_raw",
        "n_rejected",
        (F.col("n_raw") - F.col("n_rejected") - F.col("n_clean")).alias("n_duplicates"),
        F.col("n_clean").cast("long").alias("n_clean"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def late_reading_report(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Per run of a later delivery: rows, re-sends, whether the run is known, and lateness.

    Re-sends are found with one null-safe equi-join on all six raw columns
    against the distinct raw rows; the key includes time and value, so it
    spreads evenly whatever the run skew.
    """
    known = dealt_out(readings.select(*RAW_COLUMNS)).distinct().withColumn("_seen", F.lit(True))
    tagged = _null_safe_join(updates, known, RAW_COLUMNS, "left")
    runs = readings.select("run_uuid").distinct().withColumn("_in", F.lit(True))
    delay = (F.col("_ingested_us") - epoch_us("time")) / F.lit(1_000_000.0)
    g = tagged.withColumn("_ingested_us", F.unix_micros("ingested_at")).groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_seen"), F.lit(1))).alias("n_resent"),
        F.max(delay).alias("max_delay_s"),
    )
    j = g.join(runs, "run_uuid", "left")
    return j.select(
        "run_uuid", "n_rows", "n_resent", F.coalesce("_in", F.lit(False)).alias("in_readings"), "max_delay_s"
    )


def _attach_to_streams(rows: DataFrame, per_stream: DataFrame, segments: DataFrame) -> DataFrame:
    """Give each row the values known of its stream (run, robot, field), if any.

    ``segments`` lists the runs' time segments. The values travel as a map per run and time segment, so rows clustered by these
    stay where they are, and a long stream stays spread over tasks.
    """
    names = [c for c in per_stream.columns if c not in STREAM_KEY]
    entry = F.struct(F.struct("robot_id", "field").alias("stream"), F.struct(*names).alias("known"))
    per_run = per_stream.groupBy("run_uuid").agg(F.map_from_entries(F.collect_list(entry)).alias("_streams"))
    per_segment = segments.join(per_run, "run_uuid")
    known = F.col("_streams")[F.struct("robot_id", "field")]
    joined = rows.join(per_segment, ["run_uuid", SEG], "left")
    return joined.select(*rows.columns, *[known[c].alias(c) for c in names])


def mask_outliers(unfilled: DataFrame, exact: bool = True, accuracy: int = 10_000, segment_ms: int = 10_000) -> DataFrame:
    """Flag and null values whose robust z-score ``0.6745 |v - m| / MAD`` exceeds 3.5.

    ``m`` is the median of the stream (run, robot, field) and ``MAD`` the
    median absolute deviation; nothing is flagged where MAD is 0. The
    medians are exact (:func:`cellmetry.operators.quantile.group_median`);
    ``exact=False`` takes them from the ``percentile_approx`` sketch alone.
    """
    key = list(STREAM_KEY)

    ensure_checkpoint_dir(unfilled.sparkSession)
    rows = with_segment(unfilled, "ts", segment_ms)
    segments = rows.select("run_uuid", SEG).distinct().checkpoint()

    def attach(rows: DataFrame, per_stream: DataFrame) -> DataFrame:
        return _attach_to_streams(rows, per_stream, segments)

    def median(rows: DataFrame, value: str, name: str) -> DataFrame:
        if exact:
            return group_median(rows.select(*key, SEG, value), key, value, accuracy, attach).withColumnRenamed("median", name)
        return rows.groupBy(*key).agg(F.percentile_approx(value, 0.5, accuracy).alias(name))

    # One row per stream, which three later steps read.
    middle = median(rows, "value", "_m").checkpoint()
    rows = attach(rows, middle).withColumn("_d", F.abs(F.col("value") - F.col("_m")))
    rows = attach(rows, median(rows, "_d", "_mad"))
    flag = F.coalesce((F.col("_mad") > 0) & (F.lit(0.6745) * F.col("_d") / F.col("_mad") > F.lit(3.5)), F.lit(False))
    return rows.select(
        "run_uuid",
        "robot_id",
        "sensor_type",
        "field",
        "ts",
        F.when(~flag, F.col("value")).alias("value"),
        flag.alias("is_outlier"),
    )


def merge_reading_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert validated updates into validated readings by natural key.

    Both inputs carry ``run_uuid, robot_id, sensor_type, field, ts, value``;
    updates also ``ingested_at``. A key present in the updates takes the
    value of its latest delivery (a null wins too; equal delivery times
    prefer the largest value, nulls last); other keys keep the largest
    non-null reading. One union and one exchange on the key, no join.
    """
    key = [c for c in READING_KEY if c != "value"]
    # Stored readings come before every delivery, also before one without a time.
    first = -(2**63)
    b = base.select(*key, "value", F.lit(first).alias("_at"))
    u = updates.select(*key, "value", F.coalesce(F.unix_micros("ingested_at"), F.lit(first + 1)).alias("_at"))
    # A fixed number of tasks: joined ones would each hold more keys, the more readings there are.
    tasks = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = b.unionByName(u).repartition(tasks, *key).groupBy(*key, "_at").agg(F.max("value").alias("value"))
    g = each.groupBy(*key).agg(F.max_by("value", "_at").alias("value"), F.max("_at").alias("_at"))
    return g.select(
        "run_uuid",
        "robot_id",
        "sensor_type",
        "field",
        "ts",
        utc_date_of_ms("ts").alias("date"),
        "value",
        F.when(F.col("_at") > first, "updates").otherwise("readings").alias("source"),
    )
