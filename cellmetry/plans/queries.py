"""Named jobs over a dataset root: each takes ``(spark, root)``, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one reads
the tables it needs from ``root`` (see :mod:`cellmetry.plans.pipeline`),
composes operators, and returns a lazy DataFrame. Jobs whose purpose is to
store a table write it to a fresh workspace under the cluster's shared
folder and return the stored rows read back, so the result is exactly what
a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmetry.functions.labels import whole_text_to_bigint
from cellmetry.functions.numeric import double_to_bigint
from cellmetry.operators import align, clean, features, quality, summary
from cellmetry.plans.pipeline import Pipeline, read_table_at, table_path
from cellmetry.plans.refresh import RunStore
from cellmetry.sources import readings as rsrc
from cellmetry.sources.store import DatasetStore, new_workspace
from cellmetry.operators.scan import SEG
from cellmetry.spec import CLEAN_SCHEMA, RAW_TABLE_SCHEMA, READING_KEY


def _store(spark: SparkSession, purpose: str) -> DatasetStore:
    return DatasetStore(spark, new_workspace(spark, purpose))


def _legacy(spark: SparkSession, root: str) -> DataFrame:
    return clean.normalize_headers(read_table_at(spark, root, "legacy_readings"))


# ---- ingest and cleaning -------------------------------------------------


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reading, stored types and values unchanged."""
    return rsrc.read_readings(spark, table_path(root, "readings"))


def load_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw table: declared types, exact duplicates collapsed; stored and read back."""
    raw = rsrc.load_raw_readings(rsrc.read_readings(spark, table_path(root, "readings")))
    store = _store(spark, "raw")
    store.write("load_cell_raw", raw)
    return store.read("load_cell_raw")


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Legacy export with lower-cased column names."""
    return _legacy(spark, root)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the legacy export's schema and the raw table schema."""
    return clean.check_schema(spark, _legacy(spark, root), RAW_TABLE_SCHEMA)


def enforce_schema(spark: SparkSession, root: str) -> DataFrame:
    """Legacy export forced into the declared raw schema."""
    return clean.enforce_schema(_legacy(spark, root))


def cast_keys(spark: SparkSession, root: str) -> DataFrame:
    """Legacy export with run ids cast from double to bigint."""
    return clean.cast_keys(_legacy(spark, root), ["run_uuid"])


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    return clean.normalize_labels(read_readings(spark, root))


def channel_label(spark: SparkSession, root: str) -> DataFrame:
    labelled = align.channel_label(clean.normalize_labels(read_readings(spark, root)))
    return labelled.select("field", "robot_id", "channel")


def parse_epoch_ms(spark: SparkSession, root: str) -> DataFrame:
    return clean.parse_epoch_ms(read_readings(spark, root))


def derive_date(spark: SparkSession, root: str) -> DataFrame:
    return clean.derive_date(read_readings(spark, root)).select("time", "date")


def null_non_finite(spark: SparkSession, root: str) -> DataFrame:
    return clean.null_non_finite(read_readings(spark, root))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings deduplicated after label normalisation and time parsing."""
    r = clean.parse_epoch_ms(clean.normalize_labels(read_readings(spark, root)))
    return clean.dedupe_readings(r, READING_KEY)


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading tagged with its first failed rule; rejects quarantined."""
    p = Pipeline(spark, root)
    store = _store(spark, "validate")
    store.write("load_cell_quarantine", clean.rejected(p.tagged))
    return p.tagged


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """The clean table, written by full overwrite and read back.

    Headers are lower-cased and compared with the declared schema; a
    missing key column stops the job. Rejected rows go to a quarantine
    table.
    """
    readings = clean.normalize_headers(read_readings(spark, root))
    missing = [name for name, _, actual, _ in clean.schema_differences(readings) if actual is None and name in clean.KEY_COLUMNS]
    if missing:
        raise ValueError(f"readings lack key columns {missing}")
    p = Pipeline(spark, root, raw=clean.enforce_schema(readings))
    store = _store(spark, "clean")
    store.write("load_cell_quarantine", clean.rejected(p.tagged))
    store.write("load_cell_clean", p.clean)
    return store.read("load_cell_clean")


def add_row_id(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings with their distinct, repeatable ids."""
    return Pipeline(spark, root).clean


def forward_fill_readings(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    filled = clean.forward_fill_readings(p.unfilled, p.spec)
    return filled.select(*READING_KEY)


def forward_fill_readings_cross_robot(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    filled = clean.forward_fill_readings(p.unfilled, p.spec, keys=("run_uuid", "field"))
    return filled.select(*READING_KEY)


def list_robots(spark: SparkSession, root: str) -> DataFrame:
    return summary.list_robots(clean.accepted(Pipeline(spark, root).tagged))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_summary(Pipeline(spark, root).tagged)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report(read_readings(spark, root))


def clean_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return quality.clean_reconciliation(p.tagged, p.unfilled)


def channel_coverage(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return summary.channel_coverage(p.unfilled, p.spec)


def mask_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.mask_outliers(Pipeline(spark, root).unfilled, exact=True)


def mask_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.mask_outliers(Pipeline(spark, root).unfilled, exact=False)


def append_legacy(spark: SparkSession, root: str, store: DatasetStore) -> DataFrame:
    """Append the old export's clean rows to the store's clean table, and its rejects to the quarantine.

    Returns the rows appended. They are cleaned among themselves, and their ids
    occur nowhere else in the table.
    """
    legacy = _legacy(spark, root)
    raw = legacy.select(
        "time",
        F.col("value").cast("double").alias("value"),
        "field",
        whole_text_to_bigint("robot_id").alias("robot_id"),
        double_to_bigint("run_uuid").alias("run_uuid"),
        "sensor_type",
    )
    p = Pipeline(spark, root, raw=raw)
    store.create("load_cell_clean", CLEAN_SCHEMA)
    store.append("load_cell_quarantine", clean.rejected(p.tagged))
    return store.append("load_cell_clean", clean.ids_after(p.clean, store.read("load_cell_clean")))


def ingest_legacy_readings(spark: SparkSession, root: str) -> DataFrame:
    """Old export brought into the clean schema and appended to a clean table, here a new one."""
    return append_legacy(spark, root, _store(spark, "legacy"))


def append_to_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean table after the old export was appended to it."""
    store = _store(spark, "clean")
    store.write("load_cell_clean", Pipeline(spark, root).clean)
    append_legacy(spark, root, store)
    return store.read("load_cell_clean")


def merge_reading_updates(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings upserted with a later delivery, latest delivery winning."""
    spec = Pipeline(spark, root).spec
    base = clean.accepted(clean.validate_readings(rsrc.read_raw(spark, table_path(root, "readings")), spec))
    updates = clean.validate_readings(read_table_at(spark, root, "reading_updates"), spec, carry=["ingested_at"])
    store = _store(spark, "merge")
    store.write("load_cell_quarantine", clean.rejected(updates))
    none = updates.limit(0)
    store.write("load_cell_clean", quality.merge_reading_updates(base, none))
    store.write("load_cell_clean", quality.merge_reading_updates(store.read("load_cell_clean"), clean.accepted(updates)))
    return store.read("load_cell_clean")


# ---- alignment -----------------------------------------------------------


def pivot_channels(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).grid


def forward_fill_channels(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.forward_fill_channels(p.grid, p.spec)


def first_value_fill(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.first_value_fill(p.grid, p.spec)


def blend_fills(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.blend_fills(p.grid, p.spec)


def align_hold(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.align_hold(p.grid, p.spec)


def union_frames(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.union_frames(align.forward_fill_channels(p.grid, p.spec), align.first_value_fill(p.grid, p.spec))


def align_nearest(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.align_nearest(p.observed_grid, p.spec).drop(SEG)


def align_backward_tolerance(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.align_backward_tolerance(p.observed_grid, p.spec, tolerance_ms=50).drop(SEG)


def align_linear(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return align.align_linear(p.observed_grid, p.spec).drop(SEG)


def order_by_time(spark: SparkSession, root: str) -> DataFrame:
    return align.order_by_time(Pipeline(spark, root).pivot_clean)


def pivot_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Aligned wide table, written by full overwrite and read back."""
    store = _store(spark, "pivot")
    store.write("load_cell_pivot_clean", Pipeline(spark, root).pivot_clean)
    return store.read("load_cell_pivot_clean")


# ---- features ------------------------------------------------------------


def time_delta(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return features.time_delta(p.pivot_clean, p.spec)


def velocity(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return features.velocity(p.pivot_clean, p.spec)


def acceleration(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return features.acceleration(p.pivot_clean, p.spec)


def step_distance(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return features.step_distance(p.pivot_clean, p.spec)


def positional_features(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "features")
    store.write("load_cell_additional_features", Pipeline(spark, root).features)
    return store.read("load_cell_additional_features")


def select_channels(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return features.select_channels(p.features, p.spec, "force")


def total_velocity(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    store = _store(spark, "velocity")
    store.write("load_cell_total_velocity", features.total_velocity(p.features, p.spec))
    return store.read("load_cell_total_velocity")


def total_acceleration(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    store = _store(spark, "acceleration")
    store.write("load_cell_total_acceleration", features.total_acceleration(p.features, p.spec))
    return store.read("load_cell_total_acceleration")


def total_force(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    store = _store(spark, "force")
    store.write("load_cell_total_force", features.total_force(p.pivot_clean, p.spec))
    return store.read("load_cell_total_force")


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    store = _store(spark, "feature-table")
    store.write("load_cell_features", features.feature_table(p.features, p.spec))
    return store.read("load_cell_features")


def kinematics_linear(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return features.kinematics(align.align_linear(p.observed_grid, p.spec), p.spec)


# ---- statistics and reports ----------------------------------------------


def runtime_stats(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "runtime")
    store.write("load_cell_runtime_stats", Pipeline(spark, root).runtime)
    return store.read("load_cell_runtime_stats")


def total_distance(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "distance")
    store.write("load_cell_total_distance", Pipeline(spark, root).distance)
    return store.read("load_cell_total_distance")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """How long each robot worked on each part and how far its tool travelled."""
    store = _store(spark, "summary")
    store.write("load_cell_run_summary", Pipeline(spark, root).run_summary)
    return store.read("load_cell_run_summary")


def run_summary_per_run(spark: SparkSession, root: str) -> DataFrame:
    return summary.run_summary_per_run(Pipeline(spark, root).run_summary)


def blend_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run summary with distances over the blended fill, for comparison."""
    p = Pipeline(spark, root)
    blended = align.blend_fills(p.grid, p.spec)
    return summary.run_summary(p.runtime, summary.total_distance(blended, p.spec))


def run_displacement(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return summary.run_displacement(p.pivot_clean, p.distance, p.spec)


def unpivot_metrics(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    per_run = summary.distance_columns(p.pivot_clean, p.spec)
    cols = [c for c in per_run.columns if c != "run_uuid"]
    return summary.unpivot_metrics(per_run, ["run_uuid"], cols)


def extract_robot_id(spark: SparkSession, root: str) -> DataFrame:
    robots = read_table_at(spark, root, "channel_spec").select("robot_id").distinct()
    return summary.metric_labels(robots)


def segment_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per run and time segment at 10, 60 and 600 seconds, to choose the length for ordered scans."""
    return summary.segment_sizes(Pipeline(spark, root).unfilled, (10, 60, 600))


def robot_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    return summary.robot_start_offsets(Pipeline(spark, root).runtime)


def top_runs_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return summary.top_runs_by_distance(Pipeline(spark, root).run_summary, 10)


def peak_force_per_run(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return summary.peak_force_per_run(features.total_force(p.pivot_clean, p.spec), p.spec)


def force_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return summary.force_percentiles_approx(features.total_force(p.pivot_clean, p.spec), p.spec)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return summary.daily_activity(Pipeline(spark, root).clean)


def approx_runs_per_day(spark: SparkSession, root: str) -> DataFrame:
    return summary.approx_runs_per_day(Pipeline(spark, root).clean)


def stream_health(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return summary.stream_health(p.unfilled, p.spec)


def sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return summary.sensor_gaps(p.unfilled, p.spec)


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_reading_report(read_readings(spark, root), read_table_at(spark, root, "reading_updates"))


def gap_recovery(spark: SparkSession, root: str) -> DataFrame:
    """What a later delivery brought of the data missing in each sensor dropout."""
    p = Pipeline(spark, root)
    late = clean.accepted(clean.validate_readings(clean.enforce_schema(read_table_at(spark, root, "reading_updates")), p.spec))
    return summary.gap_recovery(summary.sensor_gaps(p.unfilled, p.spec), late, p.spec)


def robot_utilization(spark: SparkSession, root: str) -> DataFrame:
    """How long each robot worked, on several runs at once, or stood idle at a stretch, per UTC day."""
    p = Pipeline(spark, root)
    return summary.robot_utilization(p.runtime, p.spec)


# ---- storage and refresh -------------------------------------------------


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Projection of the stored clean table: run, time, robot, field, value."""
    store = _store(spark, "tables")
    store.write("load_cell_clean", Pipeline(spark, root).clean)
    return store.read("load_cell_clean", ["run_uuid", "ts", "robot_id", "field", "value"])


def refresh_table(spark: SparkSession, root: str) -> DataFrame:
    """Runtime statistics table replaced in full by a committed new version."""
    store = _store(spark, "tables")
    store.write("load_cell_runtime_stats", Pipeline(spark, root).runtime)
    return store.read("load_cell_runtime_stats")


def write_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Aligned table stored by run; rows stored per run, read back."""
    from cellmetry.sources.runstore import read_by_run
    from cellmetry.sources.runstore import write_by_run as store_by_run

    p = Pipeline(spark, root)
    path = new_workspace(spark, "by-run")
    store_by_run(p.pivot_clean, path, p.spec.segment_ms)
    back = read_by_run(spark, path, p.pivot_clean.schema)
    return back.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n_rows"))


def read_run_window(spark: SparkSession, root: str) -> DataFrame:
    """Middle half (in time) of the largest run, read from the run-partitioned store."""
    from cellmetry.sources.runstore import read_run
    from cellmetry.sources.runstore import write_by_run as store_by_run

    p = Pipeline(spark, root)
    path = new_workspace(spark, "by-run")
    store_by_run(p.pivot_clean, path, p.spec.segment_ms)
    schema = p.pivot_clean.schema
    top = (
        p.clean.groupBy("run_uuid")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("run_uuid").asc())
        .limit(1)
        .collect()
    )
    if not top:
        return spark.createDataFrame([], schema)
    run = top[0]["run_uuid"]
    span = read_run(spark, path, schema, [run]).agg(F.min("ts").alias("s"), F.max("ts").alias("e")).collect()[0]
    s, e = span["s"], span["e"]
    quarter = (e - s) // 4
    return read_run(spark, path, schema, [run], s + quarter, s + 3 * quarter)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from the raw readings to the eight published datasets (manifest)."""
    from cellmetry.plans import refresh

    p = Pipeline(spark, root)
    return refresh.daily_refresh(spark, table_path(root, "readings"), p.spec, new_workspace(spark, "refresh"), root)


def publish_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The eight stage outputs published under a fresh output root."""
    from cellmetry.plans import refresh

    published = DatasetStore(spark, new_workspace(spark, "published"))
    return refresh.publish_datasets(refresh.stage_datasets(Pipeline(spark, root)), published, input_root=root)


def _stored_runs(spark: SparkSession, root: str) -> RunStore:
    store = RunStore(spark, new_workspace(spark, "runs"), Pipeline(spark, root).spec)
    store.build(read_readings(spark, root))
    return store


def refresh_runs(spark: SparkSession, root: str) -> DataFrame:
    """Incremental refresh of the runs in a later delivery; their run summary."""
    return _stored_runs(spark, root).refresh_runs(read_table_at(spark, root, "reading_updates"))


def refresh_published_runs(spark: SparkSession, root: str) -> DataFrame:
    """A later delivery carried into all eight published datasets; rows of each, and of the runs it touched."""
    from cellmetry.plans import refresh

    p = Pipeline(spark, root)
    published = DatasetStore(spark, new_workspace(spark, "published"))
    refresh.publish_datasets(refresh.stage_datasets(p), published, input_root=root)
    return refresh.refresh_published(spark, published, read_readings(spark, root), read_table_at(spark, root, "reading_updates"), p.spec)


def add_published_features(spark: SparkSession, root: str) -> DataFrame:
    """Published positional features with the distance that each tool has travelled so far."""
    from cellmetry.plans import refresh

    p = Pipeline(spark, root)
    published = DatasetStore(spark, new_workspace(spark, "published"))
    refresh.publish_datasets(refresh.stage_datasets(p), published, input_root=root)
    return refresh.add_distances(published, p.spec)
