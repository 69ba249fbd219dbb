"""Physical plans stay JVM-side and reuse partitioning."""

from cellmetry.operators import clean, quality
from cellmetry.plans.pipeline import Pipeline
from cellmetry.sources.readings import load_raw_readings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_pipeline(spark, data_dir):
    p = Pipeline(spark, f"{data_dir}/sf0.001")
    for df in (p.clean, p.features, p.run_summary):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_features_add_no_exchange_of_the_aligned_frame(spark, data_dir):
    p = Pipeline(spark, f"{data_dir}/sf0.001")
    lines = [line.strip(" :+-") for line in _plan(p.features).splitlines()]
    scans = [i for i, line in enumerate(lines) if line.startswith("InMemoryTableScan")]
    assert scans
    # The persisted aligned frame keeps its (run, segment) partitioning: the
    # lag scan reads it without a shuffle; only the per-segment summary moves.
    for i in scans:
        assert not lines[i - 1].startswith("Exchange"), lines[i - 1]


def test_validation_is_a_projection(spark, data_dir):
    from cellmetry.spec import SensorSpec

    raw = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    plan = _plan(clean.validate_readings(raw, SensorSpec()))
    assert "Exchange" not in plan and "Join" not in plan


def _compares_after_exchange(df):
    """Whether each comparison of whole readings is done on rows that were dealt out, not on a file's."""
    steps = [part.split("FileScan")[0] for part in _plan(df).split("HashAggregate(keys=[")[1:]]
    whole = [x for x in steps if "value" in x.split("], functions")[0]]
    return bool(whole) and "Exchange hashpartitioning" in whole[-1]


def test_readings_are_dealt_out_before_they_are_compared(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    assert _compares_after_exchange(load_raw_readings(raw))
    assert _compares_after_exchange(quality.duplicate_report(raw))
    late = spark.read.parquet(f"{data_dir}/sf0.001/reading_updates.parquet")
    assert _compares_after_exchange(quality.late_reading_report(raw, late))
    assert _compares_after_exchange(clean.dedupe_readings(clean.parse_epoch_ms(raw)))


def test_upserted_readings_stay_spread_over_tasks(spark, data_dir):
    from pyspark.sql import functions as F

    base = clean.parse_epoch_ms(spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet"))
    merged = quality.merge_reading_updates(base, base.withColumn("ingested_at", F.current_timestamp()))
    assert merged.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_refresh_stages_read_shared_frames(spark):
    from cellmetry.plans.refresh import derived_stages
    from cellmetry.spec import CLEAN_SCHEMA, SensorSpec

    stages = {s.name: s for s in derived_stages(SensorSpec())}
    wide = stages["pivot_clean"].build(lambda _: spark.createDataFrame([], CLEAN_SCHEMA))
    features = stages["additional_features"].build(lambda _: wide)
    for df in (wide, features):
        assert "InMemoryTableScan" in df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def test_readings_of_one_moment_are_dealt_out_together(spark):
    from cellmetry.operators.clean import dealt_out

    # Made-up readings: four fields at each of 100 moments.
    rows = spark.range(400).selectExpr("1L AS run_uuid", "1L AS robot_id", "string(id DIV 4) AS time", "string(id % 4) AS field")
    tasks = dealt_out(rows).selectExpr("time", "spark_partition_id() AS task").distinct()
    assert tasks.count() == 100
