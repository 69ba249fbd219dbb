"""Text and numbers at the edge of what the parsers accept, and refreshes with rejected rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cellmetry.functions.labels import text_to_bigint, whole_text_to_bigint
from cellmetry.functions.numeric import double_to_bigint
from cellmetry.functions.time import epoch_ms
from cellmetry.operators.summary import segment_sizes
from cellmetry.plans import refresh
from cellmetry.spec import SensorSpec
from tests.util import iso, readings


def test_text_that_ends_in_a_newline_is_rejected(spark):
    row = spark.createDataFrame([("2026-03-02T00:00:00Z\n", "7\n")], "t string, n string").select(epoch_ms("t"), text_to_bigint("n"), whole_text_to_bigint("n")).first()
    assert tuple(row) == (None, None, None)


def test_only_whole_doubles_in_range_become_keys(spark):
    values = [(1.0,), (1.5,), (float(1 << 63),), (-float(1 << 63),), (float("nan"),), (float("inf"),), (None,)]
    got = spark.createDataFrame(values, "v double").select(double_to_bigint("v").alias("k")).collect()
    assert [r.k for r in got] == [1, None, None, -(1 << 63), None, None, None]


def test_segment_sizes_add_up(spark):
    frame = spark.createDataFrame([(1, -1), (1, 0), (1, 9_999), (1, 10_000), (2, 5)], "run_uuid long, ts long")
    got = {(r.segment_s, r.run_uuid, r.segment_start): r.n_rows for r in segment_sizes(frame, (10, 60)).collect()}
    assert got == {(10, 1, -10_000): 1, (10, 1, 0): 2, (10, 1, 10_000): 1, (10, 2, 0): 1, (60, 1, -60_000): 1, (60, 1, 0): 3, (60, 2, 0): 1}


def spec_of(spark, data_dir, robots):
    return SensorSpec.from_frame(spark.read.parquet(f"{data_dir}/sf0.001/channel_spec.parquet").filter(F.col("robot_id").isin(robots)))


def test_rejected_updates_stay_in_the_raw_history(spark, data_dir, tmp_path):
    store = refresh.RunStore(spark, str(tmp_path), spec_of(spark, data_dir, [1, 2]))
    store.build(readings(spark, [(iso(10 * k), float(k), "x", 1, run, "encoder") for run in (1, 2) for k in range(3)]))
    store.refresh_runs(readings(spark, [("n/a", 1.0, "x", 1, 2, "encoder"), (iso(50), 5.0, "x", 1, 1, "encoder")]))
    assert store.read("raw").count() == 8
    assert store.read("clean").count() == 7


def test_a_changed_spec_starts_a_refresh_anew(spark, data_dir, tmp_path):
    source = f"{tmp_path}/readings-{uuid.uuid4().hex}"
    readings(spark, [(iso(10), 1.0, "x", robot, 1, "encoder") for robot in (1, 2)]).write.parquet(source)
    one, both = (refresh.refresh_key(spark, source, spec_of(spark, data_dir, robots)) for robots in ([1], [1, 2]))
    assert one != both
    assert one == refresh.refresh_key(spark, source, spec_of(spark, data_dir, [1]))
