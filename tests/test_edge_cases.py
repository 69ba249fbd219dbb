"""Edge cases of cleaning, validation and alignment.

Run ids, times and values are made up for the tests.
"""

import math

from pyspark.sql import functions as F

from cellmetry.operators import align, clean, summary
from cellmetry.sources.readings import load_raw_readings
from cellmetry.spec import Channel, SensorSpec
from tests.util import iso, readings

RUN = 8910095844186657261
SPEC = SensorSpec(segment_ms=500)


def test_empty_input_keeps_schemas(spark):
    empty = readings(spark, [])
    stage = clean.clean_stage(empty, SPEC)
    assert stage.clean.count() == 0
    assert stage.clean.columns == ["id", "run_uuid", "ts", "date", "robot_id", "field", "sensor_type", "value"]
    grid = align.pivot_channels(stage.unfilled, SPEC)
    assert align.align_hold(grid, SPEC).count() == 0
    assert summary.runtime_stats(stage.clean).count() == 0


def test_single_timestamp_run(spark):
    rows = [(iso(0), float(v), f, 1, RUN, "encoder") for f, v in (("x", 1), ("y", 2), ("z", 3))]
    stage = clean.clean_stage(readings(spark, rows), SPEC)
    rt = summary.runtime_stats(stage.clean).collect()
    assert rt[0]["total_runtime_s"] == 0.0
    grid = align.align_hold(align.pivot_channels(stage.unfilled, SPEC), SPEC)
    dist = {r["robot_id"]: r["distance"] for r in summary.total_distance(grid, SPEC).collect()}
    assert dist == {1: None, 2: None}


def test_fill_never_crosses_robots_by_default(spark):
    rows = [
        (iso(0), 20.0, "x", 2, RUN, "encoder"),
        (iso(100), 10.0, "x", 1, RUN, "encoder"),
        (iso(1000), None, "x", 1, RUN, "encoder"),
        (iso(1000), 10.0, "x", 2, RUN, "encoder"),
        (iso(1200), None, "x", 1, RUN, " Encoder"),
    ]
    unfilled = clean.unfilled_readings(readings(spark, rows), SPEC)
    own = {(r["robot_id"], r["ts"] % 10000): r["value"] for r in clean.forward_fill_readings(unfilled, SPEC).collect()}
    assert own[(1, 1000)] == 10.0 and own[(1, 1200)] == 10.0 and own[(2, 1000)] == 10.0
    cross = clean.forward_fill_readings(unfilled, SPEC, keys=("run_uuid", "field")).collect()
    cross = {(r["robot_id"], r["ts"] % 10000): r["value"] for r in cross}
    # At 1000 ms robot 2 reports 10 at the same instant; the largest candidate wins.
    assert cross[(1, 1000)] == 10.0
    assert cross[(1, 1200)] == 10.0


def test_cross_robot_fill_takes_other_robot(spark):
    rows = [(iso(0), 20.0, "x", 2, RUN, "encoder"), (iso(500), None, "x", 1, RUN, "encoder")]
    unfilled = clean.unfilled_readings(readings(spark, rows), SPEC)
    out = clean.forward_fill_readings(unfilled, SPEC, keys=("run_uuid", "field")).filter("robot_id = 1").collect()
    assert out[0]["value"] == 20.0
    own = clean.forward_fill_readings(unfilled, SPEC).filter("robot_id = 1").collect()
    assert own[0]["value"] is None


def test_larger_value_wins_a_pivot_tie_and_labels_collapse(spark):
    rows = [
        (iso(0), 1.0, "x", 1, RUN, "encoder"),
        (iso(0), 5.0, "x", 1, RUN, "encoder"),
        (iso(0), 5.0, " X", 1, RUN, "ENCODER "),
    ]
    unfilled = clean.unfilled_readings(readings(spark, rows), SPEC)
    assert unfilled.count() == 2
    grid = align.pivot_channels(unfilled, SPEC).collect()
    assert grid[0]["x_1"] == 5.0


def test_adjacent_run_ids_stay_apart(spark):
    rows = [(iso(0), 1.0, "x", 1, RUN, "encoder"), (iso(0), 1.0, "x", 1, RUN + 1, "encoder")]
    clean_df = clean.clean_readings(readings(spark, rows), SPEC)
    assert sorted(r["run_uuid"] for r in clean_df.collect()) == [RUN, RUN + 1]


def test_non_finite_values_fill_as_gaps(spark):
    rows = [
        (iso(0), 1.0, "x", 1, RUN, "encoder"),
        (iso(100), float("nan"), "x", 1, RUN, "encoder"),
        (iso(200), None, "x", 1, RUN, "encoder"),
        (iso(300), float("inf"), "x", 1, RUN, "encoder"),
    ]
    out = clean.clean_readings(readings(spark, rows), SPEC).orderBy("ts").collect()
    assert [r["value"] for r in out] == [1.0, 1.0, 1.0, 1.0]


def test_offset_moves_the_utc_date(spark):
    df = spark.createDataFrame([("2022-11-23T23:30:00-05:00",), ("2022-11-23T23:30:00Z",), ("n/a",), ("",)], "time string")
    out = [r["date"] for r in clean.derive_date(df).collect()]
    assert out == ["2022-11-24", "2022-11-23", None, None]


def test_time_parsing_truncates_and_pads(spark):
    texts = ["2026-03-02T00:00:00.01Z", "2026-03-02T00:00:00.017Z", "2026-03-02T00:00:00.123999999Z",
             "2026-03-02T02:00:00+02:00", "2026-03-02 00:00:00Z", "2026-03-02"]
    df = spark.createDataFrame([(t,) for t in texts], "time string")
    ts = [r["ts"] for r in clean.parse_epoch_ms(df).collect()]
    base = 1772409600000
    assert ts == [base + 10, base + 17, base + 123, base, None, None]


def test_rejections_and_no_null_channel(spark):
    # Made-up rows exercising each rejection rule.
    rows = [
        ("n/a", 1.0, "x", 1, RUN, "encoder"),
        (iso(0), 1.0, "x", 9, RUN, "encoder"),
        (iso(0), 1.0, "x", 1, RUN, "camera"),
        (iso(0), 1.0, None, 1, RUN, "encoder"),
        (iso(0), 1.0, "fx", 1, RUN, "encoder"),
        (iso(0), 1.0, "\tx", 1, RUN, "encoder"),
        (iso(0), 1.0, "x ", 1, RUN, "encoder"),
        (iso(0), None, "x", 1, RUN, "encoder"),
    ]
    tagged = clean.validate_readings(readings(spark, rows), SPEC)
    reasons = [r["reject_reason"] for r in tagged.collect()]
    assert reasons == ["bad_time", "unknown_robot", "unknown_sensor", "field_mismatch", "field_mismatch",
                       "field_mismatch", "field_mismatch", None]
    assert tagged.count() == len(rows)


def test_raw_load_keeps_label_variants(spark):
    rows = [(iso(0), 1.0, " X", 1, RUN, "encoder"), (iso(0), 1.0, "x", 1, RUN, "encoder"),
            (iso(0), 1.0, "x", 1, RUN, "encoder"), (iso(0), float("nan"), "x", 1, RUN, "encoder"),
            (iso(0), float("nan"), "x", 1, RUN, "encoder")]
    raw = load_raw_readings(readings(spark, rows))
    assert raw.count() == 3
    assert raw.filter(F.col("ts").isNotNull()).count() == 0


def test_third_robot_is_a_spec_change(spark):
    chans = list(SensorSpec().channels) + [
        Channel(10, "encoder", f, f"{f}_10", "position", f, "mm", 12) for f in ("x", "y", "z")
    ]
    spec = SensorSpec(tuple(chans), segment_ms=500)
    rows = []
    for ms, v in ((0, 0.0), (1000, 3.0)):
        rows += [(iso(ms), v, "x", 10, RUN, "encoder"), (iso(ms), 0.0, "y", 10, RUN, "encoder"),
                 (iso(ms), 4.0 if ms else 0.0, "z", 10, RUN, "encoder")]
    unfilled = clean.unfilled_readings(readings(spark, rows), spec)
    grid = align.align_hold(align.pivot_channels(unfilled, spec), spec)
    assert "x_10" in grid.columns
    dist = {r["robot_id"]: r["distance"] for r in summary.total_distance(grid, spec).collect()}
    assert math.isclose(dist[10], 5.0) and dist[1] is None
