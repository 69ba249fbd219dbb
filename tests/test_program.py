"""Recognition of programs: held-out parts get their own, and parts that left no trace get some."""

from cellmetry.operators import program
from cellmetry.plans.forming import recognize_program
from cellmetry.sources.store import DatasetStore


def test_held_out_parts(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        rows = recognize_program(spark, f"{data_dir}/{folder}").collect()
        noted = [r for r in rows if r.program]
        assert noted and all(r.program == r.predicted_program for r in noted)
        assert all(r.predicted_program for r in rows) and len({r.run_uuid for r in rows}) == len(rows)


def test_parts_without_traits(spark, tmp_path):
    store = DatasetStore(spark, str(tmp_path))
    schema = "run_uuid long, traits array<string>, program string"
    assert not program.train(spark.createDataFrame([], schema), store)
    known = [(1, ["spot 1 1 1"], "ring"), (2, ["spot 1 1 2"], "ring"), (3, ["spot 1 9 9", "spot 1 9 8"], "square")]
    assert program.train(spark.createDataFrame(known, schema), store)
    asked = spark.createDataFrame([(4, [], None), (5, ["spot 1 9 9"], None), (6, ["spot 2 5 5"], None)], schema)
    assert {r.run_uuid: r.predicted_program for r in program.recognize(asked, store).collect()} == {4: "ring", 5: "square", 6: "ring"}


def test_traits(spark):
    ticks = [(1, 1, 39.0, -1.0, 260.0), (1, 1, 21.0, -20.0, 499.0), (1, 2, None, None, 3.0), (2, 1, None, None, None)]
    rows = program.traits(spark.createDataFrame(ticks, "run_uuid long, robot_id long, x double, y double, force double")).collect()
    assert [(r.run_uuid, sorted(r.traits)) for r in rows] == [(1, ["force 1 1", "force 2 0", "spot 1 1 -1"])]
