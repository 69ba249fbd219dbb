"""Atomic dataset versions, publishing rules and run-partitioned storage."""

import os
import tempfile

import pytest

from cellmetry.plans.refresh import publish_datasets
from cellmetry.sources.runstore import read_run, write_by_run
from cellmetry.sources.store import REPLACEMENTS, DatasetStore


def test_uncommitted_versions_are_invisible(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = DatasetStore(spark, root)
    store.write("t", spark.range(3))
    spark.range(100).write.parquet(os.path.join(root, "t", "000000000002-crashed"))
    assert store.read("t").count() == 3
    store.write("t", spark.range(5), tag="abc")
    assert store.read("t").count() == 5
    assert store.current_tag("t") == "abc"


def test_publish_refuses_output_inside_input(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = DatasetStore(spark, os.path.join(root, "out"))
    with pytest.raises(ValueError):
        publish_datasets({"x": spark.range(1)}, store, input_root=root)


def test_run_partitioned_store_prunes_and_keeps_ids(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "by_run")
    big = 8910095844186657261
    df = spark.createDataFrame([(big, 1, 1.0), (big + 1, 2, 2.0), (big, 5, 3.0)], "run_uuid long, ts long, x double")
    write_by_run(df, path, segment_ms=2)
    out = read_run(spark, path, df.schema, [big], t0=0, t1=3)
    assert [tuple(r) for r in out.collect()] == [(big, 1, 1.0)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "run_uuid" in plan


def test_create_commits_an_empty_typed_version_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = DatasetStore(spark, root)
    store.create("t", "a long, b string")
    assert store.read("t").count() == 0
    assert store.read("t").schema.simpleString() == "struct<a:bigint,b:string>"
    store.write("t", spark.range(2).selectExpr("id AS a", "'x' AS b"))
    store.create("t", "a long, b string")
    assert store.read("t").count() == 2


def _files(path):
    out = {}
    for d, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                with open(p, "rb") as fh:
                    out[p] = fh.read()
    return out


def test_incremental_refresh_leaves_other_runs_untouched(spark):
    from cellmetry.plans.refresh import RunStore
    from cellmetry.spec import SensorSpec
    from tests.util import iso, readings

    # Made-up runs: run A gets a late reading, run B gets nothing.
    run_a, run_b = 8910095844186657261, 8910095844186657262
    rows = []
    for run in (run_a, run_b):
        for ms in (0, 1000, 2000):
            rows += [(iso(ms), float(ms), f, 1, run, "encoder") for f in ("x", "y", "z")]
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    store = RunStore(spark, root, SensorSpec(segment_ms=1000))
    store.build(readings(spark, rows))
    before = _files(root)
    rows_b = sorted(map(tuple, store.read("clean").filter(f"run_uuid = {run_b}").collect()))
    late = [(iso(1500), 7.0, f, 1, run_a, "encoder") for f in ("x", "y", "z")]
    changed = store.refresh_runs(readings(spark, late))
    assert {r["run_uuid"] for r in changed.collect()} == {run_a}
    after = _files(root)
    assert before and all(after[p] == content for p, content in before.items())
    assert rows_b and sorted(map(tuple, store.read("clean").filter(f"run_uuid = {run_b}").collect())) == rows_b
    clean_a = store.read("clean").filter(f"run_uuid = {run_a}").count()
    assert clean_a == 12
    ids = [r["id"] for r in store.read("clean").select("id").collect()]
    assert len(ids) == len(set(ids))


def test_a_delivery_reaches_every_published_dataset(spark):
    from cellmetry.plans import refresh
    from cellmetry.plans.pipeline import Pipeline
    from cellmetry.spec import SensorSpec
    from tests.util import iso, readings

    # Made-up runs: a late packet for run 1, a re-sent one for run 2, nothing for run 3.
    def packet(run, ms):
        axes = [("encoder", f) for f in ("x", "y", "z")] + [("load_cell", f) for f in ("fx", "fy", "fz")]
        return [(iso(ms), float(run * ms), f, 1, run, sensor) for sensor, f in axes]

    first = readings(spark, [row for run in (1, 2, 3) for ms in (0, 1000, 2500) for row in packet(run, ms)])
    later = readings(spark, packet(1, 1500) + packet(2, 1000))
    spec, root = SensorSpec(segment_ms=1000), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refreshed, whole = DatasetStore(spark, f"{root}/refreshed"), DatasetStore(spark, f"{root}/whole")
    refresh.publish_datasets(refresh.stage_datasets(Pipeline(spark, "", spec=spec, raw=first)), refreshed)
    other = sorted(refreshed.read("load_cell_clean").filter("run_uuid = 3").collect())
    before = _files(f"{root}/refreshed")
    sizes = {r.dataset: (r.n_rows, r.n_refreshed_rows) for r in refresh.refresh_published(spark, refreshed, first, later, spec).collect()}
    assert sizes["load_cell_clean"] == (60, 42)
    assert all(_files(f"{root}/refreshed")[p] == content for p, content in before.items())
    refresh.publish_datasets(refresh.stage_datasets(Pipeline(spark, "", spec=spec, raw=first.unionByName(later))), whole)
    for name, _ in refresh.PUBLISHED:
        got, want = (store.read(name).drop("id") for store in (refreshed, whole))
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name
    done = sorted(refreshed.read("load_cell_clean").collect())
    assert [r for r in done if r.run_uuid == 3] == other and len({r.id for r in done}) == 60
    refresh.refresh_published(spark, refreshed, first, later, spec)
    assert sorted(refreshed.read("load_cell_clean").collect()) == done


def test_rows_of_runs_are_stored_in_order_of_time(spark, tmp_path):
    store = DatasetStore(spark, str(tmp_path))
    rows = spark.range(2000).selectExpr("id % 3 AS run_uuid", "(id * 7919) % 2000 AS ts")
    store.replace_runs("numbers", rows)
    for file in store.read("numbers").inputFiles():
        got = [(r.run_uuid, r.ts) for r in spark.read.parquet(file).collect()]
        assert got == sorted(got)


def test_runs_are_replaced_without_moving_rows(spark, tmp_path):
    store = DatasetStore(spark, str(tmp_path))
    rows = spark.range(0, 400, 1, 4).selectExpr("id % 5 AS run_uuid", "id AS ts", "spark_partition_id() AS task")
    store.replace_runs("numbers", rows)
    for file in store.read("numbers").inputFiles():
        assert spark.read.parquet(file).select("task").distinct().count() == 1
    run = spark.range(1, 2).toDF("run_uuid")
    for many in range(1, REPLACEMENTS + 3):
        store.replace_runs("numbers", spark.range(many).selectExpr("1L AS run_uuid", "id AS ts", "0 AS task"), run)
        assert dict(store.read("numbers").groupBy("run_uuid").count().collect()) == {0: 80, 1: many, 2: 80, 3: 80, 4: 80}
    assert len(store.parts("numbers")) <= 2 * REPLACEMENTS + 1
