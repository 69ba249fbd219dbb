"""Appending to the stored clean table."""

from collections import Counter

import pytest

from cellmetry.plans import queries
from cellmetry.plans.pipeline import Pipeline
from cellmetry.sources.store import DatasetStore

VALUES = ["run_uuid", "ts", "date", "robot_id", "field", "sensor_type", "value"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_of_both_deliveries_once_each(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    first = [tuple(r) for r in Pipeline(spark, root).clean.collect()]
    store = DatasetStore(spark, str(tmp_path))
    store.write("load_cell_clean", Pipeline(spark, root).clean)
    added = queries.append_legacy(spark, root, store)
    again = queries.append_legacy(spark, root, store)
    whole = [tuple(r) for r in store.read("load_cell_clean").collect()]
    assert len(whole) == len(first) + added.count() + again.count()
    assert len({r[0] for r in whole}) == len(whole)
    assert set(first) <= set(whole)
    legacy = queries.ingest_legacy_readings(spark, root)
    assert Counter(map(tuple, added.select(VALUES).collect())) == Counter(map(tuple, legacy.select(VALUES).collect()))
    assert store.read("load_cell_quarantine").count() > 0


def test_a_stop_before_the_commit_changes_nothing(spark, tmp_path, monkeypatch):
    store = DatasetStore(spark, str(tmp_path))
    store.append("t", spark.range(3))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            store.append("t", spark.range(5))
    assert store.read("t").count() == 3
    store.append("t", spark.range(5))
    assert store.read("t").count() == 8
    store.write("t", spark.range(1))
    assert store.read("t").count() == 1
