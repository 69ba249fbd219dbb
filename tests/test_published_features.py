"""Features added to a published dataset."""

import pytest

from cellmetry.plans import refresh
from cellmetry.plans.pipeline import Pipeline
from cellmetry.sources.readings import read_readings
from cellmetry.sources.store import DatasetStore


def check_last_rows(published):
    """Distances only grow, and end at the run's total."""
    totals = {(r.run_uuid, r.robot_id): r.distance for r in published.read("load_cell_total_distance").collect()}
    for run, rows in published.read(refresh.FEATURES).toPandas().sort_values("ts").groupby("run_uuid"):
        for robot in (1, 2):
            walked, total = rows[f"distance_{robot}"], totals[run, robot]
            assert walked.dropna().is_monotonic_increasing
            assert walked.isna().all() if total is None else walked.iloc[-1] == pytest.approx(total)


def test_distances_join_published_features(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/odd"
    p = Pipeline(spark, root)
    published = DatasetStore(spark, str(tmp_path))
    refresh.publish_datasets(refresh.stage_datasets(p), published, tag="first")
    versions = {name: published.versions(name) for name, _ in refresh.PUBLISHED}
    old = published.read(refresh.FEATURES)

    def stop(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(published, "commit", stop)
        with pytest.raises(OSError, match="stopped"):
            refresh.add_distances(published, p.spec.with_segment(900))
    assert published.read(refresh.FEATURES).columns == old.columns

    new = refresh.add_distances(published, p.spec.with_segment(900))
    assert new.columns == [*old.columns, "distance_1", "distance_2"]
    assert new.select(*old.columns).exceptAll(old).isEmpty() and new.count() == old.count()
    now = {name: published.versions(name) for name, _ in refresh.PUBLISHED}
    assert [name for name in now if now[name] != versions[name]] == [refresh.FEATURES]
    assert published.current_tag(refresh.FEATURES) == "first"
    refresh.add_distances(published, p.spec)
    assert published.versions(refresh.FEATURES) == now[refresh.FEATURES]

    check_last_rows(published)
    # A later delivery keeps the added columns.
    refresh.refresh_published(spark, published, read_readings(spark, f"{root}/readings.parquet"), p.table("reading_updates"), p.spec)
    check_last_rows(published)
