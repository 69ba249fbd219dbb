"""Dropouts filled by a later delivery, against plain Python."""

from collections import defaultdict

import pytest

from cellmetry.operators import clean, summary
from cellmetry.plans.pipeline import Pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gap_recovery(spark, data_dir, folder):
    p = Pipeline(spark, f"{data_dir}/{folder}")
    spec = p.spec.with_segment(700)
    late = clean.accepted(clean.validate_readings(clean.enforce_schema(p.table("reading_updates")), spec))
    gaps = summary.sensor_gaps(p.unfilled, p.spec).persist()
    ticks = defaultdict(set)
    for r in late.select(*summary.STREAM_KEY, "ts").distinct().collect():
        ticks[r.run_uuid, r.robot_id, r.sensor_type].add(r.ts)
    wanted = set()
    for g in gaps.collect():
        times = sorted(t for t in ticks[g.run_uuid, g.robot_id, g.sensor_type] if g.gap_start < t < g.gap_end)
        silence = max(b - a for a, b in zip([g.gap_start, *times], [*times, g.gap_end]))
        wanted.add((*g, len(times), silence, silence <= 5 * spec.sensor_intervals()[g.robot_id, g.sensor_type]))
    got = [tuple(r) for r in summary.gap_recovery(gaps, late, spec).collect()]
    assert set(got) == wanted and len(got) == len(wanted)
    assert any(row[6] for row in wanted)
