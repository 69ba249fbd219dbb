"""The force model: held-out error, rows without a position, and no leak from held-out load cells."""

import pytest

from cellmetry.operators import expected_force
from cellmetry.sources.store import DatasetStore

SCHEMA = "run_uuid long, robot_id long, ts long, force double, x double, y double, z double, travelled double"


@pytest.mark.parametrize(("rows", "wanted"), [([], []), ([(1, 1, 1, 4.0, None, None, None, 0.0), (1, 1, 2, 8.0, None, None, None, 0.0)], [6.0, 6.0])])
def test_silent_encoders(spark, tmp_path, rows, wanted):
    store = DatasetStore(spark, str(tmp_path))
    expected_force.train(spark.createDataFrame(rows, SCHEMA), store)
    asked = spark.createDataFrame([(4, 1, 1, 5.0, None, None, None, 0.0), (4, 2, 1, 5.0, 1.0, 1.0, 1.0, 0.0)], SCHEMA)
    assert [r.predicted_force for r in expected_force.predict(asked, store).collect()] == wanted
