"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from cellmetry.plans import queries
from cellmetry.plans.reference_sql import REFERENCE_SQL
from tests.compare import compare, duck

JOBS = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))


@pytest.fixture(scope="module", params=["odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, root, name):
    con = duck(root)
    problems = compare(getattr(queries, name)(spark, root), con, REFERENCE_SQL[name], ordered=name == "order_by_time")
    assert not problems, "\n".join(problems)
