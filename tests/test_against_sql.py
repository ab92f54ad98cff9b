"""Each job that has reference SQL returns exactly the SQL's rows."""

import os

import pytest

from linkpulse import jobs
from linkpulse.sql import oracle_queries
from linkpulse.streaming import replay
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name, scale):
    base = os.path.join(data_dir(), scale)
    expected = duck(base).sql(SQL[name]).df()
    got = getattr(jobs, name, None) or getattr(replay, name)
    got = got(spark, base)
    assert_same(got, expected)
