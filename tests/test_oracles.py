"""Each job that has a SQL statement of its result matches that statement,
run by DuckDB over the same tables, on the small sample and on the copy with
NULLs, repeated rows and repeated keys."""

import pytest

from haulpath.plans.sql import oracle_queries
from tests.jobs import job
from tests.oracle_compare import diff

ORACLES = oracle_queries()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, name, sample):
    base = f"{data_dir}/{sample}"
    problems = diff(job(name)(spark, base), ORACLES[name], base)
    assert not problems, "\n".join(problems)
