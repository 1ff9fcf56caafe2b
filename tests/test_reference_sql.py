"""Every job with reference SQL matches DuckDB's answer on the shared tables."""

import os

import pytest

from compare import diff, duckdb_rows, normalized
from tagtide.plans import dump_jobs, handoff_jobs, refresh_jobs, report_jobs
from tagtide.plans.oracle import oracle_queries

JOBS = {}
for module in (dump_jobs, handoff_jobs, report_jobs, refresh_jobs):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

QUERIES = sorted(oracle_queries().items())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables folder {request.param}")
    return path


@pytest.mark.parametrize("name, sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_reference_sql(spark, tables, name, sql):
    columns, expected = duckdb_rows(tables, sql)
    result = JOBS[name](spark, tables)
    assert result.columns == columns
    got, want = normalized(result.collect()), normalized(expected)
    assert got == want, diff(want, got)
