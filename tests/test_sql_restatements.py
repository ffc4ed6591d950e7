"""Data-mart jobs against their plain-SQL restatements on the shared test tables."""

from __future__ import annotations

import pytest

from arrearscope.plans import datamart, datamart_sql, surveillance
from arrearscope.streaming import jobs as streaming_jobs
from frames import diff_rows, duckdb_rows

TABLES = ["attributes", "financials", "clickstream", "lms"]
JOBS = {
    name: getattr(datamart, name, None) or getattr(surveillance, name, None) or getattr(streaming_jobs, name)
    for name in datamart_sql.QUERIES
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return str(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables_dir, name):
    df = JOBS[name](spark, tables_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, sql_rows = duckdb_rows(datamart_sql.QUERIES[name], {t: f"{tables_dir}/{t}.parquet" for t in TABLES})
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    assert diff_rows(spark_rows, sql_rows) == []
