"""Every job with expected-result SQL returns the rows that SQL states, on clean and odd tables."""

import pytest

from compare import assert_same_rows, duckdb_result, rows_of
from sectorwatch.plans import checks, feed, ingest, insights, lakes, served, streams, summaries
from sectorwatch.plans.expected import jobs_with_expected_sql, expected_sql

MODULES = (summaries, checks, served, feed, ingest, insights, lakes, streams)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", jobs_with_expected_sql())
def test_job_matches_expected_sql(spark, data_dir, tables, name):
    root = data_dir / tables
    result = job(name)(spark, str(root))
    expected = duckdb_result(expected_sql(name), root)
    actual = result.toPandas()
    assert list(actual.columns) == list(result.columns)
    assert set(expected.columns) == set(actual.columns), (sorted(expected.columns), sorted(actual.columns))
    cols = list(actual.columns)
    assert_same_rows(rows_of(actual, cols), rows_of(expected, cols), f"{name}@{tables}")
