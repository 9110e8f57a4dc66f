"""Table-level jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import pytest

import compare
from eventlake import queries
from eventlake.oracle import ORACLE_SQL


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, con, name):
    columns, want = compare.rows_of_sql(con, ORACLE_SQL[name])
    df = getattr(queries, name)(spark, sf001)
    assert df.columns == columns
    got = compare.rows_of_spark(df)
    assert not compare.diff(got, want), compare.diff(got, want)
