"""Jobs that have a DuckDB statement agree with it on the sf0.01 tables."""

import pytest

from seastate.plans import jobs
from seastate.sql_statements import load_all
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

SQL = load_all()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, tables, name, table_set):
    root = tables(table_set)
    df = getattr(jobs, name)(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), SQL[name], df.columns)
    missing, extra = diff(want, got)
    assert not missing and not extra, f"{name}: missing {missing} extra {extra}"
    assert len(got) == len(want)
