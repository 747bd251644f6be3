"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from wardflow.plans import jobs, queries, reference_sql
from wardflow.streaming import jobs as streams

QUERIES = {name: next(getattr(m, name) for m in (queries, jobs, streams) if hasattr(m, name))
           for name in reference_sql.all_sql()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    con = duck(base)
    expected_rel = con.execute(reference_sql.query_sql(name))
    columns = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    df = QUERIES[name](spark, base)
    assert df.columns == columns, f"{name}: columns {df.columns} != {columns}"
    assert_same_rows(df.collect(), expected, f"{name}@{scale}")
