"""Every query with reference SQL gives the same rows as the SQL, on two table sets.

The SQL states each result independently, with joins where the jobs use a
single aggregation, so the comparison checks the plans, not just the code.
"""

from __future__ import annotations

import pytest

from tests.compare import duckdb_rows, mismatches
from typewise import jobs
from typewise.reference_sql import reference_sql

SQL = reference_sql()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, tables):
    folder = f"{data_dir}/{tables}"
    df = getattr(jobs, name)(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == columns
    problems = mismatches(actual, expected)
    assert not problems, "\n".join(problems)
