"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from aerocast import jobs
from tests.conftest import data_root
from tests.oracle_support import diff, run_sql, sql_files

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(sql_files()))
def test_query_matches_expected_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    with open(sql_files()[name]) as f:
        cols, expected = run_sql(f.read(), data_dir)
    assert df.columns == cols
    problems = diff(df.collect(), expected)
    assert not problems, "\n".join(problems)
