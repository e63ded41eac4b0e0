"""Every job that has reference SQL returns exactly the rows that SQL states.

Runs on the dirty ``odd`` tables (nulls, repeated rows and keys) and on the
smallest scale factor.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_with_views
from tests.conftest import data_root
from loadline.plans.catalog import JOBS
from loadline.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    actual = JOBS[name](spark, data_dir).toPandas()
    expected = duckdb_with_views(data_dir).execute(SQL[name]).df()
    assert_same_rows(actual, expected, f"{name}@{folder}")
