"""Each job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from candlekit.plans import catalog
from compare import assert_same_rows, duck

CASES = sorted(catalog.reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf_dir, name):
    sql = catalog.reference_sql()[name]
    job = catalog.jobs()[name]
    assert_same_rows(job(spark, sf_dir), duck(sf_dir, sql))


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = str(data_root / "odd")
    sql = catalog.reference_sql()[name]
    job = catalog.jobs()[name]
    assert_same_rows(job(spark, folder), duck(folder, sql))
