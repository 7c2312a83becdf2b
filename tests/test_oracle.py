"""Every job with a DuckDB statement gives exactly that statement's rows."""

import pytest

from citylens.plans import catalog
from citylens.plans.oracle import ORACLE_SQL
from tests.compare import assert_same

JOBS = {name: getattr(catalog, name + "_job", None) or getattr(catalog, name, None)
        for name in ORACLE_SQL}
JOBS = {k: v for k, v in JOBS.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(JOBS[name](spark, data_dir), data_dir, ORACLE_SQL[name])
