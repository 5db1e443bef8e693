"""Every warehouse query with specification SQL matches DuckDB.

Run over the sf0.01 tables and over the small tables with nulls, repeated
rows and repeated keys (whose taxonomy also lists a childless top-level
aspect).
"""

from __future__ import annotations

import os

import pytest

from aspectra import jobs
from aspectra.oracles import oracle_queries
from tests.compare import assert_same
from tests.conftest import data_root

NAMES = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_specification_sql(spark, folder, name):
    root = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, root), oracle_queries()[name], root)
