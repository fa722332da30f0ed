"""Every job with DuckDB SQL returns exactly the rows that SQL states.

Run over three folders: two scales of the generated tables and a small copy
with extra nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from trendforge.operators.sql import oracle_queries, oracle_sql
from trendforge.plans import jobs

# Streaming jobs need landed files; their checks live with the landing step.
NAMES = sorted(n for n in oracle_queries() if hasattr(jobs, n))
FOLDERS = ["sf0.01", "sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, oracle_sql(name), data_dir)
