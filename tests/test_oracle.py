"""Every query that has DuckDB SQL returns the same rows as its Spark job.

Runs on the smallest landed tables and, when present, on the copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from pitwall import jobs
from pitwall.plans.sql import oracle_queries
from pitwall.testing import compare_with_sql

QUERIES = sorted(oracle_queries())


def _folders(data_dir):
    out = [data_dir / "sf0.001"]
    odd = data_dir / "odd"
    if odd.exists():
        out.append(odd)
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_dir, name):
    sql = oracle_queries()[name]
    for folder in _folders(data_dir):
        df = getattr(jobs, name)(spark, str(folder))
        assert compare_with_sql(df, sql, str(folder)) == [], f"{name} at {folder.name}"
