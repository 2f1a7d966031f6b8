"""Every query agrees with its independent DuckDB formulation, on a clean delivery and on
a small delivery full of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from deliveries import ODD, SMALL, normalize, rows_of

from claimslake import jobs
from claimslake.plans.reference_sql import reference_queries
from claimslake.sources.tables import RAW_COLUMNS

REFERENCE = reference_queries()


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in list(RAW_COLUMNS) + ["landing_archives"]:
        path = os.path.join(source_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("source_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, name, source_dir):
    got = rows_of(getattr(jobs, name)(spark, source_dir))
    want = duckdb_rows(source_dir, REFERENCE[name])
    assert Counter(got) == Counter(want)
