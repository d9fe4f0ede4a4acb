"""Jobs against their DuckDB statements over the same tables (sf0.01 and the odd table)."""

import glob
import os
from collections import Counter

import duckdb
import pytest

from lares.jobs import geocoding, parsing, serving
from lares.jobs.sql_reference import REFERENCE_SQL

JOBS = {
    "best_geocode_candidate": geocoding.best_geocode_candidate,
    "furnished_label": serving.furnished_label,
    "drop_repeated_headers": parsing.drop_repeated_headers,
    "parse_snapshot_date": parsing.parse_snapshot_date,
    "distinct_snapshot_dates": parsing.distinct_snapshot_dates,
}


def _duck(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    expected = Counter(tuple(_norm(v) for v in r) for r in _duck(folder, REFERENCE_SQL[name]))
    got = Counter(tuple(_norm(v) for v in r) for r in JOBS[name](spark, folder).collect())
    assert got == expected
