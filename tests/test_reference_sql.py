"""Each job with a plain SQL statement returns what the statement returns, on
the tables with nulls, repeated rows and repeated keys."""

import datetime as dt
import os

import duckdb
import pytest

from tablewright import jobs
from tablewright.operators.alerts_sql import ALERT_SQL
from tablewright.operators.relational_sql import TARGET_SQL
from tablewright.sources.pages_sql import PAGE_SQL

REFERENCE_SQL = {**ALERT_SQL, **PAGE_SQL, **TARGET_SQL}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(r):
    return tuple((v is None, str(_norm(v))) for v in r)


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for name in ("task_events", "dag_runs", "notice_deliveries", "page_snapshots", "group_target"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_its_sql(spark, odd, name):
    folder, con = odd
    got = sorted(map(_key, getattr(jobs, name)(spark, folder).collect()))
    want = sorted(map(_key, con.sql(REFERENCE_SQL[name]).fetchall()))
    assert got == want
