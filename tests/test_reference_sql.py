"""Spark jobs against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from tidemark.plans import audits, jobs
from tidemark.plans import reference_sql as ref

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TABLES = ("user_docs", "plan_changes", "txn_changes", "sync_runs")

CASES = [
    (jobs.plan_source_as_of, ref.PLAN_STATE_AT_MID_2024),
    (jobs.txn_source_as_of, ref.TXN_STATE_AT_MID_2024),
    (jobs.user_source_as_of, ref.USER_STATE_AT_MID_2024),
    (jobs.changed_plans_since, ref.PLANS_CHANGED_IN_JUNE_2024),
    (jobs.changed_transactions_since, ref.TXNS_CHANGED_IN_JUNE_2024),
    (audits.check_primary_key, ref.REPEATED_INSERT_KEYS),
    (audits.check_foreign_key, ref.DANGLING_PLAN_REFERENCES),
]


def _norm(v):
    if isinstance(v, datetime):
        return (v - EPOCH) // (datetime(1970, 1, 1, 0, 0, 0, 1, tzinfo=timezone.utc) - EPOCH)
    if v is None:
        return None
    return str(v)


def _spark_rows(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(None if v is None else str(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _duck_rows(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(None if _norm(v) is None else str(_norm(v)) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    base = os.path.join(data_dir(), folder)
    assert _spark_rows(job(spark, base)) == _duck_rows(base, sql)
