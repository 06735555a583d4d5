"""Physical plans: filters reach the Parquet scan, columns are pruned, and
no job runs Python per row."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from tidemark.plans import audits, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_commit_filter_and_pruning_reach_the_scan(spark):
    base = os.path.join(data_dir(), "sf0.001")
    plan = _plan(jobs.txn_source_as_of(spark, base))
    assert "PushedFilters: [IsNotNull(committed_at), LessThanOrEqual(committed_at" in plan
    plan = _plan(audits.check_primary_key(spark, base))
    assert "ReadSchema: struct<op:string,txn_id:string>" in plan


def test_no_python_in_job_plans(spark):
    base = os.path.join(data_dir(), "sf0.001")
    for job in (jobs.fct_transactions, jobs.sync_all_runs, audits.reconcile_source_target, jobs.documents_to_raw):
        plan = _plan(job(spark, base))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
