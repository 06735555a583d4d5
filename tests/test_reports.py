"""Reports over the loaded tables, recomputed from their rows."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import bruteforce as bf
from tests import inputs
from tests.conftest import data_dir
from tidemark.plans import jobs


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Without the transaction whose amount no cent column can hold."""
    folder = inputs.build(str(tmp_path_factory.mktemp("reports")))
    path = f"{folder}/txn_changes.parquet"
    inputs._write(path, [r for r in pq.read_table(path).to_pylist() if r["txn_id"] != "TX"], inputs.TXN_SCHEMA)
    return folder


def test_amounts_by_currency(spark, small):
    want = defaultdict(lambda: [0, None])
    for r in jobs.fct_transactions(spark, small).collect():
        total = want[r.txn_timestamp and r.txn_timestamp.date(), r.currency and r.currency.strip().upper(), r.side and r.side.strip().lower()]
        total[0] += 1
        total[1] = total[1] if r.amount is None else (total[1] or 0) + r.amount
    found = jobs.fct_amount_by_currency(spark, small).collect()
    assert {(r.txn_date, r.currency, r.side): [r.n_txns, r.total_amount] for r in found} == dict(want)
    assert {r.currency for r in found} == {"USD"} and {r.side for r in found} == {"buy"}


def test_monthly_statements(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    months = defaultdict(lambda: [0, 0])
    for r in jobs.fct_transactions(spark, folder).collect():
        side = (r.side or "").strip().lower()
        if None not in (r.user_id, r.amount, r.currency, r.txn_timestamp) and r.deleted_at is None and side in ("buy", "sell"):
            months[r.user_id, r.currency.strip().upper(), r.txn_timestamp.date().replace(day=1)][side == "sell"] += r.amount
    want, balance = set(), defaultdict(int)
    for (user, currency, month), (bought, sold) in sorted(months.items()):
        opening = balance[user, currency]
        balance[user, currency] += bought - sold
        want.add((user, currency, month, opening, bought, sold, balance[user, currency]))
    found = jobs.monthly_user_statements(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 100


def test_version_history(spark, small):
    _, reports = bf.simulate(small)
    found = jobs.merge_versions_per_table(spark, small).collect()
    for name in jobs.SOURCE_ORDER:
        merges = [(r["run_id"], r["target_rows"]) for r in reports if r["source"] == name and r["merged"] and r["extracted"]]
        rows = sorted(r for r in found if r.source == name)
        assert [(r.version, r.run_id, r.n_rows) for r in rows] == [(n, *m) for n, m in enumerate(merges, 1)]
        assert [r.watermark for r in rows] == sorted({r.watermark for r in rows})
