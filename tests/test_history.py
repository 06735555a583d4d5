"""Refreshes per run, plan history, owners at a time, repairs and undone loads
against plain-Python versions of their rules."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests import bruteforce as bf
from tests import inputs
from tests.conftest import data_dir
from tidemark.plans import jobs
from tidemark.plans import loader as ld
from tidemark.sources.raw_table import RawTable


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_dir(), "odd")


def runs_of(base):
    return sorted((r["run_id"], bf.utc(r["poll_at"]), r["fails_before"]) for r in bf.read(base, "sync_runs"))


def plan_versions(base):
    """plan -> [(merge order, log row)] of what each run merged."""
    by_change = {r["change_id"]: r for r in bf.read(base, "plan_changes")}
    runs, found, seen = runs_of(base), defaultdict(list), {}
    targets = lambda upto: bf.simulate(base, names=("savings_plan",), runs=[r for r in runs if r[2] != "savings_transaction"][:upto])[0]["savings_plan"]
    for upto in range(1, len([r for r in runs if r[2] != "savings_transaction"]) + 1):
        for key, held in targets(upto).items():
            if seen.get(key) != held["run_id"]:
                seen[key] = held["run_id"]
                found[key].append(by_change[held["change_id"]])
    return found


def naive(ts):
    return ts and bf.utc(ts).replace(tzinfo=None)


def test_history_and_owners(spark, odd):
    want = plan_versions(odd)
    found = defaultdict(list)
    for r in jobs.snapshot_savings_plans(spark, odd).collect():
        found[r.plan_id].append((r.valid_from, r.valid_to, r.customer_uid, r.status))
    assert set(found) == set(want)
    for plan, versions in want.items():
        starts = [naive(v["updated_at"]) for v in versions]
        assert sorted(found[plan], key=lambda r: r[0]) == [
            (start, end, v["customer_uid"], v["status"]) for v, start, end in zip(versions, starts, [*starts[1:], None])
        ]
    assert max(map(len, want.values())) > 2

    facts = {r.txn_id: r for r in jobs.fct_transactions(spark, odd).collect()}
    owners = jobs.txn_owner_at_time(spark, odd).collect()
    assert len(owners) == len(facts)
    for r in owners:
        versions = want.get(r.plan_id, [])
        begun = [v for v in versions if r.txn_timestamp and naive(v["updated_at"]) <= r.txn_timestamp] or versions[:1]
        assert r.owner_then == (begun[-1]["customer_uid"] if begun and r.txn_timestamp else None)
        assert (r.owner_now, r.plan_id) == (facts[r.txn_id].user_id, facts[r.txn_id].plan_id)
    assert any(r.owner_then != r.owner_now for r in owners)


def test_extending_again_keeps_closed_versions(spark, odd):
    before = {tuple(r) for r in jobs.snapshot_savings_plans(spark, odd).collect()}
    assert {tuple(r) for r in jobs.snapshot_savings_plans(spark, odd).collect()} == before


def test_repair(spark, odd):
    targets, _ = bf.simulate(odd)
    rows = {n: bf.read(odd, bf.LOG_FILES[n]) for n in bf.ORDER}
    at = runs_of(odd)[-1][1]
    no_document = {r["change_id"] for r in rows["users"] if r["doc"] is None}
    want = {(n, k): (v["cursor"], "kept") for n in bf.ORDER for k, v in targets[n].items()}
    for n in bf.ORDER:
        for k, (cursor, change) in bf.records_at(rows, n, at).items():
            if n == "users" and change in no_document:
                continue
            if k not in targets[n] or targets[n][k]["change_id"] != change:
                want[n, k] = (at if cursor is bf.ABSENT else cursor, "replaced" if k in targets[n] else "inserted")
    found = jobs.repair_raw_tables(spark, odd).collect()
    assert {(r.source, r.record_key): (bf.utc(r.cursor and r.cursor.astimezone()), r.action) for r in found} == want
    assert len(found) == len(want) and {a for _, a in want.values()} == {"kept", "inserted", "replaced"}


def test_a_second_repair_writes_nothing(spark, tmp_path):
    base = inputs.build(str(tmp_path))
    res = jobs.run_full_schedule(spark, base)
    for source in jobs.sources(spark, base):
        table = res.warehouse.raw(source.name)
        ld.repair_source(res.warehouse, source, 90, res.runs[-1].poll_micros)
        version = table.current_version()
        assert ld.repair_source(res.warehouse, source, 91, res.runs[-1].poll_micros).count() == 0
        assert table.current_version() == version


def test_undone_loads_leave_no_trace(spark, odd):
    runs = runs_of(odd)
    kept = [r for r in runs if r[0] < 20] + [(runs[-1][0] + 1, runs[-1][1], None)]
    targets, _ = bf.simulate(odd, runs=kept)
    want = {(n, k): v["run_id"] for n in bf.ORDER for k, v in targets[n].items()}
    assert {(r.source, r.record_key): r.loaded_run_id for r in jobs.undo_bad_loads(spark, odd).collect()} == want


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Without the transaction whose amount no cent column can hold."""
    folder = inputs.build(str(tmp_path_factory.mktemp("history")))
    path = f"{folder}/txn_changes.parquet"
    inputs._write(path, [r for r in pq.read_table(path).to_pylist() if r["txn_id"] != "TX"], inputs.TXN_SCHEMA)
    return folder


def test_models_after_every_run(spark, small):
    """User models show a text cursor's wall-clock digits, whatever its offset."""
    runs = runs_of(small)
    docs = {r["change_id"]: json.loads(r["doc"]) for r in bf.read(small, "user_docs") if r["doc"]}

    def shown(held):
        text = docs.get(held["change_id"], {}).get("last_updated_at")
        return datetime.fromisoformat(text).replace(tzinfo=None) if isinstance(text, str) else naive(held["cursor"])

    sources = {"stg_users": "users", "dim_users": "users", "stg_savings_plans": "savings_plan", "dim_savings_plans": "savings_plan"}
    want, built = {}, {}
    for n, run in enumerate(runs, 1):
        targets, _ = bf.simulate(small, runs=runs[:n])
        for model in ("stg_users", "stg_savings_plans", "stg_savings_transactions", "dim_users", "dim_savings_plans", "fct_transactions"):
            held = targets[sources.get(model, "savings_transaction")].values()
            times = [shown(v) if "users" in model else naive(v["cursor"]) for v in held]
            now = (len(held), max(times, default=None))
            if model.startswith("stg"):
                want[run[0], model] = ("view", *now)
            else:
                built[model] = now if run[2] is None else built.get(model, (0, None))
                want[run[0], model] = ("table", *built[model])
    found = {(r.run_id, r.model): (r.kind, r.n_rows, r.latest_change) for r in jobs.refresh_marts_per_run(spark, small).collect()}
    assert found == want


def test_lapsed_stamps_are_listed(spark, small, tmp_path):
    """A made-up user dated far ahead keeps later stamps from loading."""
    base = inputs.build(str(tmp_path))
    path = f"{base}/user_docs.parquet"
    rows = pq.read_table(path).to_pylist()
    first, *_, last = runs_of(base)
    ahead = {"_id": {"$oid": "ahead"}, "Uid": "u-ahead", "last_updated_at": {"$date": "2090-01-01T00:00:00Z"}}
    for n, (doc, at) in enumerate([(ahead, first[1] - timedelta(hours=1)), ({"_id": {"$oid": "late"}, "Uid": "u-late"}, first[1] + timedelta(hours=1))]):
        rows.append({"change_id": 9900 + n, "committed_at": at, "op": "insert", "doc_key": doc["_id"]["$oid"], "doc": json.dumps(doc)})
    inputs._write(path, rows, inputs.USER_SCHEMA)
    found = {r.doc_id: (r.run_id, r.stamped_at.astimezone().timestamp()) for r in jobs.backfill_cursor(spark, base).collect()}
    assert found["late"] == (last[0], last[1].timestamp())
    targets, _ = bf.simulate(base)
    loaded = {k: (v["run_id"], v["cursor"].timestamp()) for k, v in targets["users"].items() if v["stamped"]}
    assert loaded.items() <= found.items() and "late" not in loaded


def test_upkeep_keeps_recent_versions_whole(spark, small):
    runs, days = runs_of(small), 20
    targets, reports = bf.simulate(small)
    polls = {run: at for run, at, _ in runs}
    want, expired = {}, 0
    for n in bf.ORDER:
        merges = [r["run_id"] for r in reports if r["source"] == n and r["merged"] and r["extracted"]]
        for version, run in enumerate(merges, 1):
            if version < len(merges) and polls[merges[version]] <= runs[-1][1] - timedelta(days=days):
                expired += 1
                continue
            held = bf.simulate(small, runs=[r for r in runs if r[0] <= run])[0][n]
            want[n, version] = (run, len(held), sum(targets[n][k]["run_id"] != v["run_id"] for k, v in held.items()))
    found = jobs.raw_table_upkeep(spark, small, days).collect()
    assert {(r.source, r.version): (r.run_id, r.n_rows, r.n_outdated) for r in found} == want
    assert expired and len(want) > 3


def test_expired_versions_are_gone_and_later_ones_unchanged(spark, small):
    wh = jobs.run_full_schedule(spark, small).warehouse
    table, users = wh.raw("savings_transaction"), wh.raw("users")
    newest = table.current_version()
    rows = lambda t, v=None: {(r.record_key, r.change_id) for r in t.read(v).collect()}
    before = {v: rows(table, v) for v in range(2, newest + 1)}
    assert before and table.expire(2) == [] and table.expire(2) == []
    for t in (table, RawTable(spark, table.path)):
        assert {v: rows(t, v) for v in before} == before and rows(t) == before[newest]
        with pytest.raises(ValueError):
            t.read(1)
    foreign = [f"{users.path}/base={b}" for b in users.bases() if b < users.current_version()]
    assert foreign and RawTable(spark, users.path).expire(users.current_version()) == foreign
    assert rows(users, 1)
