"""A plain-Python statement of the load rules, used only to check the Spark
jobs on small inputs.  It holds every row in memory and loops run by run.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ABSENT = object()
ORDER = ("users", "savings_transaction", "savings_plan")
LOG_FILES = {"users": "user_docs", "savings_transaction": "txn_changes", "savings_plan": "plan_changes"}
LOG_KEYS = {"users": "doc_key", "savings_transaction": "txn_id", "savings_plan": "plan_id"}


def utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def read(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def state_at(rows: list[dict], key: str, at: datetime) -> dict[str, dict]:
    best: dict = {}
    for r in rows:
        if utc(r["committed_at"]) > at:
            continue
        k = r[key]
        order = (utc(r["committed_at"]), r["change_id"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: r for k, (_, r) in best.items() if r["op"] != "delete"}


def parse_instant(text: str) -> datetime:
    return utc(datetime.fromisoformat(text.replace("Z", "+00:00")))


def doc_cursor(doc: dict):
    """The document's cursor as an instant, None when null, ABSENT when missing."""
    if "last_updated_at" not in doc:
        return ABSENT
    v = doc["last_updated_at"]
    if v is None:
        return None
    if isinstance(v, dict):
        return parse_instant(v["$date"])
    return parse_instant(v)


def doc_id(doc: dict) -> str:
    v = doc["_id"]
    return v["$oid"] if isinstance(v, dict) else str(v)


def records_at(base_rows: dict[str, list[dict]], source: str, at: datetime) -> dict[str, tuple]:
    """key -> (cursor or None/ABSENT, change_id) for the source state at ``at``."""
    state = state_at(base_rows[source], LOG_KEYS[source], at)
    out = {}
    for r in state.values():
        if source == "users":
            if r["doc"] is None:  # a change without a document: never loadable
                out[r["doc_key"]] = (None, r["change_id"])
                continue
            d = json.loads(r["doc"])
            out[doc_id(d)] = (doc_cursor(d), r["change_id"])
        else:
            out[r[LOG_KEYS[source]]] = (utc(r["updated_at"]), r["change_id"])
    return out


def simulate(base: str, names=ORDER, lookback=timedelta(0), runs=None):
    """Run the schedule; returns (targets, reports) where targets maps
    source -> key -> dict(cursor, run_id, stamped, change_id)."""
    rows = {n: read(base, LOG_FILES[n]) for n in names}
    if runs is None:
        runs = sorted(
            ((r["run_id"], utc(r["poll_at"]), r["fails_before"]) for r in read(base, "sync_runs")),
        )
    targets = {n: {} for n in names}
    reports = []
    for run_id, poll, fails in runs:
        stop = ORDER.index(fails) if fails in ORDER else len(ORDER)
        for n in names:
            pos = ORDER.index(n)
            if pos > stop:
                break
            tgt = targets[n]
            cursors = [v["cursor"] for v in tgt.values() if v["cursor"] is not None]
            wm = max(cursors) if cursors else EPOCH
            batch = {}
            for k, (cur, cid) in records_at(rows, n, poll).items():
                stamped = False
                if cur is ABSENT:
                    if k in tgt:
                        continue
                    cur, stamped = poll, True
                if cur is None or cur <= wm - lookback:
                    continue
                batch[k] = {"cursor": cur, "run_id": run_id, "stamped": stamped, "change_id": cid}
            report = {"run_id": run_id, "source": n, "watermark": wm, "extracted": len(batch), "merged": pos != stop}
            if pos == stop:
                report.update(updated=0, inserted=0, target_rows=len(tgt))
                reports.append(report)
                break
            inserted = sum(1 for k in batch if k not in tgt)
            tgt.update(batch)
            report.update(updated=len(batch) - inserted, inserted=inserted, target_rows=len(tgt))
            reports.append(report)
    return targets, reports
