"""Small source tables built by the tests.  Every row is made up for the
tests; the odd rows (redeliveries, deletes, null, epoch, future and late
cursors, missing cursor fields, orphans) are the point."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

UTC = timezone.utc
TS = pa.timestamp("us", tz="UTC")
DEC = pa.decimal128(38, 18)


def t(*args) -> datetime:
    return datetime(*args, tzinfo=UTC)


def _write(path, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


USER_SCHEMA = pa.schema(
    [("change_id", pa.int64()), ("committed_at", TS), ("op", pa.string()), ("doc_key", pa.string()), ("doc", pa.string())]
)
PLAN_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()), ("committed_at", TS), ("op", pa.string()), ("plan_id", pa.string()),
        ("product_type", pa.string()), ("customer_uid", pa.string()), ("amount", DEC), ("frequency", pa.string()),
        ("start_date", pa.date32()), ("end_date", pa.date32()), ("status", pa.string()), ("created_at", TS),
        ("updated_at", TS), ("deleted_at", TS),
    ]
)
TXN_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()), ("committed_at", TS), ("op", pa.string()), ("txn_id", pa.string()),
        ("plan_id", pa.string()), ("amount", DEC), ("currency", pa.string()), ("side", pa.string()), ("rate", DEC),
        ("txn_timestamp", TS), ("updated_at", TS), ("deleted_at", TS), ("memo", pa.string()),
    ]
)
RUN_SCHEMA = pa.schema([("run_id", pa.int64()), ("poll_at", TS), ("fails_before", pa.string())])


def oid(i: int) -> str:
    return f"{i:024x}"


def user_doc(i: int, cursor, **extra) -> str:
    d = {"_id": {"$oid": oid(i)}, "Uid": f"cus_{i:012x}", "firstName": f" Ñame{i} ", "lastName": "Doe", "occupation": "Engineer", "state": "ca"}
    if cursor is not ABSENT:
        d["last_updated_at"] = cursor
    d.update(extra)
    return json.dumps(d)


ABSENT = object()


def build(folder: str) -> str:
    """Write user_docs, plan_changes, txn_changes and sync_runs to ``folder``."""
    users = []
    cid = iter(range(1000, 10_000))

    def u(at, op, i, doc):
        users.append({"change_id": next(cid), "committed_at": at, "op": op, "doc_key": oid(i), "doc": doc})

    u(t(2023, 1, 10), "insert", 1, user_doc(1, {"$date": "2023-01-10T00:00:00.250Z"}))
    u(t(2023, 2, 15, 12), "update", 1, user_doc(1, "2023-02-15T14:00:00.000001+02:00", tags=["a", "b"]))
    u(t(2023, 1, 20), "insert", 2, user_doc(2, ABSENT))  # no cursor field: stamped
    u(t(2023, 1, 21), "insert", 3, user_doc(3, None))  # explicit null cursor: never loaded
    u(t(2023, 1, 22), "insert", 4, json.dumps({"_id": {"$oid": oid(4)}, "uid": "cus_lower", "firstName": None, "last_updated_at": "2023-01-22T00:00:00"}))
    u(t(2023, 1, 23), "insert", 5, user_doc(5, {"$date": "2023-01-23T00:00:00Z"}))
    u(t(2023, 2, 2), "delete", 5, None)
    users.append(dict(users[-1]))  # redelivered delete
    u(t(2023, 3, 20), "insert", 6, user_doc(6, {"$date": "2023-01-05T00:00:00Z"}))  # late: below the watermark
    u(t(2023, 1, 25), "insert", 7, user_doc(7, ABSENT, kyc={"level": 2}))
    u(t(2023, 3, 25), "update", 7, user_doc(7, ABSENT, bio="x" * 500))  # loaded key, still cursorless
    u(t(2023, 3, 26), "insert", 8, user_doc(8, ABSENT))
    _write(f"{folder}/user_docs.parquet", users, USER_SCHEMA)

    plans = []

    def p(at, op, pid, owner="cus_000000000001", amount="100.005", updated=None, status="active", deleted=None):
        row = {"change_id": next(cid), "committed_at": at, "op": op, "plan_id": pid}
        if op != "delete":
            row.update(
                product_type=" Savings", customer_uid=owner, amount=Decimal(amount) if amount is not None else None,
                frequency="monthly", start_date=date(2023, 1, 1), end_date=None, status=status,
                created_at=t(2023, 1, 1), updated_at=updated, deleted_at=deleted,
            )
        plans.append(row)

    p(t(2023, 1, 5), "insert", "P1", updated=t(2023, 1, 5))
    p(t(2023, 2, 10), "update", "P1", owner="cus_000000000002", amount="-1.005", updated=t(2023, 2, 10, 0, 0, 0, 1))
    plans.append(dict(plans[-1]))  # redelivered
    p(t(2023, 1, 6), "insert", "P2", updated=None)  # null cursor
    p(t(2023, 1, 7), "insert", "P3", updated=t(1970, 1, 1))  # epoch cursor
    p(t(2023, 1, 8), "insert", "P4", updated=t(2023, 1, 8), deleted=t(2023, 1, 8))
    p(t(2023, 2, 20), "delete", "P4")
    p(t(2023, 2, 25), "insert", "P5", amount=None, updated=t(2023, 2, 25))
    p(t(2023, 3, 2), "update", "P5", updated=t(2023, 2, 24))  # late, older cursor: blocked
    p(t(2023, 3, 10), "insert", "P6", owner=None, updated=t(2023, 3, 10))
    p(t(2023, 3, 15), "insert", "P7", updated=t(2023, 3, 15))
    p(t(2023, 3, 16), "insert", "P8", updated=t(2023, 3, 9))  # late: within a lookback
    p(t(2023, 3, 28), "insert", "P9", updated=t(2031, 1, 1))  # far future: blocks later plans
    p(t(2023, 3, 29), "insert", "P10", updated=t(2023, 3, 29))
    _write(f"{folder}/plan_changes.parquet", plans, PLAN_SCHEMA)

    txns = []

    def x(at, op, tid, pid="P1", updated=None, amount="10.125", memo=None):
        row = {"change_id": next(cid), "committed_at": at, "op": op, "txn_id": tid}
        if op != "delete":
            row.update(
                plan_id=pid, amount=Decimal(amount), currency=" usd", side="BUY", rate=Decimal("1.0000005"),
                txn_timestamp=at - timedelta(days=3), updated_at=updated or at, deleted_at=None, memo=memo,
            )
        txns.append(row)

    for i in range(40):  # one hot plan
        x(t(2023, 1, 10) + timedelta(hours=i), "insert", f"T{i:03d}", pid="P1")
    x(t(2023, 1, 11), "insert", "TN", pid=None)
    x(t(2023, 1, 12), "insert", "TO", pid="P404")
    x(t(2023, 1, 13), "insert", "TP6", pid="P6", memo="note ✓")
    x(t(2023, 2, 3), "update", "T000", pid="P7", updated=t(2023, 2, 3))
    x(t(2023, 2, 4), "delete", "T001")
    x(t(2023, 2, 26), "insert", "T001", updated=t(2023, 2, 26))  # re-inserted after a delete
    txns.append(dict(txns[-1]))  # redelivered
    x(t(2023, 3, 5), "insert", "TX", amount="99999999999999999.999")  # too large for decimal(18,2)
    _write(f"{folder}/txn_changes.parquet", txns, TXN_SCHEMA)

    runs = [
        {"run_id": 1, "poll_at": t(2023, 2, 1, 2), "fails_before": None},
        {"run_id": 2, "poll_at": t(2023, 3, 1, 2), "fails_before": "savings_plan"},
        {"run_id": 3, "poll_at": t(2023, 3, 1, 6), "fails_before": None},
        {"run_id": 4, "poll_at": t(2023, 3, 17, 2), "fails_before": "savings_transaction"},
        {"run_id": 5, "poll_at": t(2023, 4, 1, 2), "fails_before": None},
    ]
    _write(f"{folder}/sync_runs.parquet", runs, RUN_SCHEMA)
    return folder
