"""Payment gaps and document schemas against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import calendar
import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.operators.document_schema import document_schema, fields
from tidemark.plans.payments import payment_gaps

END = date(2025, 1, 1)


def due_date(start: date, every: str, n: int) -> date:
    if every != "monthly":
        return start + timedelta(days=n * (7 if every == "weekly" else 1))
    year, month = divmod(start.year * 12 + start.month - 1 + n, 12)
    return date(year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1]))


def plain_gaps(start: date, end: date | None, every: str, days: set[date]) -> tuple[int, int, int] | None:
    paid, n = [], 0
    while due_date(start, every, n + 1) <= END and (end is None or due_date(start, every, n) <= end):
        paid.append(any(due_date(start, every, n) <= day < due_date(start, every, n + 1) for day in days))
        n += 1
    longest = max(map(len, "".join("x" if p else "-" for p in paid).split("x")), default=0)
    return (n, sum(paid), longest) if n else None


def test_payment_gaps(spark):
    plans, days = [], {}
    starts = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 11, 30), date(2024, 12, 1), date(2024, 12, 31), date(2025, 2, 1)]
    ends = [None, date(2024, 12, 31), date(2024, 3, 31), date(2023, 1, 1)]
    for start in starts:
        for end in ends:
            for every in ("daily", "weekly", "monthly"):
                key = f"p{len(plans)}"
                plans.append((key, f" {every.upper()}\t", start, end, None))
                days[key] = {start + timedelta(days=k * len(plans) % 340 - 5) for k in range(len(plans) % 9)}
    gone = datetime(2024, 5, 1)
    odd = [("once", "once", starts[0], None, None), ("deleted", "daily", starts[0], None, gone), ("no start", "daily", None, None, None), ("no frequency", None, starts[0], None, None)]
    facts = [(key, " Buy ", datetime(d.year, d.month, d.day, 23, 59), None) for key, ds in days.items() for d in ds] * 2
    facts += [("p0", "sell", datetime(2024, 6, 6), None), ("p0", "buy", datetime(2024, 6, 6), gone), ("p0", "buy", None, None), (None, "buy", gone, None)]
    found = payment_gaps(
        spark.createDataFrame(plans + odd, "plan_id string, frequency string, start_date date, end_date date, deleted_at timestamp_ntz"),
        spark.createDataFrame(facts, "plan_id string, side string, txn_timestamp timestamp_ntz, deleted_at timestamp_ntz"),
        "2025-01-01",
    )
    want = {key: plain_gaps(start, end, every.strip().lower(), days[key]) for key, every, start, end, _ in plans}
    assert {r.plan_id: tuple(r)[1:] for r in found.collect()} == {key: row for key, row in want.items() if row}


def test_document_schema(spark):
    assert fields('{"a": {"b": [1, "x", [true]]}, "c": null, "d": []}') == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "string"), ("a.b[]", "array"), ("a.b[][]", "boolean"), ("c", "null"), ("d", "array")
    }
    docs = [{"a": 1, "b": {"c": [1, 2]}}, {"b": {"c": []}, "a": "1"}, {"A": 1.5, "a": 2}, {}]
    rows = [(json.dumps(d, indent=n), datetime(2024, 1, n + 1)) for n, d in enumerate(docs)] + [(None, datetime(2023, 1, 1))]
    frame = spark.createDataFrame(rows, "doc string, at timestamp")
    want: dict = {}
    for n, d in enumerate(docs):
        for field in fields(json.dumps(d)):
            want.setdefault(field, []).append(datetime(2024, 1, n + 1))
    found = document_schema(frame, "doc", "at").collect()
    assert {(r.path, r.type): (r.n_documents, r.first_seen, r.last_seen) for r in found} == {f: (len(t), min(t), max(t)) for f, t in want.items()}
    with pytest.raises(Exception, match="MALFORMED"):
        document_schema(frame.withColumn("doc", F.lit('{"a": ')), "doc", "at").collect()
