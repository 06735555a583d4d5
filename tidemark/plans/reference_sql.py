"""Reference SQL, in DuckDB's dialect, for the jobs whose result plain SQL
can state.  The tests run it over the same Parquet tables (registered as
views under their file names) and compare with the Spark jobs."""

# The plan table at 2024-06-15T00:00:00Z: latest change per key, deletes dropped.
PLAN_STATE_AT_MID_2024 = """
SELECT plan_id, product_type, customer_uid, amount, frequency, start_date, end_date, status,
       created_at, updated_at, deleted_at, committed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY committed_at DESC, change_id DESC) AS rn
  FROM plan_changes WHERE committed_at <= TIMESTAMPTZ '2024-06-15 00:00:00+00'
) WHERE rn = 1 AND op <> 'delete'
"""

# The transaction table at 2024-06-15T00:00:00Z.
TXN_STATE_AT_MID_2024 = """
SELECT txn_id, plan_id, amount, currency, side, rate, txn_timestamp, updated_at, deleted_at, memo, committed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY committed_at DESC, change_id DESC) AS rn
  FROM txn_changes WHERE committed_at <= TIMESTAMPTZ '2024-06-15 00:00:00+00'
) WHERE rn = 1 AND op <> 'delete'
"""

# The user collection at 2024-06-15T00:00:00Z.
USER_STATE_AT_MID_2024 = """
SELECT doc_key, doc, committed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY committed_at DESC, change_id DESC) AS rn
  FROM user_docs WHERE committed_at <= TIMESTAMPTZ '2024-06-15 00:00:00+00'
) WHERE rn = 1 AND op <> 'delete'
"""

# Plans of the table at 2024-07-01T02:00Z changed strictly after 2024-06-01T02:00Z.
PLANS_CHANGED_IN_JUNE_2024 = """
SELECT plan_id, product_type, customer_uid, amount, frequency, start_date, end_date, status,
       created_at, updated_at, deleted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY committed_at DESC, change_id DESC) AS rn
  FROM plan_changes WHERE committed_at <= TIMESTAMPTZ '2024-07-01 02:00:00+00'
) WHERE rn = 1 AND op <> 'delete' AND updated_at > TIMESTAMPTZ '2024-06-01 02:00:00+00'
"""

# Transactions of the table at 2024-07-01T02:00Z changed strictly after 2024-06-01T02:00Z.
TXNS_CHANGED_IN_JUNE_2024 = """
SELECT txn_id, plan_id, amount, currency, side, rate, txn_timestamp, updated_at, deleted_at, memo
FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY committed_at DESC, change_id DESC) AS rn
  FROM txn_changes WHERE committed_at <= TIMESTAMPTZ '2024-07-01 02:00:00+00'
) WHERE rn = 1 AND op <> 'delete' AND updated_at > TIMESTAMPTZ '2024-06-01 02:00:00+00'
"""

# Transaction keys repeated (or NULL) among insert rows, exact repeats counted.
REPEATED_INSERT_KEYS = """
SELECT txn_id, count(*) AS n_rows FROM txn_changes WHERE op = 'insert'
GROUP BY txn_id HAVING count(*) > 1 OR txn_id IS NULL
"""

# Final transactions referencing a plan absent from the final plan table.
DANGLING_PLAN_REFERENCES = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY committed_at DESC, change_id DESC) AS rn
    FROM txn_changes WHERE committed_at <= TIMESTAMPTZ '2025-01-01 02:00:00+00'
  ) WHERE rn = 1 AND op <> 'delete'
), p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY committed_at DESC, change_id DESC) AS rn
    FROM plan_changes WHERE committed_at <= TIMESTAMPTZ '2025-01-01 02:00:00+00'
  ) WHERE rn = 1 AND op <> 'delete'
)
SELECT t.txn_id, t.plan_id FROM t
WHERE t.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.plan_id = t.plan_id)
"""
