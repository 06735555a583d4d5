"""Structured Streaming upserts: keep raw tables current from change logs.

A change log (a folder of Parquet files, or one file given as a glob) is
read with ``readStream`` and applied in micro-batches by ``foreachBatch``:

1. delete rows and redelivered repeats change nothing; among the other
   rows of the micro-batch, each key keeps its latest change by
   ``(committed_at, change_id)``;
2. a change replaces the stored record of its key only when it is newer,
   so the result does not depend on how the log was cut into files or
   batches, and replaying a batch is harmless;
3. the merged table is committed as version ``batch_id + 1``.  If that
   version already exists, the batch was applied before a restart and is
   skipped, so with the query's checkpoint every change is applied exactly
   once.

Per-key work is a map-side-combined ``max_by``, so a hot key (one plan
holding a tenth of all transactions) is reduced before the shuffle and
never stalls a task.  A merge joins the table and the changes once and counts
what it applies while it writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import records as rec
from tidemark.sources import changelog as cl
from tidemark.sources.raw_table import VersionedTable

STREAM_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("data", T.VariantType()),
    ]
)

REPORT_SCHEMA = (
    "stream string, batch_id bigint, input_rows bigint, applied bigint, inserted bigint, replaced bigint"
)


class StreamTable(VersionedTable):
    """A raw table maintained by a stream: version ``n`` holds the state
    after micro-batch ``n - 1``."""

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], STREAM_SCHEMA)
        return self.spark.read.schema(STREAM_SCHEMA).parquet(self.version_path(v))

    def has_batch(self, batch_id: int) -> bool:
        return batch_id + 1 in self.versions()

    def commit_batch(self, records: DataFrame, batch_id: int) -> DataFrame:
        path = self.write_version(records.select(*[f.name for f in STREAM_SCHEMA.fields]), batch_id + 1)
        return self.spark.read.schema(STREAM_SCHEMA).parquet(path)


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Per key, its latest insert or update by ``(committed_at, change_id)``."""
    return cl.latest_per_key(changes.where(F.col("op") != F.lit("delete")), key)


def newer_wins(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes that are newer than the stored record of their key.

    Returns the merged table with two flags for each record: ``applied`` if it
    came from a change, and ``inserted`` if its key was new, too.  Each side is
    moved once, and no keys are sent to Spark's driver."""
    names = [f.name for f in STREAM_SCHEMA.fields if f.name != "record_key"]
    stored = current.select("record_key", F.struct(*names).alias("_old"))
    joined = stored.join(changes.select("record_key", F.struct(*names).alias("_new")), "record_key", "full_outer")
    version = lambda side: F.struct(f"{side}.committed_at", f"{side}.change_id")
    new_key = F.col("_old").isNull()
    newer = F.col("_new").isNotNull() & (new_key | (version("_new") > version("_old")))
    merged = joined.select("record_key", F.when(newer, F.col("_new")).otherwise(F.col("_old")).alias("_row"), newer.alias("applied"), new_key.alias("inserted"))
    return merged.select("record_key", "_row.*", "applied", "inserted")


@dataclass
class UpsertStream:
    """One change log kept current in one stream table."""

    name: str
    table: StreamTable
    key: str
    to_records: Callable[[DataFrame], DataFrame]
    """Turns latest changes into ``record_key, committed_at, change_id, data``."""
    reports: list[tuple] = field(default_factory=list)

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Apply one micro-batch; returns the new table, or None when this
        batch was applied before (a replay after a restart)."""
        if self.table.has_batch(batch_id):
            return None
        obs = Observation(f"input_{uuid.uuid4().hex}")
        observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
        latest = self.to_records(latest_changes(observed, self.key)).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        if self.table.current_version() is None:
            # There is nothing to merge with yet: the batch becomes the table as it is.
            first = Observation(f"first_{uuid.uuid4().hex}")
            out = self.table.commit_batch(latest.observe(first, F.count(F.lit(1)).alias("rows")), batch_id)
            n = int(first.get.get("rows", 0) or 0)
            self.reports.append((self.name, batch_id, int(obs.get.get("rows", 0) or 0), n, n, 0))
            return out
        if batch.where(F.col("op") != F.lit("delete")).isEmpty():
            self.reports.append((self.name, batch_id, batch.count(), 0, 0, 0))
            return None
        # Streams run in a session of their own; what is counted below arrives only if the whole merge runs there.
        current = batch.sparkSession.read.schema(STREAM_SCHEMA).parquet(self.table.version_path(self.table.current_version()))
        merged = newer_wins(current, latest)
        counts = Observation(f"merged_{uuid.uuid4().hex}")
        out = self.table.commit_batch(merged.observe(counts, F.count_if("applied").alias("applied"), F.count_if("inserted").alias("inserted")), batch_id)
        a, i = int(counts.get["applied"] or 0), int(counts.get["inserted"] or 0)
        self.reports.append((self.name, batch_id, int(obs.get.get("rows", 0) or 0), a, i, a - i))
        return out


def table_records(fields: list[str], key: str) -> Callable[[DataFrame], DataFrame]:
    """Record builder for relational change logs."""

    def build(latest: DataFrame) -> DataFrame:
        return latest.select(
            F.col(key).cast("string").alias("record_key"),
            "committed_at",
            "change_id",
            F.to_variant_object(F.struct(*fields)).alias("data"),
        )

    return build


def document_records(latest: DataFrame) -> DataFrame:
    """Record builder for document change logs keyed by ``doc_key``, with
    the document text in ``doc``; a NULL text gives a NULL record."""
    parsed = rec.parse_documents(latest, "doc")
    return parsed.select(
        F.col("doc_key").cast("string").alias("record_key"),
        "committed_at",
        "change_id",
        rec.normalize_document(F.col("document")).alias("data"),
    )


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A change log as a stream.  ``path`` is a folder of Parquet files or a
    glob; new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def file_glob(path: str) -> str:
    """A glob that matches exactly one file, so a single log file can be
    read as a stream (streams read folders or globs, not plain files)."""
    return path[:-1] + "[" + path[-1] + "]"


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    name: str | None = None,
) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so the next start resumes where this one ended."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
