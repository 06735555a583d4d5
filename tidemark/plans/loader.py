"""The incremental loader: sync one source, and run a poll schedule.

One sync of a source at poll instant ``T``::

    watermark W   <- max(cursor) of its raw table (epoch when empty)
    source at T   -> [collections: stamp cursorless, not-yet-loaded documents]
                  -> rows with cursor strictly after W (minus an optional lookback)
                  -> staged once as Parquet, with a NULL/repeated-key check
                  -> upsert into the raw table as a new version
                  -> one report row

An empty batch writes nothing.  A merge that fails leaves the previous
version current, so the watermark does not move and the next run simply
loads the same changes again.  Sources are loaded users, then
transactions, then plans, so a plan is at least as fresh as its
transactions.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import incremental as inc
from tidemark.operators import records as rec
from tidemark.sources import changelog as cl
from tidemark.sources.raw_table import COMPRESSION, RAW_SCHEMA, RawTable, exists, list_dirs, remove_own_folder, stage


def micros_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(int(micros)))


@dataclass(frozen=True)
class Source:
    """A source the loader can poll.

    ``snapshot(T)`` returns the source as it stands at instant ``T`` as a
    raw frame (see :mod:`tidemark.operators.records`), before any cursor
    filter.  For a live table that is simply the table; for a change log it
    is the log's state at ``T``."""

    name: str
    key: str
    cursor_field: str
    is_collection: bool
    snapshot: Callable[[Column], DataFrame]
    slicer: Callable[[list[int], str], "LogSlices"] | None = None
    """For change-log sources: cut the log at the given poll instants
    (microseconds, ascending) into a folder, see :class:`LogSlices`."""
    changes: Callable[[Column, Column], DataFrame] | None = None
    """For change-log sources: the records of ``snapshot(upto)`` that changed after
    an earlier instant."""
    change_ids: Callable[[Column], DataFrame] | None = None
    """For sources that can tell them without reading whole records: ``record_key``
    and ``change_id`` of the records of ``snapshot(T)``."""
    snapshot_of: Callable[[Column, DataFrame], DataFrame] | None = None
    """The records of ``snapshot(T)`` whose ``record_key`` is in a frame; goes with
    ``change_ids``."""


def table_from_log(log: cl.ChangeLog, spark: SparkSession, cursor_field: str = "updated_at") -> Source:
    """A relational table presented by its change log."""
    rows = log.read(spark)

    def snapshot(at: Column) -> DataFrame:
        state = cl.state_as_of(rows, log.key, at)
        return rec.rows_to_raw(state, log.key, cursor_field, log.field_names)

    def to_raw(latest: DataFrame, keep: list[str]) -> DataFrame:
        return rec.rows_to_raw(latest, log.key, cursor_field, log.field_names, keep)

    def slicer(polls: list[int], path: str) -> LogSlices:
        return LogSlices.build(spark, rows, log.key, polls, to_raw, path)

    def changes(after: Column, upto: Column) -> DataFrame:
        return to_raw(cl.state_as_of(rows.where(F.col("committed_at") > after), log.key, upto), [])

    def change_ids(at: Column) -> DataFrame:
        state = cl.state_as_of(rows.select(*cl.LOG_COLUMNS, log.key), log.key, at)
        return state.select(F.col(log.key).cast("string").alias("record_key"), "change_id")

    def snapshot_of(at: Column, keys: DataFrame) -> DataFrame:
        found = rows.join(keys, rows[log.key].cast("string") == keys["record_key"], "left_semi")
        return to_raw(cl.state_as_of(found, log.key, at), [])

    return Source(log.name, log.key, cursor_field, False, snapshot, slicer, changes, change_ids, snapshot_of)


def collection_from_log(log: cl.ChangeLog, spark: SparkSession, cursor_field: str = "last_updated_at") -> Source:
    """A document collection presented by its change log (document text in ``doc``)."""
    rows = log.read(spark)

    def snapshot(at: Column) -> DataFrame:
        state = cl.state_as_of(rows, log.key, at)
        return rec.documents_to_raw(state, cursor_field)

    def to_raw(latest: DataFrame, keep: list[str]) -> DataFrame:
        return rec.documents_to_raw(latest, cursor_field, key=log.key, keep=keep)

    def slicer(polls: list[int], path: str) -> LogSlices:
        return LogSlices.build(spark, rows, log.key, polls, to_raw, path)

    def changes(after: Column, upto: Column) -> DataFrame:
        return to_raw(cl.state_as_of(rows.where(F.col("committed_at") > after), log.key, upto), [])

    return Source(log.name, "_id", cursor_field, True, snapshot, slicer, changes)


RAW_FRAME = ["record_key", "cursor", "stamped", "change_id", "data"]

# The log's own key beside the record's key.  Two documents of a log can hold
# the same ``_id``; they stay two rows, so that the batch's key check sees them.
SLICE_FRAME = [*RAW_FRAME, "source_key"]


class LogSlices:
    """A change log cut at the poll instants of a schedule.

    Each log row belongs to the first poll at or after its commit and is kept
    as it is in a folder partitioned by interval.  One job without a shuffle
    cuts the whole log.  A run then reads only the intervals since the previous
    poll of its source, pruned by partition, and makes raw records of the
    latest row of each key (deletes included).

    Why that is enough: without a look-back the watermark never moves
    back, so a row committed before the previous poll either was loaded
    then (and the watermark now covers it) or was below the watermark then
    (and still is).  The few rows that must be seen again - a batch whose
    merge failed, a look-back margin, documents stamped but not loaded - are
    carried from run to run by :func:`run_schedule`; when a look-back lowers
    the watermark, the next run reads all intervals instead."""

    def __init__(self, rows: DataFrame, log_key: str, to_raw: Callable[[DataFrame, list[str]], DataFrame]):
        self.rows = rows
        self.log_key = log_key
        self.to_raw = to_raw

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        log: DataFrame,
        log_key: str,
        polls: list[int],
        to_raw: Callable[[DataFrame, list[str]], DataFrame],
        path: str,
    ) -> "LogSlices":
        committed = F.col("committed_at")
        interval = None
        for i, p in enumerate(polls):
            cond = committed <= micros_literal(p)
            interval = F.when(cond, F.lit(i)) if interval is None else interval.when(cond, F.lit(i))
        rows = log.withColumn("_interval", interval).where(F.col("_interval").isNotNull())
        rows.write.partitionBy("_interval").mode("errorifexists").parquet(path, compression=COMPRESSION)
        return cls(spark.read.schema(rows.schema).parquet(path), log_key, to_raw)

    def _between(self, after: int | None, upto: int) -> DataFrame:
        rows = self.rows.where(F.col("_interval") <= upto)
        return (rows if after is None else rows.where(F.col("_interval") > after)).drop("_interval")

    def window(self, after: int | None, upto: int) -> DataFrame:
        """The records whose latest row in the intervals ``(after, upto]`` (all
        intervals up to ``upto`` when ``after`` is None) is not a delete."""
        latest = cl.latest_per_key(self._between(after, upto), self.log_key)
        return self.to_raw(latest.withColumn("source_key", F.col(self.log_key)), ["source_key"])

    def keys(self, after: int | None, upto: int) -> DataFrame:
        """``source_key`` of every row in these intervals."""
        return self._between(after, upto).select(F.col(self.log_key).alias("source_key"))


@dataclass
class Warehouse:
    """Raw tables and the loader's staging area under one shared folder."""

    spark: SparkSession
    root: str
    tables: dict[str, RawTable] = field(default_factory=dict)

    def raw(self, source: str) -> RawTable:
        if source not in self.tables:
            t = RawTable(self.spark, f"{self.root}/raw/staging_{source}", f"staging_{source}")
            t.create()
            self.tables[source] = t
        return self.tables[source]

    def staging_path(self, source: str, run_id: int) -> str:
        """Where one attempt of a run lands its batch of a source."""
        return f"{self.root}/batches/{source}/run_id={run_id}/attempt=a-{uuid.uuid4().hex[:12]}"

    def lapsed_path(self, source: str) -> str:
        """Where runs note the stamps that their own watermark kept from loading."""
        return f"{self.root}/lapsed_stamps/{source}"

    def copied(self, root: str, versions: dict[str, int]) -> "Warehouse":
        """A warehouse under another folder whose tables start as these versions of this one's."""
        copy = Warehouse(self.spark, root)
        for source, version in versions.items():
            if version:
                copy.raw(source).restore(self.raw(source), version)
        return copy

    def report_path(self) -> str:
        return f"{self.root}/reports/load_report"

    def batches(self, source: str) -> DataFrame:
        """Every batch of a source, those whose merge failed included; ``loaded_run_id`` is the run."""
        columns = [f.name for f in RAW_SCHEMA.fields]
        merged, staged = self.raw(source).batches().select(columns), f"{self.root}/batches/{source}"
        if not list_dirs(self.spark, staged):
            return merged
        return merged.unionByName(self.spark.read.schema(RAW_SCHEMA).parquet(staged).select(columns))


def _failing(records: DataFrame) -> DataFrame:
    """The records with a column that raises in every task, so the write
    fails part way, the way a lost warehouse connection would."""
    return records.withColumn(
        "loaded_run_id",
        F.when(F.length("record_key") >= -1, F.raise_error(F.lit("merge aborted"))).otherwise(F.col("loaded_run_id")).cast("bigint"),
    )


def sync_source(
    wh: Warehouse,
    source: Source,
    run_id: int,
    poll_micros: int,
    lookback_micros: int = 0,
    fail_merge: bool = False,
    candidates: DataFrame | None = None,
) -> dict:
    """Load one source at one poll instant; returns the report row.

    ``candidates`` may replace the source's full snapshot with a raw frame
    known to hold every snapshot row that can still qualify (see
    :class:`LogSlices`)."""
    report = _sync(wh, source, run_id, poll_micros, lookback_micros, fail_merge, candidates)
    _count_records(wh, [report])
    return report


def _sync(
    wh: Warehouse, source: Source, run_id: int, poll_micros: int, lookback_micros: int, fail_merge: bool, candidates: DataFrame | None
) -> dict:
    """:func:`sync_source` without the record counts of the report."""
    table = wh.raw(source.name)
    version, watermark = table.current_version(), table.watermark()
    at = micros_literal(poll_micros)
    snapshot = source.snapshot(at) if candidates is None else candidates.select(*RAW_FRAME)
    if source.is_collection:
        snapshot = rec.backfill_cursor(snapshot, table.keys(), at, source.cursor_field)
        if poll_micros <= watermark - lookback_micros:
            lapsed = snapshot.where("stamped").select("record_key", "cursor", F.lit(run_id).cast("bigint").alias("run_id"))
            lapsed.write.mode("append").parquet(wh.lapsed_path(source.name))
    batch = inc.changed_since(snapshot, "cursor", micros_literal(watermark - lookback_micros))
    batch = batch.withColumn("loaded_run_id", F.lit(run_id).cast("bigint")).select(*[f.name for f in RAW_SCHEMA.fields])
    staged = stage(wh.spark, batch, wh.staging_path(source.name, run_id))
    report = {
        "run_id": run_id,
        "source": source.name,
        "poll_micros": poll_micros,
        "watermark_micros": watermark,
        "extracted": staged.rows,
        "merged": True,
        "version_before": version,
        "version": version,
        "threshold_micros": watermark - lookback_micros,
        "watermark_after_micros": watermark,
    }
    if staged.rows == 0:
        # Nothing changed: drop the empty landing folder this call just made.
        remove_own_folder(wh.spark, staged.path)
        return report
    inc.assert_unique_keys(staged.records, staged.null_keys, staged.most_per_key)
    if fail_merge:
        try:
            table.merge(_failing(staged.records))
        except Exception as exc:
            report["merged"] = False
            report["error"] = str(exc).splitlines()[0][:200]
            return report
    report["version"] = table.merge_staged(staged)
    report["watermark_after_micros"] = table.watermark()
    return report


def _count_records(wh: Warehouse, reports: list[dict]) -> None:
    """Add to each report how many records its merge inserted and updated, and how many were held then."""
    for r in reports:
        table = wh.raw(r["source"])
        r["target_rows"] = table.rows(r["version"] or 0)
        r["inserted"] = r["target_rows"] - table.rows(r["version_before"] or 0)
        r["updated"] = r["extracted"] - r["inserted"] if r["merged"] else 0


@dataclass(frozen=True)
class Run:
    run_id: int
    poll_micros: int
    fails_before: str | None = None


def read_schedule(spark: SparkSession, path: str) -> list[Run]:
    """The poll schedule (one row per run, a few dozen rows), in run order."""
    rows = (
        spark.read.parquet(path)
        .select(
            F.col("run_id").cast("bigint").alias("run_id"),
            F.unix_micros(F.col("poll_at").cast("timestamp")).alias("poll"),
            F.col("fails_before").cast("string").alias("fails_before"),
        )
        .orderBy("run_id")
        .collect()
    )
    return [Run(int(r["run_id"]), int(r["poll"]), r["fails_before"]) for r in rows]


def run_schedule(
    wh: Warehouse,
    sources: list[Source],
    schedule: list[Run],
    lookback_micros: int = 0,
    order: tuple[str, ...] | None = None,
    write_report: bool = True,
    incremental: bool = True,
) -> list[dict]:
    """Run every scheduled poll in order, loading the sources in the given
    order.  A run whose ``fails_before`` names a source fails that source's
    merge and reaches none of the sources after it in ``order`` (default:
    the order of ``sources``).  Returns the report rows and appends them to
    the warehouse's load report.

    With ``incremental`` (the default) change-log sources are cut once at
    the poll instants and each run reads only its new interval plus the
    rows carried from the previous run (:class:`LogSlices`); a single run
    reads what changed since the last load that left nothing to retry, which
    it finds in the load report.  Otherwise every run rebuilds the full
    source state.

    Sources run as a wavefront, one thread per source: run ``i`` of a
    source starts once run ``i`` of the source before it has finished, so
    up to one run per source is in flight and their small Spark jobs
    overlap, while each run still sees the previous source succeed first.

    An error other than a planned failure stops all sources after their
    current run and is raised here.  The raw tables then hold what was merged
    before it, and calling this again with the remaining runs goes on there."""
    order = order or tuple(s.name for s in sources)
    polls = [r.poll_micros for r in schedule]
    ordered = all(a <= b for a, b in zip(polls, polls[1:]))
    slices = {}
    if incremental and ordered and len(schedule) > 1:
        with ThreadPoolExecutor(max(1, len(sources))) as pool:
            cuts = {s.name: pool.submit(s.slicer, polls, f"{wh.root}/slices/{s.name}-{uuid.uuid4().hex[:12]}") for s in sources if s.slicer is not None}
            slices = {name: cut.result() for name, cut in cuts.items()}
    covered = _covered(wh, sources, schedule[0].poll_micros) if incremental and len(schedule) == 1 and lookback_micros == 0 else {}
    reports: list[dict] = []
    lock = threading.Lock()
    done: dict[tuple[int, str], threading.Event] = {
        (i, src.name): threading.Event() for i in range(len(schedule)) for src in sources
    }
    reached: dict[tuple[int, str], bool] = {}
    stopped = threading.Event()

    def guarded(pos_in_list: int, source: Source) -> None:
        """All runs of one source; whatever happens, nobody waits for it after."""
        try:
            chain(pos_in_list, source)
        except BaseException:
            stopped.set()
            raise
        finally:
            for idx in range(len(schedule)):
                done[(idx, source.name)].set()

    def chain(pos_in_list: int, source: Source) -> None:
        """All runs of one source.  Run ``i`` of a source waits for run ``i``
        of the source before it, and is skipped when that one failed or was
        not reached, so the stop-at-first-failure order is kept exactly."""
        last_seen: int | None = None
        carried: DataFrame | None = None
        rebuild = False
        prev_src = sources[pos_in_list - 1].name if pos_in_list > 0 else None
        for idx, run in enumerate(schedule):
            key = (idx, source.name)
            try:
                if prev_src is not None:
                    done[(idx, prev_src)].wait()
                if stopped.is_set():
                    return
                if prev_src is not None and not reached.get((idx, prev_src)):
                    reached[key] = False
                    continue
                stop_at = order.index(run.fails_before) if run.fails_before in order else len(order)
                pos = order.index(source.name)
                if pos > stop_at:
                    reached[key] = False
                    continue
                candidates = None
                if source.name in slices:
                    after = None if rebuild else last_seen
                    candidates = _candidates(slices[source.name], after, idx, carried)
                elif source.name in covered:
                    candidates = source.changes(micros_literal(covered[source.name]), micros_literal(run.poll_micros))
                r = _sync(wh, source, run.run_id, run.poll_micros, lookback_micros, pos == stop_at, candidates)
                with lock:
                    reports.append(r)
                if source.name in slices:
                    last_seen = idx
                    rebuild = r["watermark_after_micros"] < r["watermark_micros"]
                    carried = _carry(wh, source, r, candidates, lookback_micros)
                reached[key] = bool(r["merged"])
            finally:
                done[key].set()

    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        futures = [pool.submit(guarded, i, src) for i, src in enumerate(sources)]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    _count_records(wh, reports)
    reports.sort(key=lambda r: (r["run_id"], order.index(r["source"])))
    if write_report:
        write_reports(wh, reports)
    return reports


def _covered(wh: Warehouse, sources: list[Source], upto: int) -> dict[str, int]:
    """Per source, a poll instant by which every change was loaded or fell behind the watermark.

    That holds after each reported load whose merge went through, unless stamps
    lapsed or a later merge lowered the watermark."""
    if not exists(wh.spark, wh.report_path()):
        return {}
    with ThreadPoolExecutor(len(sources)) as pool:
        list(pool.map(lambda s: wh.raw(s.name).watermark(), sources))
    loads = wh.spark.read.parquet(wh.report_path()).where(F.col("merged") & (F.col("poll_at") > F.col("watermark_used")) & (F.col("poll_at") <= micros_literal(upto)))
    found: dict[str, int] = {}
    for r in loads.select("source", F.unix_micros("poll_at").alias("poll"), F.unix_micros("watermark_used").alias("watermark")).collect():
        if r["watermark"] <= wh.raw(r["source"]).watermark():
            found[r["source"]] = max(found.get(r["source"], r["poll"]), r["poll"])
    return {s.name: found[s.name] for s in sources if s.changes is not None and s.name in found}


def _candidates(slices: LogSlices, after: int | None, upto: int, carry: DataFrame | None) -> DataFrame:
    """Rows of the source state that can qualify now: the latest changes of
    the new intervals, plus carried rows whose key did not change since."""
    fresh = slices.window(after, upto).select(*SLICE_FRAME)
    if after is None or carry is None:
        return fresh
    kept = carry.join(slices.keys(after, upto), "source_key", "left_anti")
    return fresh.unionByName(kept)


def _carry(wh: Warehouse, source: Source, r: dict, candidates: DataFrame, lookback_micros: int) -> DataFrame | None:
    """Candidates the next run must see again, or None when there are none.

    Without a look-back, after a successful merge no candidate can qualify
    again except documents stamped but not loaded; after a failed merge the
    whole batch must be retried.  With a look-back, rows within the margin
    of the new watermark stay candidates."""
    # Every stamp is the poll instant, so stamps stay unloaded exactly when
    # the poll is not after the threshold, or when the merge failed.
    blocked_stamps = source.is_collection and (not r["merged"] or r["poll_micros"] <= r["threshold_micros"])
    if lookback_micros == 0 and r["merged"] and not blocked_stamps:
        return None
    if r["watermark_after_micros"] < r["watermark_micros"]:
        return None  # the next run reads every interval instead
    margin = micros_literal(r["watermark_after_micros"] - lookback_micros)
    keep = F.col("cursor").isNotNull() & (F.col("cursor") > margin)
    if not r["merged"]:
        keep = F.col("cursor").isNotNull() & (F.col("cursor") > micros_literal(r["threshold_micros"]))
    rows = candidates.where(keep)
    if blocked_stamps:
        lacks = F.col("data").isNotNull() & F.col("cursor").isNull()
        unloaded = candidates.where(lacks).join(
            wh.raw(source.name).keys(), "record_key", "left_anti"
        )
        rows = rows.unionByName(unloaded)
    path = f"{wh.root}/carry/{source.name}/{r['run_id']}-{uuid.uuid4().hex[:12]}"
    rows.select(*SLICE_FRAME).write.mode("errorifexists").parquet(path)
    return wh.spark.read.parquet(path)


def write_reports(wh: Warehouse, rows: list[dict]) -> None:
    """Append report rows to the warehouse's load report table."""
    if not rows:
        return
    df = reports_frame(wh.spark, rows)
    df.coalesce(1).write.mode("append").parquet(wh.report_path())


def reports_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Report rows as a DataFrame with instants for the watermark and poll."""
    data = [
        (
            r["run_id"],
            r["source"],
            r["poll_micros"],
            r["watermark_micros"],
            r["extracted"],
            r["updated"],
            r["inserted"],
            r["target_rows"],
            r["merged"],
        )
        for r in rows
    ]
    df = spark.createDataFrame(
        data,
        "run_id bigint, source string, poll_micros bigint, watermark_micros bigint, extracted bigint, "
        "updated bigint, inserted bigint, target_rows bigint, merged boolean",
    )
    return df.select(
        "run_id",
        "source",
        F.timestamp_micros("poll_micros").alias("poll_at"),
        F.timestamp_micros("watermark_micros").alias("watermark_used"),
        "extracted",
        "updated",
        "inserted",
        "target_rows",
        "merged",
    )


def repair_source(wh: Warehouse, source: Source, run_id: int, poll_micros: int) -> DataFrame:
    """Bring in every source record that the raw table lacks or holds from another change.

    The watermark plays no part, so records that arrived late, or whose cursor
    is null, are found too.  Documents without a cursor field are stamped with
    the poll instant; records deleted in the source stay.  Records are compared by
    ``change_id``; a source without change ids only has its missing records inserted.
    Returns ``record_key`` and ``action`` (``inserted`` or ``replaced``) of each record written;
    a second repair writes none."""
    table = wh.raw(source.name)
    at = micros_literal(poll_micros)
    held = table.read().select("record_key", F.col("change_id").alias("_held"), F.lit("replaced").alias("action"))

    def differing(state: DataFrame) -> DataFrame:
        state = state.join(held, "record_key", "left")
        return state.where(F.col("action").isNull() | ~F.col("change_id").eqNullSafe(F.col("_held"))).fillna("inserted", ["action"])

    if source.change_ids is None:
        wrong = differing(source.snapshot(at).where(F.col("data").isNotNull()))
    else:
        # Most records are right, so whole ones are read only where the change ids differ.
        keys = stage(wh.spark, differing(source.change_ids(at)).select("record_key", "action", F.lit(None).cast("timestamp").alias("cursor")), wh.staging_path(source.name + "_differing", run_id))
        inc.assert_unique_keys(keys.records, keys.null_keys, keys.most_per_key)
        wrong = source.snapshot_of(at, keys.records.select("record_key")).join(keys.records.select("record_key", "action"), "record_key")
    landed = stage(wh.spark, wrong.select(*RAW_FRAME, "action"), wh.staging_path(source.name + "_repairs", run_id))
    inc.assert_unique_keys(landed.records, landed.null_keys, landed.most_per_key)
    staged = landed.records
    if landed.rows:
        records = staged.select(*RAW_FRAME)
        if source.is_collection:
            records = rec.backfill_cursor(records, staged.select("record_key").limit(0), at, source.cursor_field)
        table.merge(records.withColumn("loaded_run_id", F.lit(run_id).cast("bigint")))
    return staged.select("record_key", "action")
