"""Tables of schemaless records and of rebuilt models, kept as Parquet folders.

Plain Parquet has no ``MERGE``, and a table cannot be overwritten while it
is being read.  So a :class:`VersionedTable`, which is rebuilt whole, is a
folder of immutable versions, of which readers take the newest with
``_SUCCESS``, and a :class:`RawTable`, which is merged into, is a base plus
the batches since.  Either way a write that fails half way changes nothing
for readers.

A raw table holds one ``variant`` per record and the latest version of each
key.  Beside ``data`` each record carries its load metadata: ``record_key``
(text), ``cursor`` (instant), ``stamped``, ``change_id`` and
``loaded_run_id``.  The watermark is ``max(cursor)``, a scan of one column,
and merges compare the plain ``record_key`` column instead of extracting it
from the variant.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cursor import epoch

RAW_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("cursor", T.TimestampType()),
        T.StructField("stamped", T.BooleanType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("loaded_run_id", T.LongType()),
        T.StructField("data", T.VariantType()),
    ]
)

#: As readers of the whole folder see a raw table.
FILE_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("base", T.IntegerType()), T.StructField("version", T.IntegerType())])

SUCCESS = "_SUCCESS"
#: Batches after which a raw table gets a new base, however small they are.
MAX_BATCHES = 30
#: Tables are written once and read often, so they are packed more tightly than by default.
COMPRESSION = "zstd"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


@dataclass
class VersionStats:
    rows: int
    watermark_micros: int


class VersionedTable:
    """A table kept as immutable version folders under ``path``; the
    newest committed version is the table."""

    def __init__(self, spark: SparkSession, path: str, name: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or self.path.rsplit("/", 1)[-1]
        self._known_current: int | None = None
        self._folders: dict[int, str] = {}

    def versions(self) -> list[int]:
        """Committed versions, oldest first.  Folders that a failed write
        left behind have no ``_SUCCESS`` and are passed over."""
        for name in list_dirs(self.spark, self.path):
            match = re.fullmatch(r"v(\d+)-[0-9a-f]+", name)
            if match and int(match[1]) not in self._folders and exists(self.spark, f"{self.path}/{name}/{SUCCESS}"):
                self._folders[int(match[1])] = f"{self.path}/{name}"
        return sorted(self._folders)

    def version_path(self, v: int) -> str:
        """The folder of a committed version."""
        if v not in self._folders:
            self.versions()
        return self._folders[v]

    def _new_folder(self, v: int) -> str:
        return f"{self.path}/v{v:05d}-{uuid.uuid4().hex[:8]}"

    def _committed(self, v: int, path: str) -> None:
        self._folders[v] = path
        self._known_current = max(v, self._known_current or 0)

    def current_version(self) -> int | None:
        """The newest committed version.  Listed from storage once, then
        kept up to date by this object's own commits (one writer)."""
        if self._known_current is None:
            vs = self.versions()
            self._known_current = vs[-1] if vs else 0
        return self._known_current or None

    def create(self) -> None:
        """Create the table folder if absent (an empty table has no version)."""
        fs, p, _ = _hadoop(self.spark, self.path)
        if not fs.exists(p):
            fs.mkdirs(p)

    def _next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def write_version(self, df: DataFrame, v: int) -> str:
        """Write ``df`` as version ``v``; it becomes current once committed."""
        path = self._new_folder(v)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._committed(v, path)
        return path

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, replacing all earlier rows for
        readers, and return the new version as a frame."""
        return self.spark.read.parquet(self.write_version(df, self._next_version()))


def _records_sql(files: str, base: str) -> str:
    """The latest record of each key, from a base and the batches after it.

    Readers that need few columns move only these between tasks."""
    columns = ", ".join(f.name for f in RAW_SCHEMA.fields)
    newest = "row_number() OVER (PARTITION BY record_key ORDER BY version DESC)"
    return f"SELECT {columns} FROM (SELECT *, {newest} AS age FROM {files} AS stored WHERE base = {base}) WHERE age = 1"


def write_at_once(spark: SparkSession, parts: dict[str, DataFrame], path: str) -> None:
    """Write frames to sub-folders of ``path`` (or, named "", to itself), which appears when all are written."""
    parent, _, _ = path.rpartition("/")
    hidden = f"{parent}/_incoming-{uuid.uuid4().hex[:12]}"
    for part, rows in parts.items():
        rows.write.parquet(f"{hidden}/{part}".rstrip("/"), compression=COMPRESSION)
    _move(spark, hidden, path)


def _move(spark: SparkSession, folder: str, path: str) -> None:
    fs, source, jvm = _hadoop(spark, folder)
    target = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"{path} was written by someone else")


class RawTable:
    """A raw table: a base of records and the batches merged since.

    ::

        <path>/base=4/version=4/part-*.parquet     all records as of version 4
        <path>/base=4/version=5/part-*.parquet     the batch that made version 5

    A merge writes its batch only.  Readers take the newest base and the batches
    after it, and of each key its latest record (:func:`_records_sql`).  Once half
    of the stored records are outdated, the current ones are written as a new
    base, so that reading stays cheap and a table that only grows is never rewritten.

    New files are written to a hidden folder and appear by one rename, so a
    write that fails half way shows nothing, and any session that reads the
    table sees whole versions.  This needs a file system that renames folders
    at once, as HDFS does.  One writer per table is assumed."""

    def __init__(self, spark: SparkSession, path: str, name: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or self.path.rsplit("/", 1)[-1]
        self._rows: dict[int, int] = {}
        self._watermarks: dict[int, int] = {}
        #: Versions by base; listed from storage once, then kept up to date by this object's own commits.
        self._bases: dict[int, list[int]] | None = None
        self._made: set[int] = set()
        #: Records stored under the newest base, outdated ones included.
        self._stored: int | None = None
        #: About how many records there were when last estimated; tables never shrink.
        self._held = 0

    # -- reading -----------------------------------------------------------
    def bases(self) -> dict[int, list[int]]:
        """The versions under each base, in order."""
        if self._bases is None:
            self._bases = {base: self._numbers(f"{self.path}/base={base}", "version=") for base in self._numbers(self.path, "base=")}
        return self._bases

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        """Numbers of the sub-folders with a prefix; others were left by failed writes."""
        return sorted(int(name.removeprefix(prefix)) for name in list_dirs(self.spark, folder) if name.startswith(prefix))

    def current_version(self) -> int | None:
        """The newest version; None before the first merge."""
        return max((v for versions in self.bases().values() for v in versions), default=0) or None

    def create(self) -> None:
        """Write an empty version 0 if the table does not exist, so that views can read it."""
        if not self.bases():
            empty = self.spark.createDataFrame([], RAW_SCHEMA)
            self._publish(empty.coalesce(1), 0, 0)
            self._rows[0] = self._watermarks[0] = self._stored = 0

    def records_sql(self) -> str:
        """The table's records as a query that finds the newest base and batches
        each time it runs, whoever wrote them."""
        files = "parquet.`" + self.path.replace("`", "``") + "`"
        return _records_sql(files, f"(SELECT max(base) FROM {files})")

    def read(self, version: int | None = None) -> DataFrame:
        """The records of a version (default: the one now current)."""
        self.create()
        version = (self.current_version() or 0) if version is None else version
        base = max(b for b in self.bases() if b <= version)
        merged = [v for v in self.bases()[base] if 0 < v <= version]
        if len(merged) < 2:
            # Version 0 is empty, so a single batch is the whole table and needs no merging.
            return self.batch(merged[0] if merged else version, base)
        return self.spark.sql(_records_sql("{files}", str(base)), files=self._files(base, version))

    def keys(self) -> DataFrame:
        """``record_key`` of every record held now; keys that several merges wrote are repeated."""
        self.create()
        return self._files(max(self.bases()), self.current_version() or 0).select("record_key")

    def _files(self, base: int, version: int) -> DataFrame:
        folders = [f"{self.path}/base={base}/version={v}" for v in self.bases()[base] if v <= version]
        return self.spark.read.schema(FILE_SCHEMA).option("basePath", self.path).parquet(*folders)

    def batches(self) -> DataFrame:
        """The records that every merge wrote, with its ``version``; for the oldest
        version that is still kept, all records."""
        self.create()
        base_of = {v: base for base in sorted(self.bases(), reverse=True) for v in self.bases()[base]}
        folders = [f"{self.path}/base={base}/version={v}" for v, base in base_of.items()]
        return self.spark.read.schema(FILE_SCHEMA).option("basePath", self.path).parquet(*folders).drop("base")

    def lifetimes(self) -> DataFrame:
        """How many stored records (``n``) a version brought (``merged``) and a later one ``replaced``, NULL if none did.

        This tells about every version that is still kept in one pass over the keys."""
        later = F.lead("version").over(Window.partitionBy("record_key").orderBy("version"))
        return self.batches().select(F.col("version").alias("merged"), later.alias("replaced")).groupBy("merged", "replaced").agg(F.count(F.lit(1)).alias("n"))

    def stats(self, version: int | None = None) -> VersionStats:
        """Row count and watermark of a version."""
        return VersionStats(self.rows(version), self.watermark(version))

    def watermark(self, version: int | None = None) -> int:
        """The latest cursor of a version in microseconds, the epoch when it has none."""
        v = (self.current_version() or 0) if version is None else version
        if v not in self._watermarks:
            self._watermarks[v] = int(self.read(v).agg(F.unix_micros(F.coalesce(F.max("cursor"), epoch()))).first()[0])
        return self._watermarks[v]

    def rows(self, version: int | None = None) -> int:
        """The number of records of a version.

        Keys never leave the table, so one pass over them, which notes the merge
        that brought each, counts the records of all versions."""
        v = (self.current_version() or 0) if version is None else version
        if v not in self._rows:
            came = self.batches().groupBy("record_key").agg(F.min("version").alias("version")).groupBy("version").count()
            new, total = {r["version"]: r["count"] for r in came.collect()}, 0
            for kept in sorted({v for versions in self.bases().values() for v in versions}):
                total += new.get(kept, 0)
                self._rows[kept] = total
        return self._rows[v]

    # -- writing -----------------------------------------------------------
    def _publish(self, records: DataFrame, base: int, version: int) -> None:
        """Write records where no reader looks, then move them to their place."""
        rows = records.select(*[f.name for f in RAW_SCHEMA.fields])
        if base in self.bases():
            write_at_once(self.spark, {"": rows}, f"{self.path}/base={base}/version={version}")
            self.bases()[base].append(version)
        else:
            self._publish_base({version: rows}, base)

    def _publish_base(self, versions: dict[int, DataFrame], base: int) -> None:
        write_at_once(self.spark, {f"version={v}": rows for v, rows in versions.items()}, f"{self.path}/base={base}")
        self.bases()[base] = sorted(versions)
        self._made.add(base)

    def merge(self, batch: DataFrame) -> int:
        """Merge records with unique keys as the next version and return its number.

        Matched keys take the batch record whole, new keys are inserted, all
        others stay.  Only the batch is written."""
        self.create()
        version, base = (self.current_version() or 0) + 1, max(self.bases())
        obs = Observation(f"merge_{uuid.uuid4().hex}")
        self._publish(batch.observe(obs, *_measures()), base, version)
        return self._merged(base, version, int(obs.get["rows"]), int(obs.get["watermark"]))

    def restore(self, source: "RawTable", version: int) -> None:
        """Fill this empty table with another one's records as of a version.

        The other table's base and batches are written as they are, under the same
        version numbers, so that no record is merged or moved between tasks."""
        base = max(b for b in source.bases() if b <= version)
        hidden = f"{self.path}/_incoming-{uuid.uuid4().hex[:12]}"
        source._files(base, version).drop("base").write.partitionBy("version").parquet(hidden, compression=COMPRESSION)
        versions = self._numbers(hidden, "version=")
        if versions:
            _move(self.spark, hidden, f"{self.path}/base={versions[0]}")
            self.bases()[versions[0]] = versions
            self._made.add(versions[0])
            self._stored = None
            self._rows |= {v: source._rows[v] for v in versions if v in source._rows}
            self._watermarks |= {v: source._watermarks[v] for v in versions if v in source._watermarks}

    def merge_staged(self, staged: "Staged") -> int:
        """Merge a staged batch by moving its folder into the table."""
        self.create()
        version, base = (self.current_version() or 0) + 1, max(self.bases())
        _move(self.spark, staged.path, f"{self.path}/base={base}/version={version}")
        self.bases()[base].append(version)
        return self._merged(base, version, staged.rows, staged.watermark_micros)

    def _merged(self, base: int, version: int, rows: int, watermark: int) -> int:
        # A batch that ends before the watermark may have replaced the record that set it.
        if watermark >= self.watermark(version - 1):
            self._watermarks[version] = watermark
        self._stored = self._files(base, version).count() if self._stored is None else self._stored + rows
        if version == 1:
            self._rows[version] = self._held = rows
        self._compact_if_due(base, version)
        return version

    def batch(self, version: int, base: int | None = None) -> DataFrame:
        """The records that a merge wrote, or those of a base."""
        if base is None:
            base = min(b for b, versions in self.bases().items() if version in versions)
        return self.spark.read.schema(RAW_SCHEMA).parquet(f"{self.path}/base={base}/version={version}")

    def _compact_if_due(self, base: int, version: int) -> None:
        """Write a new base when about half of the stored records are outdated."""
        full = len(self.bases()[base]) > MAX_BATCHES
        if not full and self._stored >= 2 * self._held:
            self._held = round(self.keys().agg(F.hll_sketch_estimate(F.hll_sketch_agg("record_key"))).first()[0])
        if full or self._stored >= 2 * self._held:
            self._publish(self.read(version), version, version)
            self._stored = self.batch(version, version).count()

    def expire(self, oldest: int) -> list[str]:
        """Give up the versions before ``oldest``; later ones stay readable and unchanged.

        ``oldest`` becomes a base together with the batches after it, so readers
        see the change at once.  Data that no version needs any more is deleted if
        this object wrote it; folders that others wrote are returned instead."""
        outdated = [b for b in self.bases() if b < oldest]
        if outdated and oldest not in self.bases():
            later = [v for v in self.bases()[max(outdated)] if v > oldest]
            self._publish_base({oldest: self.read(oldest)} | {v: self.batch(v) for v in later}, oldest)
        left = []
        for base in outdated:
            folder = f"{self.path}/base={base}"
            if base in self._made:
                remove_own_folder(self.spark, folder)
            else:
                left.append(folder)
            del self.bases()[base]
        self._stored = None
        return left


def _measures() -> list[Column]:
    """What is counted while a batch is written."""
    return [F.count(F.lit(1)).alias("rows"), F.unix_micros(F.coalesce(F.max("cursor"), epoch())).alias("watermark")]


@dataclass
class Staged:
    """A change batch landed under ``path``."""

    path: str
    records: DataFrame
    rows: int
    watermark_micros: int
    null_keys: int = 0
    most_per_key: int = 0


def stage(spark: SparkSession, batch: DataFrame, path: str) -> Staged:
    """Land a change batch once so every later step sees the same rows.

    Also counts the rows with a NULL key and the most rows that may share a key:
    only hashes of the keys are grouped, which equal keys share.  Where that is
    more than one, :func:`~tidemark.operators.incremental.assert_unique_keys`
    compares the keys themselves."""
    obs = Observation(f"stage_{uuid.uuid4().hex}")
    batch.observe(obs, *_measures()).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    staged = Staged(path, spark.read.schema(batch.schema).parquet(path), int(obs.get["rows"]), int(obs.get["watermark"]))
    if staged.rows:
        key = F.col("record_key")
        per_hash = staged.records.groupBy(F.xxhash64(key)).agg(F.count(F.lit(1)).alias("n"), F.count_if(key.isNull()).alias("nulls"))
        found = per_hash.agg(F.sum("nulls").alias("null_keys"), F.max("n").alias("most")).first()
        staged.null_keys, staged.most_per_key = int(found["null_keys"] or 0), int(found["most"])
    return staged


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created earlier in the same run."""
    fs, p, _ = _hadoop(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
