"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_workspace, shared_root

#: Spark deletes the shuffle files of a query when it ends; a lost one would be computed anew.
SHORT_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores added until no column of ``frames`` has it."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and written to the cluster's shared folder.

    Later jobs read those files, so they see the same rows in the same
    partitions, also after an executor is lost.
    """
    shared_root(frame.sparkSession)
    return frame.checkpoint()


class Scratch:
    """Intermediate tables of one long job, in a folder of their own on the shared storage.

    They are Parquet files, of which later steps read the columns they need. Each
    can be dropped after its last use, and the shuffles behind it go once it is
    written, so that a job of many steps needs room for few of them at a time.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = new_workspace(spark, name)

    def saved(self, frame: DataFrame, name: str) -> DataFrame:
        """``frame``, computed once and written as table ``name``."""
        before = self.spark.conf.get(SHORT_SHUFFLES, None)
        self.spark.conf.set(SHORT_SHUFFLES, "true")
        try:
            frame.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        finally:
            if before is None:
                self.spark.conf.unset(SHORT_SHUFFLES)
            else:
                self.spark.conf.set(SHORT_SHUFFLES, before)
        return self.spark.read.schema(frame.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def running_totals(frame: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Each row with the sums of all rows up to and including it, in global order.

    The rows are range-partitioned by ``order`` and summed within their
    partition. Prefix sums over the per-partition totals, one row for each
    partition, then lift them to global sums. No task sees more than its range,
    provided that ``order`` tells rows apart. Null values count as 0.
    """
    part = free_name("part", frame)
    before = {name: free_name(f"{name}_before", frame) for name in totals}
    so_far = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = frame.repartitionByRange(*order).withColumn(part, F.spark_partition_id())
    local = saved(ranged.select("*", *(F.sum(F.coalesce(value, F.lit(0))).over(so_far).alias(name) for name, value in totals.items())))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy(part)
        .agg(*(F.max(name).alias(name) for name in totals))
        .select(part, *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(before[name]) for name in totals))
    )
    lifted = local.join(F.broadcast(offsets), part)
    return lifted.select(*frame.columns, *((F.col(name) + F.col(before[name])).alias(name) for name in totals))
