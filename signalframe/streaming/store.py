"""An append-only table store fed by micro-batches, with exactly-once commits.

Each micro-batch writes its rows to its own commit folder,
``<root>/<table>/commit=<id>``, in overwrite mode. Structured Streaming
re-runs a batch with the same id after a failure or restart, and the re-run
then replaces exactly what the first attempt wrote, so no row is lost or
doubled. Current state (latest version per key, first copy per line) is
resolved when the table is read, from all commits together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of landed files that a micro-batch takes. A batch has a fixed cost, so the number of
#: batches follows the amount of data and not the number of files that hold it.
BATCH_BYTES = 256 << 20


class CommitStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, commit: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write ``df`` as commit ``commit`` of ``table``, replacing an earlier attempt.

        With ``partition_by`` the rows are first clustered on those columns,
        so each folder gets one file per commit rather than one per task.
        """
        w = (df.repartition(*partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.table_path(table)}/commit={commit}")

    def is_complete(self, table: str, commit: str) -> bool:
        """Whether commit ``commit`` of ``table`` was written to its end."""
        return _exists(self.spark, f"{self.table_path(table)}/commit={commit}/_SUCCESS")

    def read(self, table: str, schema: T.StructType, partition_cols: tuple[T.StructField, ...] = ()) -> DataFrame:
        """All commits of ``table`` with a ``commit`` column; empty when nothing was written.

        ``partition_cols`` declares the columns the commits are partitioned by,
        so filters on them prune folders instead of reading them.
        """
        path = self.table_path(table)
        fields = list(schema.fields) + [T.StructField("commit", T.StringType())] + list(partition_cols)
        full = T.StructType(fields)
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def land_in_order(df: DataFrame, landing_dir: str, order_col: str, unit: str = "day", prefix: str = "chunk") -> int:
    """Replay a table as arriving files: one folder per ``unit`` of ``order_col``, oldest first.

    Each chunk is written by its own job, so file modification times follow
    ``order_col`` and a file stream source reads the chunks in that order.
    Used to backfill a stream from a table; ``prefix`` names the chunk
    folders, so later landings into the same folder do not collide. Returns
    the number of chunks.
    """
    keyed = df.withColumn("_chunk", F.date_trunc(unit, F.col(order_col))).persist()
    try:
        chunks = [r["_chunk"] for r in keyed.select("_chunk").distinct().orderBy("_chunk").collect()]
        for i, c in enumerate(chunks):
            part = keyed.where(F.col("_chunk") == F.lit(c)).drop("_chunk")
            part.write.mode("errorifexists").parquet(os.path.join(landing_dir, f"{prefix}-{i:05d}"))
    finally:
        keyed.unpersist()
    return len(chunks)
