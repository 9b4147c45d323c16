"""Where jobs keep what they write: checkpoints, staged tables and outputs.

Everything goes under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a shared, reliable folder.
A local session without one gets a fresh temporary folder, so tests and
single-machine runs work out of the box; a cluster session without one is an
error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context too."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random sub-folder; its parent is the root.
        return os.path.dirname(current.rstrip("/"))
    root = spark.conf.get(CONF_KEY, None) or sc.getConf().get(CONF_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CONF_KEY} to a shared folder for checkpoints and staged tables")
        root = tempfile.mkdtemp(prefix="signalframe-")
        spark.conf.set(CONF_KEY, root)
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as parquet to ``path`` and return a DataFrame that reads it back.

    Reading the written table cuts the lineage: later stages and a lost
    executor start from the files, not from the whole chain that made them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eager checkpoint to the shared folder (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
