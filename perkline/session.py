"""Where jobs keep the tables they write, and how they cut lineage.

Jobs write their outputs under the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
folder of its own; a cluster session without it is an error, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("perkline")

_TABLES_CONF = "spark.perkline.tablesDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one only for local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="perkline-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir was unset; using local folder %s", root)
    return root


def tables_root(spark: SparkSession) -> str:
    """Folder under which jobs store the tables they own."""
    root = spark.conf.get(_TABLES_CONF, None)
    if root:
        return root
    root = os.path.join(checkpoint_root(spark).rstrip("/"), "perkline-tables")
    spark.conf.set(_TABLES_CONF, root)
    return root


def table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(tables_root(spark), name)


def run_table_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job whose table is replaced partition by
    partition, so a run never sees partitions another run left behind."""
    return os.path.join(tables_root(spark), name, f"run-{uuid.uuid4().hex}")


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of its own and read back.

    Unlike ``cut_lineage`` this evaluates ``df`` once, and later joins are
    planned from the true size.
    """
    path = os.path.join(tables_root(df.sparkSession), "_scratch", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system Spark uses
    (local, HDFS or object store), so probing never raises a failed query."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
