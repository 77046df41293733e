"""Session helpers: shared checkpoint storage, scratch tables and lineage cuts.

Long jobs cut their lineage by checkpointing into the shared folder named by
``spark.checkpoint.dir``. The library reads that setting from the session and
never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job of this package expects; callers merge them into their builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and register it with the SparkContext.

    The folder is ``spark.checkpoint.dir``. Where that is unset, the
    SparkContext's checkpoint folder is used. Failing that, a local session gets a
    folder under its SQL warehouse; a cluster raises, since executors could not
    share a folder chosen here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not root:
        if current:
            return current
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_nearbite_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for a job's output."""
    return f"{checkpoint_root(spark)}/nearbite/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in reliable checkpoint storage and cut its lineage.

    Used where a result must not change on recomputation (sampled range
    boundaries, partition-position ids) and before iterative jobs. The rows
    are cached while the checkpoint is written, so the plan runs once (an
    uncached checkpoint computes it a second time to write the files).
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename folder ``source`` to ``target``; False if ``target`` exists, whose content then stays as it is.

    A plain rename onto an existing folder would move ``source`` inside it and
    report success, so two writers of one version would both believe they won.
    """
    jvm = spark._jvm
    hadoop = jvm.org.apache.hadoop.fs
    src, dst = hadoop.Path(source), hadoop.Path(target)
    conf = spark._jsc.hadoopConfiguration()
    dst.getFileSystem(conf).mkdirs(dst.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").NONE
    try:
        hadoop.FileContext.getFileContext(dst.getFileSystem(conf).getUri(), conf).rename(src, dst, options)
    except Py4JJavaError as failed:
        if failed.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True
