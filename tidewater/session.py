"""Session construction and reliable checkpointing.

Jobs that need a stable intermediate (for example partition-relative row
numbers) cut lineage with ``DataFrame.checkpoint``.  The checkpoint folder comes
from the session setting ``spark.checkpoint.dir`` so that on a cluster it lands
on shared storage.  Only a local-mode session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for reliable checkpoints, registered with the SparkContext.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a fresh temporary folder is used; on a cluster the setting is
    required, since executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job")
        configured = tempfile.mkdtemp(prefix="tidewater-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stable(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where later steps must see exactly the same rows as an earlier step
    (for example partition-relative numbers), even if an executor is lost and
    work is recomputed.  Unlike ``DataFrame.checkpoint`` on an uncached frame,
    this computes the input once; the read-back also cuts the lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stable")
    df.write.parquet(path)
    return spark.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of frames and models that are no longer in use.

    It does so when the driver's JVM collects garbage, so this asks for a collection.
    """
    gc.collect()  # Python's handles keep the JVM's objects alive
    spark.sparkContext._jvm.System.gc()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local-mode session.

    Grouped and vectorised UDFs refer to functions of this package by module
    name, so workers must be able to import it.  On a cluster the package is
    deployed with the application (``--py-files`` or an installed wheel); in
    local mode the driver's working directory may differ from the workers', so
    the package is zipped once per SparkContext and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="tidewater-pkg-"), "tidewater.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


#: Folders named by this process, so that it can remove them again.
_INTERMEDIATES: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder for intermediate tables."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    _INTERMEDIATES.append(f"{base}/{name}-{uuid.uuid4().hex}")
    return _INTERMEDIATES[-1]


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has written so far; returns how many there were.

    Call it when all results are stored: frames that jobs have returned may still read these tables.
    """
    jvm, removed = spark.sparkContext._jvm, 0
    while _INTERMEDIATES:
        path = jvm.org.apache.hadoop.fs.Path(_INTERMEDIATES.pop())
        removed += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return removed
