"""Writing model tables: partition-replacing writes, whole versions and scratch folders.

Stored tables live under the shared folder named by `spark.checkpoint.dir`, which every
executor can reach, unless the caller passes explicit paths.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables (`spark.checkpoint.dir`).

    When the session has none, a local Spark gets a fresh temporary folder; a cluster
    session must be given a shared folder, since a machine-local one is not visible to
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="shopflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the scratch root for one job run."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_model(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Store a model as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in `df`, leaving the table's other partitions alone.

    Rerunning the same write gives the same table: the partitions are replaced, not appended.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of a table that `add_version` writes; None without one."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return max((f.getPath().getParent().toString() for f in found or ()), default=None)


def add_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as the newest version of the table at `path`, beside the earlier ones.

    Readers see it once it is finished: a stop at any point leaves the version before it whole.
    """
    newest = newest_version(df.sparkSession, path)
    number = 1 + (int(newest.rsplit("version-", 1)[1].split("-")[0]) if newest else 0)
    folder = f"{path}/version-{number:09d}-{uuid.uuid4().hex[:12]}"
    write_model(df, folder, partition_by, "error")
    return folder


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current job (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Hadoop-compatible path exists (works for local and distributed file systems)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
