"""Stored tables whose partitions are replaced together, in one step.

Every write goes to a folder of its own. A manifest names the folder that holds each partition's
current rows, and a new manifest takes effect when it is renamed into place. So a stop at any
point leaves the old table or the new one, whole; partitions that don't change are neither read nor
written; and readers that have begun go on with the rows they started from.

A manifest also records which partitions it changed and which versions of other tables the table
covers, so that tables built from this one can tell whether they are current and, if not, which
partitions to look at. Superseded folders stay until someone deletes them (see `superseded`).

One job at a time may write a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE = "write"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in order."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob)
    return sorted(s.getPath().toString() for s in statuses or ())


def _manifests(spark: SparkSession, path: str, after: int = 0) -> list[dict]:
    """Manifests newer than version `after`, oldest first."""
    jvm = spark.sparkContext._jvm
    read = []
    for file in _found(spark, f"{path}/manifests/*.json"):
        if int(file.rsplit("/", 1)[1].removesuffix(".json")) > after:
            at = jvm.org.apache.hadoop.fs.Path(file)
            stream = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(at)
            read.append(json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
            stream.close()
    return read


def _newest(spark: SparkSession, path: str) -> dict | None:
    files = _found(spark, f"{path}/manifests/*.json")
    return _manifests(spark, path, int(files[-1].rsplit("/", 1)[1].removesuffix(".json")) - 1)[-1] if files else None


def version(spark: SparkSession, path: str) -> int:
    """Number of the table's current version; 0 where nothing is stored yet."""
    newest = _newest(spark, path)
    return newest["version"] if newest else 0


def input_version(spark: SparkSession, path: str) -> str:
    """A text that changes when files are added to a folder of input, removed from it or differ in size."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.getContentSummary(at)
    return f"{held.getFileCount()} files, {held.getLength()} bytes, {fs.getFileStatus(at).getModificationTime()}"


def covers(spark: SparkSession, path: str) -> dict:
    """What the table's current version was built from, as its writer stated it."""
    newest = _newest(spark, path)
    return newest["covers"] if newest else {}


def changed_since(spark: SparkSession, path: str, seen: int) -> list[str]:
    """Values of the (one) partition column whose rows changed after version `seen`, as text."""
    names = {name for m in _manifests(spark, path, seen) for name in m["changed"]}
    return sorted(name.split("=", 1)[-1] for name in names)


def read_stored(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The table's current rows, keeping only `columns` so that the scan reads nothing else."""
    newest = _newest(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no stored table at {path}")
    schema = T.StructType.fromJson(newest["schema"])
    folders = [f"{path}/{WRITE}={write}/{name}" for name, write in newest["partitions"].items()]
    if not folders:
        rows = spark.createDataFrame([], schema)
    else:
        found = spark.read.schema(schema.add(WRITE, "string")).option("basePath", path).parquet(*folders)
        rows = found.drop(WRITE)
    return rows.select(*(columns or newest["columns"]))


def _names(spark: SparkSession, rows: Iterable, partition_by: Sequence[str]) -> set[str]:
    """Folder names of partition values."""
    named = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return {"/".join(named(c, None if row[c] is None else str(row[c])) for c in partition_by) for row in rows}


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), touched: DataFrame | None = None, built_from: dict | None = None, whole: bool = False
) -> DataFrame:
    """Replace the partitions that `df` has rows for, and return the whole table.

    `df` holds the complete new rows of each of them and may read the table itself. Partitions listed in
    `touched` without new rows become empty. With `whole`, or without `partition_by`, the whole table is replaced.
    `built_from` is added to what the table `covers`.
    """
    spark = df.sparkSession
    write = uuid.uuid4().hex[:12]
    folder = f"{path}/{WRITE}={write}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(folder)
    # A few partition values each, such as dates.
    emptied = _names(spark, touched.distinct().collect(), partition_by) if touched is not None else set()
    depth = "".join(f"/{c}=*" for c in partition_by)
    written = {f.split(f"{WRITE}={write}/", 1)[1] for f in _found(spark, folder + depth)} if partition_by else {""}
    newest = _newest(spark, path) or {"version": 0, "partitions": {}, "covers": {}}
    emptied |= newest["partitions"].keys() if whole else set()
    kept = {name: w for name, w in newest["partitions"].items() if name not in written | emptied}
    _publish(
        spark,
        path,
        {
            "version": newest["version"] + 1,
            "columns": df.columns,
            "schema": df.schema.jsonValue(),
            "partitions": kept | dict.fromkeys(sorted(written), write),
            "changed": sorted(written | emptied & newest["partitions"].keys()),
            "covers": newest["covers"] | (built_from or {}),
        },
    )
    return read_stored(spark, path)


def _publish(spark: SparkSession, path: str, manifest: dict) -> None:
    """Make a manifest the newest one, by a rename that either happens or doesn't."""
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{path}/manifests/{manifest['version']:012d}.json")
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}/manifests/{uuid.uuid4().hex}.draft")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(draft)
    stream.write(json.dumps(manifest).encode())
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job has written version {manifest['version']} of {path}")


def superseded(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders that none of the last `keep` versions needs: safe to delete once no reader uses older ones."""
    used = {write for m in _manifests(spark, path)[-keep:] for write in m["partitions"].values()}
    return [folder for folder in _found(spark, f"{path}/{WRITE}=*") if folder.rsplit("=", 1)[1] not in used]
