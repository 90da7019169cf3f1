"""Scans of the analytics export and of stored model tables.

The export is read with the explicit nested schema in `shopflow.schemas`. Shard selection is
a filter on `event_date`, which Spark turns into partition pruning on a date-partitioned
layout and into a pushed Parquet filter on a flat file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import RAW_EVENT, SESSION
from shopflow.sources.stored import read_stored, version


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All export rows under `path` (Parquet by default, or JSON lines) with the export schema."""
    return spark.read.schema(RAW_EVENT).format(fmt).load(path)


def read_event_shards(
    spark: SparkSession, path: str, start: str, end: str, fmt: str = "parquet"
) -> DataFrame:
    """Export rows delivered in the daily shards `start`..`end` (YYYYMMDD, inclusive).

    Late rows belong to the shard they were delivered in, so the test is on `event_date`,
    not on the hit time.
    """
    return read_raw_events(spark, path, fmt).where(F.col("event_date").between(start, end))


def read_session_store(
    spark: SparkSession,
    path: str,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Stored sessions, optionally only those dated `date_from`..`date_to` (inclusive).

    `path` is a stored table or a plain Parquet one. The date test prunes `date_ist` partitions.
    """
    df = read_stored(spark, path) if version(spark, path) else spark.read.schema(SESSION).parquet(path)
    if date_from is not None:
        df = df.where(F.col("date_ist") >= F.lit(date_from))
    if date_to is not None:
        df = df.where(F.col("date_ist") <= F.lit(date_to))
    return df.select(*SESSION.fieldNames())
