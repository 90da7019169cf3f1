"""Shared plumbing for jobs: locating input tables and the jobs' own stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import INTRADAY_LINE, SESSION
from shopflow.sources.export import read_raw_events
from shopflow.sources.tables import new_scratch_dir, scratch_root, table_path


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, "raw_events"))


def session_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SESSION).parquet(table_path(data_dir, "session_store"))


def job_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable location of a job's stored table for one input folder.

    Stable, so that rerunning a job replaces its own earlier output; keyed by the input
    folder, so that jobs over different inputs never share a table.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{scratch_root(spark)}/shopflow-tables/{tag}/{name}"


def intraday_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(INTRADAY_LINE).parquet(table_path(data_dir, "intraday_lines"))


def reuse(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store `df` once as Parquet in a new scratch folder and read it back.

    For intermediates that a job feeds to several branches: without it Spark recomputes
    the whole input for each branch; with it each branch scans only the columns it uses.
    """
    path = new_scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
