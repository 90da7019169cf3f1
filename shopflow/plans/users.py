"""User jobs over a data folder's export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.operators import users as us
from shopflow.plans.models import flat_events, sessions_frame


def build_users(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per user with first touch, first-visit flag and first-session acquisition."""
    return us.users(flat_events(spark, data_dir, cfg), sessions_frame(spark, data_dir, cfg))


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return us.user_rollup(flat_events(spark, data_dir))


def attach_first_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return us.attach_first_session(us.user_rollup(flat_events(spark, data_dir)), sessions_frame(spark, data_dir))


def classify_users(
    spark: SparkSession, data_dir: str, history_start: int = us.HISTORY_START
) -> DataFrame:
    return us.classify_users(us.user_rollup(flat_events(spark, data_dir)), history_start)
