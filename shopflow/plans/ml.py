"""Model-scoring jobs over a data folder's export."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import graph
from shopflow.operators import pages as pg
from shopflow.operators import propensity as pp
from shopflow.plans.common import reuse
from shopflow.plans.models import flat_events, sessions_frame
from shopflow.plans.pages import page_events


def page_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean page URLs ranked by navigation flow between consecutive visits."""
    return graph.page_rank(pg.unique_pages(page_events(spark, data_dir)))


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 9, 22), window_seconds: int = 120
) -> DataFrame:
    """Purchase probability per session from its first minutes, trained on earlier sessions."""
    sessions = reuse(spark, sessions_frame(spark, data_dir), "sessions")
    features = reuse(spark, pp.early_features(flat_events(spark, data_dir), sessions, window_seconds), "propensity_features")
    scored, auc = pp.purchase_propensity(features, cutoff)
    logging.getLogger("shopflow").info("purchase propensity held-out AUC: %s", auc)
    return scored
