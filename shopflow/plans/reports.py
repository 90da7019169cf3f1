"""Report jobs over a data folder's export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import attribution as at
from shopflow.operators import events as ev
from shopflow.operators import journeys as jn
from shopflow.operators import pages as pg
from shopflow.operators import reports as rp
from shopflow.operators import users as us
from shopflow.plans.common import reuse
from shopflow.plans.models import flat_events, unnumbered_sessions
from shopflow.plans.pages import page_events


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.product_funnel(flat_events(spark, data_dir))


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.item_revenue(ev.explode_items(flat_events(spark, data_dir)))


def device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.device_funnel(unnumbered_sessions(spark, data_dir))


def geo_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.geo_sales(unnumbered_sessions(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.campaign_performance(unnumbered_sessions(spark, data_dir))


def user_acquisition_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.user_acquisition_channels(us.users(flat_events(spark, data_dir), unnumbered_sessions(spark, data_dir)))


def cohort_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = unnumbered_sessions(spark, data_dir).select("user_id", "date_ist", "session_start_ts")
    return rp.cohort_retention_weekly(reuse(spark, sessions, "session_dates"))


def engagement_time_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.engagement_time_by_page(flat_events(spark, data_dir))


def session_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.session_length_buckets(unnumbered_sessions(spark, data_dir))


def channel_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.channel_conversion_daily(unnumbered_sessions(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_activity(flat_events(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str, history_start: int = us.HISTORY_START) -> DataFrame:
    classes = us.classify_users(us.user_rollup(flat_events(spark, data_dir)), history_start)
    return rp.new_vs_returning_daily(unnumbered_sessions(spark, data_dir), classes)


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.landing_page_performance(pg.unique_pages(page_events(spark, data_dir)), unnumbered_sessions(spark, data_dir))


def top_landing_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_landing_pages_daily(pg.unique_pages(page_events(spark, data_dir)))


def page_type_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.page_type_exit_rates(pg.unique_pages(page_events(spark, data_dir)))


def midnight_spanning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.midnight_spanning_sessions(flat_events(spark, data_dir))


def checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.checkout_abandonment(unnumbered_sessions(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.referrer_hosts(pg.all_pages(page_events(spark, data_dir)))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_daily_users(flat_events(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_session_duration_quantiles(unnumbered_sessions(spark, data_dir))


def session_entry_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the page-type paths of sessions' first three visits, with purchases."""
    return rp.session_entry_paths(pg.unique_pages(page_events(spark, data_dir)), unnumbered_sessions(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    """Purchasing sessions credited to the user's latest paid or internal session in the window."""
    # The carry-forward reads the sessions twice (rows and per-slice summary); store them once.
    sessions = reuse(spark, unnumbered_sessions(spark, data_dir), "sessions")
    return rp.purchase_attribution(sessions, lookback_days)


def attributed_revenue_by_campaign(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    sessions = reuse(spark, unnumbered_sessions(spark, data_dir), "sessions")
    return at.attributed_revenue_by_campaign(sessions, lookback_days)


def traffic_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.traffic_source_comparison(flat_events(spark, data_dir))


def funnel_step_conversion(spark: SparkSession, data_dir: str, steps: Sequence[str] = jn.FUNNEL_STEPS) -> DataFrame:
    """Per channel, how many sessions pass each of `steps` in order, and how long each step takes."""
    hits = reuse(spark, jn.funnel_hits(flat_events(spark, data_dir), steps), "funnel-hits")
    progress = jn.funnel_progress(hits, unnumbered_sessions(spark, data_dir), steps)
    return jn.funnel_step_conversion(reuse(spark, progress, "funnel"))


def search_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return jn.search_term_performance(flat_events(spark, data_dir))
