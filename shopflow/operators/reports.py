"""Reports over the models: funnels, channels, retention, landing pages and activity.

All reports are aggregations on small keys (day, channel, page, product, device), planned
as partial + final aggregates, so the volume crossing the shuffle is one partial row per
key and task, whatever the skew of the underlying events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import canonical_url, classify_channel, url_host
from shopflow.operators import ordered


def _flag_count(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def _session_key() -> F.Column:
    return F.when(
        F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull(),
        F.struct("user_id", "ga_session_id"),
    )


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product id: views, cart adds and the sessions that did each."""
    is_view, is_add = F.col("event") == "view_item", F.col("event") == "add_to_cart"
    sk = _session_key()
    return (
        events.where(F.col("ecomm_prodid").isNotNull())
        .groupBy("ecomm_prodid")
        .agg(
            _flag_count(is_view).alias("views"),
            _flag_count(is_add).alias("adds"),
            F.count_distinct(F.when(is_view, sk)).alias("view_sessions"),
            F.count_distinct(F.when(is_add, sk)).alias("add_sessions"),
        )
        .withColumn("add_rate", _ratio("adds", "views"))
    )


def item_revenue(items: DataFrame) -> DataFrame:
    """Per item id: units and revenue on purchase events, orders and the item's name."""
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    return (
        items.where(F.col("event") == "purchase")
        .groupBy("item_id")
        .agg(
            F.max("item_name").alias("item_name"),
            F.sum(qty).cast("long").alias("units"),
            F.sum(F.coalesce(F.col("price") * qty, F.lit(0.0))).alias("revenue"),
            F.count_distinct(F.struct("user_id", "ga_session_id", "event_ts")).alias("orders"),
        )
        .select("item_id", "item_name", "units", "revenue", "orders")
    )


def device_funnel(sessions: DataFrame) -> DataFrame:
    """Per device category: sessions, and sessions reaching each funnel step."""
    return sessions.groupBy("device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        _flag_count(F.col("session_with_item_view") == 1).alias("item_view"),
        _flag_count(F.col("session_with_adds_to_cart") == 1).alias("add_to_cart"),
        _flag_count(F.col("session_with_checkouts") == 1).alias("checkout"),
        _flag_count(F.col("session_with_purchase") == 1).alias("purchase"),
    )


def _sales(sessions: DataFrame, keys) -> DataFrame:
    return sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        _flag_count(F.col("session_with_purchase") == 1).alias("purchasing_sessions"),
        F.sum(F.coalesce(F.col("purchase_value"), F.lit(0.0))).alias("revenue"),
    )


def geo_sales(sessions: DataFrame) -> DataFrame:
    """Per country and region: sessions, purchasing sessions and revenue."""
    return _sales(sessions, ["country", "region"])


def campaign_performance(sessions: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per campaign source, medium and name: sessions, channel, purchases and revenue."""
    keys = ["ep_source", "ep_medium", "ep_campaign"]
    return _sales(sessions, keys).select(
        *keys,
        classify_channel("ep_source", "ep_medium", cfg).alias("session_type"),
        "sessions",
        "purchasing_sessions",
        "revenue",
    )


def channel_conversion_daily(sessions: DataFrame) -> DataFrame:
    """Per local day and channel: sessions, purchasing sessions, conversion and revenue."""
    return _sales(sessions, ["date_ist", "session_type"]).select(
        "date_ist",
        "session_type",
        "sessions",
        "purchasing_sessions",
        _ratio("purchasing_sessions", "sessions").alias("conversion_rate"),
        "revenue",
    )


def checkout_abandonment(sessions: DataFrame) -> DataFrame:
    """Per local day and channel: checkouts started without a purchase, and their value."""
    abandoned = F.col("session_with_purchase") == 0
    return (
        sessions.where(F.col("session_with_checkouts") == 1)
        .groupBy("date_ist", "session_type")
        .agg(
            F.count(F.lit(1)).alias("checkout_sessions"),
            _flag_count(abandoned).alias("abandoned"),
            F.sum(F.when(abandoned, F.coalesce(F.col("checkout_value"), F.lit(0.0))).otherwise(0.0)).alias(
                "abandoned_value"
            ),
        )
        .select(
            "date_ist",
            "session_type",
            "checkout_sessions",
            "abandoned",
            _ratio("abandoned", "checkout_sessions").alias("abandonment_rate"),
            "abandoned_value",
        )
    )


def user_acquisition_channels(users: DataFrame) -> DataFrame:
    """Per first-acquisition source and medium: users and users with a logged first visit."""
    return users.groupBy("traffic_source", "traffic_medium").agg(
        F.count(F.lit(1)).alias("users"),
        _flag_count(F.col("first_visit_event_flag") == 1).alias("first_visit_users"),
    )


def _week(date_col: str) -> F.Column:
    return F.date_trunc("week", F.col(date_col)).cast("date")


def cohort_retention_weekly(sessions: DataFrame) -> DataFrame:
    """Users by week of first session, and how many are active in each later week.

    The cohort is the week of the user's earliest session, found by aggregation; activity
    is one row per (user, week) before the final counts.
    """
    firsts = sessions.groupBy("user_id").agg(
        F.min_by("date_ist", F.struct("session_start_ts", "date_ist")).alias("first_date")
    ).select("user_id", _week("first_date").alias("cohort_week"))
    active = sessions.select("user_id", _week("date_ist").alias("week")).distinct()
    joined = active.join(firsts, "user_id")
    sizes = firsts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = joined.groupBy(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "active_users",
        "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def engagement_time_by_page(events: DataFrame) -> DataFrame:
    """Per clean page URL: engaged milliseconds, engaged events and distinct users."""
    return (
        events.select(canonical_url("page_location").alias("page_location"), "engagement_time_msec", "user_id")
        .groupBy("page_location")
        .agg(
            F.sum(F.coalesce(F.col("engagement_time_msec"), F.lit(0))).cast("long").alias("engaged_msec"),
            F.count("engagement_time_msec").alias("engaged_events"),
            F.count_distinct("user_id").alias("users"),
        )
    )


# Session-length buckets: (label, inclusive upper bound in seconds); the last is open-ended.
LENGTH_BUCKETS = (("0", 0), ("0-10s", 10), ("10-60s", 60), ("1-10m", 600), ("10-30m", 1800), ("30m+", None))


def session_length_buckets(sessions: DataFrame) -> DataFrame:
    """Sessions per duration bucket, all six buckets always present, with their share."""
    d = F.col("session_duration_micros")
    label = None
    for name, upper in LENGTH_BUCKETS:
        if upper is None:
            label = label.otherwise(F.lit(name))
        else:
            cond = d <= F.lit(upper * 1_000_000)
            label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counts = sessions.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))
    spark = sessions.sparkSession
    names = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(LENGTH_BUCKETS)], "bucket string, pos int")
    full = names.join(counts, "bucket", "left").select(
        "bucket", "pos", F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions")
    )
    total = F.sum("sessions").over(Window.partitionBy())
    return full.select(
        "bucket", "sessions", F.when(total > 0, F.col("sessions") / total).alias("share"), "pos"
    ).orderBy("pos").drop("pos")


def daily_activity(events: DataFrame) -> DataFrame:
    """Per local day: events, active users, sessions with events that day, page views."""
    return events.groupBy("date_ist").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(_session_key()).alias("sessions"),
        _flag_count(F.col("event") == "page_view").alias("page_views"),
    )


def new_vs_returning_daily(sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per local day and user class: sessions and distinct users."""
    labelled = sessions.join(classes.select("user_id", "user_class"), "user_id", "left").withColumn(
        "user_class", F.coalesce(F.col("user_class"), F.lit("unknown"))
    )
    return labelled.groupBy("date_ist", "user_class").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")
    )


def landing_page_performance(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per clean landing URL: landings, bounces, bounce rate and purchasing sessions."""
    landings = visits.where(F.col("landing_page") == 1)
    buyers = sessions.where(F.col("session_with_purchase") == 1).select(
        "user_id", "ga_session_id", F.lit(True).alias("bought")
    ).distinct()
    tagged = landings.join(buyers, ["user_id", "ga_session_id"], "left")
    return (
        tagged.groupBy("page_location")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            _flag_count(F.col("exit_page") == 1).alias("bounces"),
            F.count_distinct(F.when(F.col("bought"), F.struct("user_id", "ga_session_id"))).alias(
                "purchasing_sessions"
            ),
        )
        .select(
            "page_location",
            "landings",
            "bounces",
            _ratio("bounces", "landings").alias("bounce_rate"),
            "purchasing_sessions",
        )
    )


def top_landing_pages_daily(visits: DataFrame, top: int = 10) -> DataFrame:
    """Per local day, the `top` clean landing URLs by landings (ties by URL)."""
    counts = (
        visits.where((F.col("landing_page") == 1) & F.col("page_location").isNotNull())
        .groupBy("date_ist", "page_location")
        .agg(F.count(F.lit(1)).alias("landings"))
    )
    w = Window.partitionBy("date_ist").orderBy(F.col("landings").desc(), F.col("page_location").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("date_ist", F.col("rank").cast("int"), "page_location", "landings")
    )


def page_type_exit_rates(visits: DataFrame) -> DataFrame:
    """Per page type: visits, exits, exit rate and landings."""
    return visits.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("visits"),
        _flag_count(F.col("exit_page") == 1).alias("exits"),
        _flag_count(F.col("landing_page") == 1).alias("landings"),
    ).select("page_type", "visits", "exits", _ratio("exits", "visits").alias("exit_rate"), "landings")


def midnight_spanning_sessions(events: DataFrame) -> DataFrame:
    """Per session start day: sessions, and those running past local midnight."""
    keyed = events.where(F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull())
    per_session = keyed.groupBy("user_id", "ga_session_id").agg(
        F.min_by("date_ist", F.struct("event_ts", "date_ist")).alias("start_date"),
        (F.min("date_ist") != F.max("date_ist")).alias("spans"),
    )
    return (
        per_session.groupBy("start_date")
        .agg(F.count(F.lit(1)).alias("sessions"), _flag_count(F.col("spans")).alias("spanning"))
        .select("start_date", "sessions", "spanning", _ratio("spanning", "sessions").alias("spanning_share"))
    )


def referrer_hosts(pages: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per referring host: landings it sent, distinct users, and whether it is the shop."""
    host = url_host("page_referrer_og")
    return (
        pages.where(F.col("landing_page") == 1)
        .groupBy(host.alias("host"))
        .agg(F.count(F.lit(1)).alias("landings"), F.count_distinct("user_id").alias("users"))
        .withColumn("own_site", F.col("host").contains(cfg.site_token))
    )


def approx_daily_users(events: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per local day: approximate distinct users (a sketch that lists small sets) and exact event count."""
    return events.groupBy("date_ist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).alias("users_approx"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per local day: sessions and approximate p50, p90, p99 of session duration."""
    q = F.percentile_approx("session_duration_micros", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.groupBy("date_ist")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "date_ist",
            "sessions",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def session_entry_paths(visits: DataFrame, sessions: DataFrame, depth: int = 3) -> DataFrame:
    """Per channel: how often each path of page types over the first `depth` visits occurs.

    A session's path joins the page types of its visits 1..depth with ' > ' (shorter
    sessions give shorter paths). Each session contributes at most `depth` values, picked
    by conditional aggregation, so no session's visits are ever gathered into a list.
    """
    first = visits.where(F.col("unique_page_num") <= depth)
    steps = [
        F.max(F.when(F.col("unique_page_num") == i, F.col("page_type"))).alias(f"step_{i}")
        for i in range(1, depth + 1)
    ]
    paths = first.groupBy("user_id", "ga_session_id").agg(*steps).select(
        "user_id",
        "ga_session_id",
        F.concat_ws(" > ", *[f"step_{i}" for i in range(1, depth + 1)]).alias("entry_path"),
    )
    labelled = paths.join(sessions.select("user_id", "ga_session_id", "session_type", "session_with_purchase"),
                          ["user_id", "ga_session_id"])
    return labelled.groupBy("session_type", "entry_path").agg(
        F.count(F.lit(1)).alias("sessions"),
        _flag_count(F.col("session_with_purchase") == 1).alias("purchasing_sessions"),
    )


def purchase_attribution(
    sessions: DataFrame, lookback_days: int = 30, slice_micros: int = 3_600_000_000
) -> DataFrame:
    """Credit each purchasing session to the user's latest non-organic session before it.

    Last-touch attribution: the credited session is the user's most recent session (by start
    time, then session id) at or before the purchase whose channel is not 'organic', and
    which started at most `lookback_days` before the purchasing session; the purchasing
    session credits itself when it is paid or internal. Without one, the purchase is
    credited to 'organic' and the credited-session columns are NULL. Comparing
    `credited_channel` with `session_type` shows purchases that first-event attribution
    calls organic but that a recent campaign brought in.

    The carry-forward runs per (user, hour slice) of session starts, so one user with very
    many sessions is spread over tasks like any other.
    """
    order = ["session_start_ts", "ga_session_id"]
    touch = F.struct(
        F.col("ga_session_id").alias("session_id"),
        F.col("session_start_ts").alias("start_ts"),
        F.col("session_type").alias("channel"),
        F.col("ep_source").alias("source"),
        F.col("ep_medium").alias("medium"),
        F.col("ep_campaign").alias("campaign"),
    )
    sliced = ordered.with_slices(
        sessions.select(
            "user_id", "ga_session_id", "date_ist", "session_start_ts", "session_type",
            "session_with_purchase", "purchase_value",
            (F.col("session_type") != F.lit("organic")).alias("_touch"),
            touch.alias("_touch_row"),
        ),
        ["user_id"],
        "session_start_ts",
        slice_micros,
    )
    carried = ordered.drop_slices(ordered.last_marked(sliced, order, "_touch", "_touch_row", "_last"))
    window_micros = lookback_days * 86_400_000_000
    credited = F.when(
        F.col("session_start_ts") - F.col("_last.start_ts") <= F.lit(window_micros), F.col("_last")
    )
    return (
        carried.where(F.col("session_with_purchase") == 1)
        .withColumn("_credit", credited)
        .select(
            "user_id",
            "ga_session_id",
            "date_ist",
            "session_start_ts",
            "session_type",
            "purchase_value",
            F.coalesce(F.col("_credit.channel"), F.lit("organic")).alias("credited_channel"),
            F.col("_credit.session_id").alias("credited_session_id"),
            F.col("_credit.source").alias("credited_source"),
            F.col("_credit.medium").alias("credited_medium"),
            F.col("_credit.campaign").alias("credited_campaign"),
            (F.col("session_start_ts") - F.col("_credit.start_ts")).alias("micros_since_credited"),
        )
    )
