"""Purchase propensity: score a session's chance of purchase from its first minutes.

Features come from the events in the first `window_seconds` after the session start
(which steps towards an order it took, and how many events, pages and engaged seconds it had)
plus the session's channel, device, landing page type and start hour. A logistic
regression (Spark ML, trained distributedly) learns from sessions dated before the
cut-off and scores every session; the held-out later sessions measure how well it ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import classify_page

KEY = ["user_id", "ga_session_id"]
STEPS = ("view_item", "search", "add_to_cart", "view_cart", "begin_checkout", "add_shipping_info", "add_payment_info")
# Amounts vary over orders of magnitude (crawlers, idle tabs), so the model takes their logarithm.
AMOUNTS = ("n_events", "n_pages", "engaged_seconds")
CATEGORIES = ("session_type", "device_category", "landing_type")


def early_features(
    events: DataFrame, sessions: DataFrame, window_seconds: int = 120, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per session: behaviour in its first minutes, context, and the purchase label."""
    starts = sessions.select(*KEY, "session_start_ts")
    early = (
        events.join(starts, KEY)
        .where(F.col("event_ts") <= F.col("session_start_ts") + F.lit(window_seconds * 1_000_000))
        .where(F.col("event") != "purchase")  # what is to be predicted
        .groupBy(*KEY)
        .agg(
            *[F.max((F.col("event") == e).cast("double")).alias(f"did_{e}") for e in STEPS],
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("page_location").alias("n_pages"),
            (F.sum(F.coalesce(F.col("engagement_time_msec"), F.lit(0))) / 1000).alias("engaged_seconds"),
        )
        .withColumns({c: F.log1p(F.greatest(F.col(c), F.lit(0))) for c in AMOUNTS})
    )
    start_hour = F.hour(
        F.convert_timezone(
            F.lit("UTC"),
            F.lit(cfg.zone),
            F.timestamp_add("MICROSECOND", "session_start_ts", F.lit("1970-01-01").cast("timestamp_ntz")),
        )
    )
    context = sessions.select(
        *KEY,
        "date_ist",
        F.coalesce("session_type", F.lit("unknown")).alias("session_type"),
        F.coalesce("device_category", F.lit("unknown")).alias("device_category"),
        classify_page("landing_page", cfg).alias("landing_type"),
        start_hour.cast("double").alias("start_hour"),
        F.col("session_with_purchase").cast("double").alias("label"),
    )
    return context.join(early, KEY, "left").fillna(0)


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep"
    )
    numeric = [*AMOUNTS, *[f"did_{e}" for e in STEPS], "start_hour"]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in CATEGORIES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def purchase_propensity(features: DataFrame, cutoff: dt.date) -> tuple[DataFrame, float | None]:
    """Scores for every session from a model trained on sessions dated before `cutoff`.

    Returns the scored sessions and the area under the ROC curve on the later sessions.
    """
    train = features.where(F.col("date_ist") < F.lit(cutoff))
    model = _pipeline().fit(train)
    scored = model.transform(features).select(
        *KEY,
        "date_ist",
        F.when(F.col("date_ist") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("held_out")).alias("split"),
        vector_to_array("probability")[1].alias("purchase_probability"),
        F.col("label").cast("long").alias("session_with_purchase"),
    )
    held = model.transform(features.where(F.col("date_ist") >= F.lit(cutoff)))
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(held)
    return scored, auc
