"""Churn and upgrade propensity models with a two-week prediction horizon.

Both are logistic regressions, mainly on the last four weeks of a user's activity. They are trained
on earlier point-in-time snapshots whose labels were fully observed by the cutoff.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    max_by,
    sign,
    struct,
    when,
)

from playmart.functions.conditions import (
    FREE,
    PAID,
    UPGRADE_OFFER_PAGE,
    UPGRADE_PAGE,
    at_level,
    has_time_and_user,
    on_page,
    present,
)
from playmart.functions.times import as_column, utc_date
from playmart.models.backtest import DEFAULT_CUTOFF
from playmart.operators.events import user_plays
from playmart.parallel import run_concurrently
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log

logger = logging.getLogger(__name__)

HISTORY_DAYS = 28
HORIZON_DAYS = 14
# Training snapshot lags, in days before the cutoff. All are at least the horizon to avoid leakage.
TRAINING_LAGS = (14, 21, 28, 35, 42)
# Smoothing prior for each user's offer rate: pseudo-counts of upgrade page visits and free events.
PRIOR_OFFERS, PRIOR_FREE_EVENTS = 2, 200


@dataclass(frozen=True)
class EvaluationMetrics:
    """Holdout metrics for a model, a single-feature ranking baseline and a constant baseline."""

    auc: float
    baseline_auc: float
    squared_error: float
    constant_squared_error: float


def _when_recent(value: Column | str) -> Column:
    is_recent = col("age").between(1, HISTORY_DAYS)
    return when(is_recent, as_column(value))


def _sum_before_snapshot(count_col: str) -> Column:
    return F.sum(when(col("age") >= 1, col(count_col)))


def _in_horizon() -> Column:
    return col("age").between(1 - HORIZON_DAYS, 0)


def _build_snapshots(
    daily_activity: DataFrame, cutoff: dt.date, extra_aggs: Mapping[str, Column]
) -> DataFrame:
    """Build snapshots of recently active users ``lag`` days before the cutoff, including lag 0.

    ``daily_activity`` counts each user's ``events`` per ``day``. A day's ``age`` is 1 on the day
    before the snapshot and 0 or less from the snapshot date onwards.
    """
    with_lag = daily_activity.withColumn("lag", explode(lit([0, *TRAINING_LAGS])))
    with_age = with_lag.withColumn("age", datediff(lit(cutoff), "day") - col("lag"))
    snapshots = with_age.groupBy("user_id", "lag").agg(
        F.sum(_when_recent("events")).alias("recent"),
        count(_when_recent("day")).alias("active_days"),
        F.min(_when_recent("age")).alias("idle_days"),
        F.max(_when_recent("age")).alias("known_days"),
        F.sum(_when_recent(F.pow(0.5, col("age") / 7))).alias("fading_days"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return snapshots.filter(present("recent"))


def _activity_features() -> list[Column]:
    avg_gap_days = (col("known_days") - col("idle_days") + 7) / col("active_days")
    return [
        F.log("recent"),
        F.log("active_days"),
        F.log("fading_days"),
        log1p(col("idle_days") / avg_gap_days),
    ]


def _with_probability(
    snapshots: DataFrame, features: list[Column], label_col: str
) -> DataFrame:
    """Train on the earlier snapshots and return those at the cutoff with their ``probability``."""
    snapshots = materialize(
        snapshots.withColumn("features", array(*features)), "snapshots"
    )
    training = snapshots.filter(col("lag") > 0).select(
        array_to_vector(col("features")).alias("features"),
        col(label_col).cast("int").alias("label"),
    )
    num_examples, num_positives = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    probability = lit((num_positives + 0.5) / (num_examples + 1))
    if 0 < num_positives < num_examples:
        # Use a fixed prior on the weights, so regularisation weakens as the training set grows.
        model = LogisticRegression(regParam=10 / num_examples, tol=1e-5).fit(training)
        weights = model.coefficients.toArray().tolist()
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return snapshots.filter(col("lag") == 0).withColumn("probability", probability)


def predict_churn(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict churn (no plays for two weeks) for users with plays in the previous four weeks."""
    daily_activity = user_plays(log).groupBy("user_id", utc_date("ts").alias("day"))
    daily_activity = daily_activity.agg(
        count("*").alias("events"), count_if(at_level(PAID)).alias("paid")
    )
    extra_aggs = {
        "paid": F.sum(_when_recent("paid")),
        "churned": ~bool_or(_in_horizon()),
    }
    features = [*_activity_features(), col("paid") / col("recent")]
    scored = _with_probability(
        _build_snapshots(daily_activity, cutoff, extra_aggs), features, "churned"
    )
    return scored.select(
        "user_id", col("recent").alias("recent_plays"), "churned", "probability"
    )


def predict_upgrades(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict upgrades within two weeks for recently active users on the free tier at the cutoff.

    In addition to recent activity, the features are the user's lifetime rate of upgrade page
    visits and whether they have paid before.
    """
    level_order = when(present("level"), struct("ts", "arrival_no"))
    daily_activity = log.filter(has_time_and_user()).groupBy(
        "user_id", utc_date("ts").alias("day")
    )
    daily_activity = daily_activity.agg(
        count("*").alias("events"),
        count_if(on_page(UPGRADE_OFFER_PAGE)).alias("offers"),
        count_if(on_page(UPGRADE_PAGE)).alias("upgrades"),
        count_if(at_level(FREE)).alias("free_events"),
        count_if(at_level(PAID)).alias("paid_events"),
        max_by(at_level(FREE), level_order).alias("free"),
    )
    extra_aggs = {
        "offer_rate": (_sum_before_snapshot("offers") + PRIOR_OFFERS)
        / (_sum_before_snapshot("free_events") + PRIOR_FREE_EVENTS),
        "has_paid": sign(_sum_before_snapshot("paid_events")),
        "free": max_by("free", when(present("free") & (col("age") >= 1), col("day"))),
        "upgraded": bool_or(_in_horizon() & (col("upgrades") > 0)),
    }
    features = [*_activity_features(), F.log("offer_rate"), col("has_paid")]
    free_users = _build_snapshots(daily_activity, cutoff, extra_aggs).filter("free")
    return _with_probability(free_users, features, "upgraded").select(
        "user_id", col("recent").alias("recent_events"), "upgraded", "probability"
    )


def evaluate_predictions(
    scored: DataFrame, label_col: str, baseline: Column
) -> EvaluationMetrics | None:
    """Evaluate ``probability`` against ``label_col``. Return None unless both classes occur."""
    label = col(label_col).cast("double")
    labelled = scored.withColumns({"label": label, "baseline": baseline.cast("double")})
    brier_score = avg(F.pow(col("probability") - col("label"), 2))
    positive_rate, squared_error = labelled.agg(avg("label"), brier_score).first()
    if positive_rate in (None, 0, 1):
        return None
    evaluators = (
        BinaryClassificationEvaluator(rawPredictionCol=name, numBins=0)
        for name in ("probability", "baseline")
    )
    aucs = run_concurrently(
        scored.sparkSession, [partial(e.evaluate, labelled) for e in evaluators]
    )
    return EvaluationMetrics(*aucs, squared_error, positive_rate * (1 - positive_rate))


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recently active listener's probability of having no plays for two weeks."""
    scored = predict_churn(read_log(spark, data_dir), cutoff)
    logger.info(
        "Churn model: %s", evaluate_predictions(scored, "churned", -col("recent_plays"))
    )
    return scored


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each active free user's probability of upgrading within two weeks."""
    scored = predict_upgrades(read_log(spark, data_dir), cutoff)
    logger.info(
        "Upgrade model: %s",
        evaluate_predictions(scored, "upgraded", col("recent_events")),
    )
    return scored
