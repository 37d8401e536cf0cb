"""Household propensity models for churn and promotion response, using logistic regression.

Models are trained on point-in-time snapshots: features are computed as of an earlier cutoff, and
labels come from activity between that cutoff and the prediction date. No later data leaks into
training.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tillworks.functions.aggregates import total
from tillworks.operators.orders import is_promoted
from tillworks.scratch import materialize


def _snapshots(
    daily_events: DataFrame, as_of: date, months: int, rehearsals: int
) -> DataFrame:
    """Build household snapshots at ``as_of`` (``step`` 0) and at ``rehearsals`` earlier cutoffs.

    Cutoffs are ``months`` apart. ``daily_events`` has one row per household and shopping day, with
    an ``events`` count. ``outcome`` labels whether an event followed within ``months`` of the cutoff.
    """
    cutoff = add_months(lit(as_of), -months * col("step"))
    label_end = add_months(lit(as_of), -months * (col("step") - 1))
    age, events = col("age"), col("events")
    before_cutoff = age > 0
    return materialize(
        daily_events.withColumn("step", explode(sequence(lit(0), lit(rehearsals))))
        .filter(col("transaction_date") < label_end)
        .withColumn("age", datediff(cutoff, "transaction_date"))
        .groupBy("household_id", "step")
        .agg(
            count_if(before_cutoff).alias("trips"),
            count_if(age.between(1, 28)).alias("trips_4_weeks"),
            count_if(age.between(1, 91)).alias("trips_13_weeks"),
            F.min(when(before_cutoff, age)).alias("days_away"),
            F.max(age).alias("days_known"),
            count_if(before_cutoff & (events > 0)).alias("event_days"),
            total(when(before_cutoff, events)).alias("prior_events"),
            bool_or(~before_cutoff & (events > 0)).alias("outcome"),
        )
        .filter(col("trips") > 0)
    )


def _activity_features() -> list[Column]:
    # Add 30 days to the tenure so that a single recent trip does not inflate the trip rate.
    log_trip_rate = log(col("trips") / (col("days_known") + 30))
    return [
        log_trip_rate,
        *map(log1p, ("days_away", "trips_4_weeks", "trips_13_weeks")),
    ]


def _with_probability(snapshots: DataFrame, features: list[Column]) -> DataFrame:
    """Train on historical snapshots and score the current ones with a probability, ``chance``."""
    training = snapshots.filter("step > 0")
    current = snapshots.filter("step = 0")
    sample_count, positive_count = training.agg(count("*"), count_if("outcome")).first()
    if positive_count in (0, sample_count):
        return current.withColumn(
            "chance", lit((positive_count + 1) / (sample_count + 2))
        )
    model = LogisticRegression(regParam=1 / sample_count, tol=1e-5).fit(
        training.select(
            array_to_vector(array(*features)).alias("features"),
            col("outcome").cast("double").alias("label"),
        )
    )
    # Score with a column expression so that the result holds no reference to the model.
    terms = [
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features)
    ]
    return current.withColumn(
        "chance", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def churn_scores(baskets: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Predict each household's probability of making no trip in the ``months`` from ``as_of``.

    ``churned`` is the observed outcome for that period, included for evaluation.
    """
    daily_events = baskets.select(
        "household_id", "transaction_date", lit(1).alias("events")
    )
    return _with_probability(
        _snapshots(daily_events, as_of, months, rehearsals=1), _activity_features()
    ).select(
        "household_id",
        col("trips").alias("prior_trips"),
        (~col("outcome")).alias("churned"),
        (1 - col("chance")).alias("churn_probability"),
    )


def promo_response_scores(facts: DataFrame, as_of: date, months: int = 1) -> DataFrame:
    """Predict each household's probability of buying on discount in the ``months`` from ``as_of``.

    ``responded`` is the observed outcome for that period, included for evaluation.
    """
    daily_events = facts.groupBy("household_id", "transaction_date").agg(
        count_if(is_promoted()).alias("events")
    )
    features = [*_activity_features(), expr("(event_days + 1) / (trips + 2)")]
    return _with_probability(
        _snapshots(daily_events, as_of, months, rehearsals=3), features
    ).select(
        "household_id",
        col("prior_events").alias("prior_promo_lines"),
        col("outcome").alias("responded"),
        col("chance").alias("response_probability"),
    )
