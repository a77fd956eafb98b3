"""Prediction of registration outcomes from other results for the same student and for the same course.

Each student's latest registration is held out: it gets a prediction, but its results are excluded from training.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, exp, lit, when, zeroifnull

from rollbook.functions.grades import is_fail, is_pass
from rollbook.operators.joins import select_with_key, lookup_join
from rollbook.plans.results import ENROLMENT_KEY, filter_complete_registrations
from rollbook.sources.scratch import materialize, materialize_with_metrics

# Target encoding smoothing: each group is shrunk towards the mean as if it had this many extra average registrations.
PRIOR_WEIGHTS = {"course_id": 8.0, "student_id": 1.0}

# Keeps the coefficients finite when a small training set can be fitted perfectly.
RIDGE_PENALTY = 1e-4


def predict_failure(registration: DataFrame, exam_results: DataFrame) -> DataFrame:
    """Predict failure ``risk`` for each held-out registration with a pass or a fail; ``failed`` means it has no pass."""
    outcomes = (
        exam_results.groupBy("registration_id")
        .agg(
            bool_or(is_pass()).alias("passed"),
            bool_or(is_fail()).alias("any_fail"),
            avg("score").alias("score"),
        )
        .filter("passed OR any_fail")
        .selectExpr("registration_id", "score", "double(NOT passed) AS failure")
    )
    estimator = LogisticRegression(
        labelCol="failure", family="binomial", regParam=RIDGE_PENALTY, tol=1e-4
    )
    held_out, log_odds = _learn(registration, outcomes, ["failure", "score"], estimator)
    risk = 1 / (1 + exp(-log_odds))
    return held_out.select(
        "registration_id",
        *ENROLMENT_KEY,
        (col("failure") == 1).alias("failed"),
        risk.alias("risk"),
    )


def predict_score(registration: DataFrame, exam_results: DataFrame) -> DataFrame:
    """Return the predicted and actual mean score for each held-out registration that has scores."""
    outcomes = (
        exam_results.filter("score IS NOT NULL")
        .groupBy("registration_id")
        .agg(avg("score").alias("score"))
    )
    estimator = LinearRegression(
        labelCol="score", solver="normal", regParam=RIDGE_PENALTY
    )
    held_out, score = _learn(registration, outcomes, ["score"], estimator)
    return held_out.select(
        "registration_id",
        *ENROLMENT_KEY,
        col("score").alias("actual_score"),
        score.alias("predicted_score"),
    )


def _learn(
    registration: DataFrame,
    outcomes: DataFrame,
    target_cols: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
) -> tuple[DataFrame, Column]:
    """Fit ``estimator`` on target encodings of ``target_cols``. Return the held-out rows and the linear predictor."""
    df = materialize(
        outcomes.join(
            select_with_key(
                filter_complete_registrations(registration),
                "registration_id",
                *ENROLMENT_KEY,
            ),
            "registration_id",
        )
    )
    latest_registrations = (
        df.groupBy("student_id")
        .agg(F.max("registration_id").alias("registration_id"))
        .drop("student_id")
    )
    is_training = ~col("held_out")
    df, means = materialize_with_metrics(
        lookup_join(df, latest_registrations, "registration_id", found="held_out"),
        **{target: avg(when(is_training, col(target))) for target in target_cols},
    )
    if means[estimator.getLabelCol()] is None:
        return df, lit(0.0)

    # Encode courses first, then students on the residuals, so student features are adjusted for the courses taken.
    residuals = {
        target: when(is_training, col(target) - (means[target] or 0.0))
        for target in target_cols
    }
    for key in PRIOR_WEIGHTS:
        df = _with_target_encoding(df, key, residuals)
        residuals = {
            target: residual - col(f"{target}_by_{key}")
            for target, residual in residuals.items()
        }
    df = materialize(df)

    features = [f"{target}_by_{key}" for target in target_cols for key in PRIOR_WEIGHTS]
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(
            df.filter(is_training)
        )
    )
    terms = (
        col(feature) * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return df.filter(~is_training), sum(terms, lit(model.intercept))


def _with_target_encoding(
    df: DataFrame, key: str, values: dict[str, Column]
) -> DataFrame:
    """Add ``<name>_by_<key>``, the smoothed leave-one-out mean of each value grouped by ``key``.

    Excluding a row's own value avoids target leakage and keeps training rows comparable to held-out rows.
    """
    totals = df.groupBy(key).agg(
        *(F.sum(value).alias(f"{name}_sum") for name, value in values.items()),
        *(count(value).alias(f"{name}_count") for name, value in values.items()),
    )
    encoded_cols = (
        (
            (zeroifnull(f"{name}_sum") - zeroifnull(value))
            / (
                col(f"{name}_count")
                - value.isNotNull().cast("int")
                + PRIOR_WEIGHTS[key]
            )
        ).alias(f"{name}_by_{key}")
        for name, value in values.items()
    )
    return lookup_join(df, totals, key, "inner").select(*df.columns, *encoded_cols)
