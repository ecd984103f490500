"""Chronic absence risk prediction from the first weeks of attendance."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from edulake.concurrency import map_concurrently, run_concurrently
from edulake.defaults import LAST_EARLY_DAY, RUN_DATE
from edulake.functions.scoring import is_chronic
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.student_days import build_enrolled_days
from edulake.scratch import materialize
from edulake.sinks.table import Lake

FEATURES = ("absence_log_odds", "recent_absence_rate")
QUALITY_TABLE = "models/absence_risk_quality"

_RECENT_WINDOW = timedelta(weeks=4)
# Smooth rates toward a prior with this many pseudo-observations to reduce noise in small samples.
_PRIOR_DAYS, _PRIOR_RATE = 10, 0.05
_REG_PARAM = 0.005
_RISK_DIGITS = 4


def build_student_features(enrolled_days: DataFrame, last_early_day: date) -> DataFrame:
    """Build one feature row per student enrolled on or before ``last_early_day``.

    The ``chronic`` label is computed from the days after that cutoff, if there are any.
    """
    is_early = col("date") <= last_early_day
    absent = col("absent")
    is_recent = is_early & (col("date") > last_early_day - _RECENT_WINDOW)

    def smoothed_rate(value: Column, condition: Column) -> Column:
        total = F.sum(when(condition, value).otherwise(0))
        return (total + _PRIOR_DAYS * _PRIOR_RATE) / (count_if(condition) + _PRIOR_DAYS)

    absence_rate = smoothed_rate(absent, is_early)
    return (
        enrolled_days.groupBy("studentid")
        .agg(
            avg(when(is_early, absent)).alias("early_absence_rate"),
            is_chronic(F.sum(when(~is_early, absent)), count_if(~is_early)).alias(
                "chronic"
            ),
            log(absence_rate / (1 - absence_rate)).alias("absence_log_odds"),
            smoothed_rate(absent, is_recent).alias("recent_absence_rate"),
        )
        .filter(col("early_absence_rate").isNotNull())
    )


def train_risk_model(students: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return None if ``students`` is empty."""
    if students.isEmpty():
        return None
    features = array_to_vector(array(*FEATURES))
    training_df = students.select(
        features.alias("features"), col("chronic").cast("double").alias("label")
    )
    return LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4).fit(
        training_df
    )


def predicted_risk(model: LogisticRegressionModel | None) -> Column:
    """Return the predicted probability as a column expression, defaulting to 0.5 if ``model`` is None."""
    if model is None:
        return lit(0.5)
    weighted_sum = sum(
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-weighted_sum - model.intercept))


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score for the predicted risk and the early absence rate baseline."""
    # Rounding the scores limits the window sort to 10,001 rows per predictor.
    counts_by_score = (
        predictions.unpivot(
            "chronic", ["risk", "early_absence_rate"], "predictor", "score"
        )
        .groupBy("predictor", F.round("score", _RISK_DIGITS).alias("score"))
        .agg(
            count_if("chronic").cast("double").alias("chronic"),
            count_if(~col("chronic")).alias("others"),
        )
    )
    score = col("score")
    positives = col("chronic")
    negatives = col("others")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy(score))
        - negatives / 2
    )
    student_count = F.sum(positives + negatives)
    return (
        counts_by_score.withColumn("others_below", negatives_below)
        .groupBy("predictor")
        .agg(
            student_count.cast("bigint").alias("students"),
            (F.sum(positives) / student_count).alias("chronic_share"),
            (F.sum(score * (positives + negatives)) / student_count).alias(
                "mean_score"
            ),
            try_divide(
                F.sum(positives * col("others_below")),
                F.sum(positives) * F.sum(negatives),
            ).alias("roc_area"),
            (
                F.sum(positives * (1 - score) ** 2 + negatives * score**2)
                / student_count
            ).alias("brier_score"),
        )
    )


def chronic_absence_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    last_early_day: date = LAST_EARLY_DAY,
    folds: int = 5,
) -> DataFrame:
    """Train a model that predicts later chronic absence from the first weeks of school.

    Risk scores are out-of-fold predictions from k-fold cross-validation, so the published metrics
    reflect performance on held-out students. A final model trained on all students is saved for
    :func:`score_absence_risk`.
    """
    lake = Lake(spark, output_dir)
    students = materialize(
        build_student_features(
            build_enrolled_days(AttendanceInputs(spark, source_dir, run_date)),
            last_early_day,
        )
        .filter(col("chronic").isNotNull())
        .withColumn("fold", pmod(xxhash64("studentid"), lit(folds)).cast("int"))
    )

    def train_and_save_final_model() -> str | None:
        if (model := train_risk_model(students)) is None:
            return None
        folder = f"models/absence_risk/{uuid4().hex[:16]}"
        model.save(lake.path(folder))
        return folder

    def score_out_of_fold() -> DataFrame:
        models = map_concurrently(
            spark,
            lambda fold: train_risk_model(students.filter(col("fold") != fold)),
            range(folds),
        )
        risk = array(*map(predicted_risk, models))[col("fold")]
        return students.select(
            "studentid", "early_absence_rate", "chronic", risk.alias("risk")
        )

    model_folder, predictions = run_concurrently(
        spark, train_and_save_final_model, score_out_of_fold
    )
    lake.table(QUALITY_TABLE).replace(
        quality(predictions), notes={"model": model_folder} if model_folder else None
    )
    return predictions


def score_absence_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    run_date: date = LAST_EARLY_DAY,
) -> DataFrame:
    """Score each student's risk from attendance to date, using the latest model saved in ``output_dir``."""
    lake = Lake(spark, output_dir)
    model_folder = lake.table(QUALITY_TABLE).notes.get("model")
    if model_folder is None:
        raise FileNotFoundError(f"No absence risk model has been saved in {output_dir}")
    risk = predicted_risk(LogisticRegressionModel.load(lake.path(model_folder)))
    students = build_student_features(
        build_enrolled_days(AttendanceInputs(spark, source_dir, run_date)), run_date
    )
    return students.select("studentid", "early_absence_rate", risk.alias("risk"))
