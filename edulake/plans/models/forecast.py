"""Daily attendance rate forecasts for each school."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    unix_date,
    weekday,
    when,
)

from edulake.defaults import RUN_DATE
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.rates import (
    SCHOOL,
    aggregate_daily_totals,
    aggregate_fact,
)
from edulake.scratch import materialize
from edulake.sinks.table import Lake

_SCHOOL_WEEKDAYS = range(5)
_REG_PARAM = 0.002


def with_baseline(totals: DataFrame, history_end: date) -> DataFrame:
    """Add the ``actual`` attendance rate and historical features to daily school totals.

    ``baseline`` is the school's rate through ``history_end``, and ``days_on`` is the offset in days
    from that period's enrollment-weighted mean date. Later dates are clamped to ``history_end`` to
    avoid extrapolating the trend.
    """
    school_window = Window.partitionBy("school_abbrev")  # one row per day
    in_history = col("date") <= history_end
    day_number = unix_date(least("date", lit(history_end)))

    def normalize_by_enrollment(value: Column) -> Column:
        return F.sum(when(in_history, value)).over(school_window) / F.sum(
            when(in_history, col("enrolled"))
        ).over(school_window)

    return (
        totals.filter(col("enrolled") > 0)
        .select(
            "school_abbrev",
            "date",
            "enrolled",
            (col("present") / col("enrolled")).alias("actual"),
            normalize_by_enrollment(col("present")).alias("baseline"),
            (
                day_number
                - normalize_by_enrollment(day_number * col("enrolled").cast("double"))
            ).alias("days_on"),
        )
        .filter(col("baseline").isNotNull())
    )


def fit_forecast(history: DataFrame) -> Column:
    """Regress all schools' deviations from baseline on weekday and trend, and return the forecast expression."""
    if history.isEmpty():
        return col("baseline")
    features = [
        col("days_on"),
        *[(weekday("date") == day).cast("double") for day in _SCHOOL_WEEKDAYS],
    ]
    training_df = history.select(
        array_to_vector(array(*features)).alias("features"),
        (col("actual") - col("baseline")).alias("label"),
        "enrolled",
    )
    model = LinearRegression(
        solver="normal", weightCol="enrolled", regParam=_REG_PARAM
    ).fit(training_df)
    deviation = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return greatest(
        lit(0.0), least(lit(1.0), col("baseline") + model.intercept + deviation)
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute enrollment-weighted mean squared errors per school and network-wide (null ``school_abbrev``)."""

    def weighted_mse(prediction_col: str) -> Column:
        squared_error = (col(prediction_col) - col("actual")) ** 2
        return (F.sum(squared_error * col("enrolled")) / F.sum("enrolled")).alias(
            f"{prediction_col}_mse"
        )

    return forecasts.rollup("school_abbrev").agg(
        count("*").alias("days"), weighted_mse("forecast"), weighted_mse("baseline")
    )


def school_attendance_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    days_ahead: int = 14,
) -> DataFrame:
    """Backtest each school's forecast on the last ``days_ahead`` days and publish the error metrics."""
    history_end = run_date - timedelta(days=days_ahead)
    totals = aggregate_daily_totals(
        aggregate_fact(AttendanceInputs(spark, source_dir, run_date), SCHOOL),
        SCHOOL.keys,
    )
    daily_rates = materialize(with_baseline(totals, history_end))

    forecast = fit_forecast(daily_rates.filter(col("date") <= history_end))
    forecasts = (
        daily_rates.filter(col("date") > history_end)
        .withColumn("forecast", forecast)
        .drop("days_on")
    )
    Lake(spark, output_dir).table("models/forecast_errors").replace(
        forecast_errors(forecasts)
    )
    return forecasts
