"""Attendance pattern clustering for targeted outreach."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    weekday,
    when,
)

from edulake.concurrency import map_concurrently
from edulake.defaults import RUN_DATE
from edulake.functions.scoring import TARDY_CODE
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.student_days import build_enrolled_days
from edulake.scratch import materialize
from edulake.sinks.table import Lake

RATE_FEATURES = ("absence_rate", "tardy_rate", "edge_absence_rate")

_MONDAY, _FRIDAY = 0, 4
_NUM_INITS = 3


def build_attendance_features(enrolled_days: DataFrame, min_days: int) -> DataFrame:
    """Compute absence, tardy and Monday/Friday absence rates for students enrolled at least ``min_days``."""
    is_monday_or_friday = weekday("date").isin(_MONDAY, _FRIDAY)
    return (
        enrolled_days.groupBy("studentid")
        .agg(
            count("*").alias("days"),
            avg("absent").alias("absence_rate"),
            (count_if(col("att_code") == TARDY_CODE) / count("*")).alias("tardy_rate"),
            coalesce(avg(when(is_monday_or_friday, col("absent"))), lit(0.0)).alias(
                "edge_absence_rate"
            ),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def fit_centroids(features_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means with several seeds and return the lowest-cost model's centroids, sorted by absence rate.

    Students with identical rates are aggregated into one weighted point. The length of the school
    year limits the number of distinct rates, so iteration cost is bounded regardless of network size.
    """
    points = materialize(
        features_df.groupBy(*RATE_FEATURES).count().orderBy(*RATE_FEATURES)
    )
    if points.count() <= num_clusters:
        return sorted(list(point) for point in points.select(*RATE_FEATURES).collect())

    vectors = points.select(
        array_to_vector(array(*RATE_FEATURES)).alias("features"), "count"
    )
    models = map_concurrently(
        features_df.sparkSession,
        lambda seed: KMeans(
            k=num_clusters, weightCol="count", maxIter=50, tol=5e-4, seed=seed
        ).fit(vectors),
        range(_NUM_INITS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def find_nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        *[
            sum(
                (col(feature) - coord) ** 2
                for feature, coord in zip(RATE_FEATURES, centroid)
            )
            for centroid in centroids
        ]
    )
    return (
        (array_position(distances, array_min(distances)) - 1).cast("int")
        if centroids
        else lit(0)
    )


def attendance_pattern_clusters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    clusters: int = 4,
    min_days: int = 20,
) -> DataFrame:
    """Cluster students by attendance pattern and publish the centroids. Cluster IDs increase with absence rate."""
    features_df = materialize(
        build_attendance_features(
            build_enrolled_days(AttendanceInputs(spark, source_dir, run_date)), min_days
        )
    )
    assignments = features_df.withColumn(
        "cluster_id", find_nearest_centroid(fit_centroids(features_df, clusters))
    )

    means = [avg(feature).alias(feature) for feature in RATE_FEATURES]
    centroids = assignments.groupBy("cluster_id").agg(
        *means, count("*").alias("students")
    )
    Lake(spark, output_dir).table("models/attendance_patterns").replace(centroids)
    return assignments
