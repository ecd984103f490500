"""Spark settings that the jobs rely on. They are the same in local mode and on a cluster."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Results depend on these, so they are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value for duplicate JSON keys instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Defaults, applied only if not already set on the session.
TUNING_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Base broadcast decisions on uncompressed size: ID and date columns compress very well.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Raw responses compress so well that even a small file should be split across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Keep one sketch per school or field in a hash table instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A response can be a megabyte of text, and each task holds a full batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Use RocksDB because streams never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(
    spark: SparkSession, tuning: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply this library's settings to the session in place."""
    for name, value in _get_missing_settings(spark, tuning).items():
        spark.conf.set(name, value)
    return spark


def get_job_session(
    spark: SparkSession, tuning: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Return ``spark`` if already configured, or a configured clone so that the caller's other queries are unaffected."""
    if not _get_missing_settings(spark, tuning):
        return spark
    return configure(
        SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession()), tuning
    )


def bind_to_job_session(
    df: DataFrame, tuning: Mapping[str, str] = TUNING_SETTINGS
) -> DataFrame:
    """Rebind ``df`` to the session from :func:`get_job_session`, so that downstream operations use its settings."""
    spark = get_job_session(df.sparkSession, tuning)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def build_session(app_name: str = "edulake") -> SparkSession:
    """Get or create a configured session. The master and the resources come from ``spark-submit``."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_missing_settings(
    spark: SparkSession, tuning: Mapping[str, str]
) -> dict[str, str]:
    unset = {
        name: value
        for name, value in tuning.items()
        if spark.conf.get(name, None) is None
    }
    return unset | {
        name: value
        for name, value in REQUIRED_SETTINGS.items()
        if spark.conf.get(name, None) != value
    }
