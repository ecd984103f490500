import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from edulake.session import configure
from edulake.sinks.table import Lake
from tests.support import Source

JAVA_OPTIONS = (
    # Verify that text is preserved on machines whose default charset is not UTF-8.
    "-Dfile.encoding=US-ASCII",
    # Skip the optimising JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JAVA_OPTIONS))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_source(data_dir, tmp_path_factory) -> Source:
    """Sample data for a few districts, with nulls and duplicate rows injected wherever they can occur."""
    return Source(tmp_path_factory.mktemp("rough")).roughened_copy_of(
        data_dir / "sf0.01"
    )


@pytest.fixture
def source(tmp_path) -> Source:
    """Empty input tables for a test to populate."""
    return Source(tmp_path / "source")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(spark, source, lake):
    """Return a function that runs a job, reading from ``source`` and publishing tables to ``lake``."""
    return lambda job, **options: job(spark, source.folder, lake.folder, **options)
