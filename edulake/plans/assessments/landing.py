"""Land the CSV tables from assessment archives, partitioned by term label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_and,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    size,
    when,
)

from edulake.concurrency import run_concurrently
from edulake.functions.names import encode_folder_name, published_name
from edulake.operators.rows import filter_newer_than
from edulake.scratch import materialize
from edulake.sinks.merge import replace_groups
from edulake.sinks.table import PLAIN_TEXT, Lake
from edulake.sources.assessment_files import (
    ARCHIVE_KEY,
    FILE_KEY,
    TABLES,
    label_files,
    read_files,
    split_files,
    with_line_labels,
)
from edulake.sources.warehouse import Warehouse

_DATASET_KEYS = ["table_name", "term_label", "district_id"]


def bad_lines(slices: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, each with the header that it does not match."""
    return slices.select(*FILE_KEY, "header", explode("bad").alias("line"))


def _publish_files(slices: DataFrame, files_to_publish: DataFrame, lake: Lake) -> None:
    """Write the files that are newer than their landed copy, then record them in the manifest.

    Each file keeps its original header and valid lines, so no column is dropped by a fixed schema.
    Large files are written in multiple parts, each with the header.
    """
    manifest = lake.table("assessments/landed_files")
    if manifest.exists:
        files_to_publish = materialize(
            filter_newer_than(
                files_to_publish, manifest.read(), _DATASET_KEYS, "downloaded_at"
            )
        )
        if files_to_publish.isEmpty():
            return
    csv_parts = slices.join(files_to_publish, list(FILE_KEY)).select(
        "table_name",
        encode_folder_name(col("term_label")).alias("term_label"),
        "district_id",
        concat_ws("\n", "header", "good").alias("value"),
    )
    table = lake.table(
        "assessments/csv",
        partition_by=_DATASET_KEYS,
        file_format=PLAIN_TEXT.with_rows_per_file(1),
    )
    table.replace_partitions(csv_parts)
    replace_groups(
        manifest,
        files_to_publish.select(*_DATASET_KEYS, "downloaded_at"),
        _DATASET_KEYS,
    )


def _check_slices(labelled_slices: DataFrame) -> DataFrame:
    label = col("term_label")
    mismatched_labels = F.filter(
        "labels", lambda line_label: ~line_label.eqNullSafe(label)
    )
    return labelled_slices.select(
        *FILE_KEY,
        label,
        size("labels").alias("good_lines"),
        size("bad").alias("bad_lines"),
        when(label.isNotNull(), size(mismatched_labels)).alias("other_term_lines"),
        "is_published",
    )


def _describe_files(slice_stats: DataFrame) -> DataFrame:
    counts = [
        F.sum(name).alias(name)
        for name in ("good_lines", "bad_lines", "other_term_lines")
    ]
    name = when(
        bool_and("is_published"), published_name(col("table_name"), col("term_label"))
    )
    return slice_stats.groupBy(*FILE_KEY, "term_label").agg(
        *counts, name.alias("published_name")
    )


def _find_invalid_archives(archives: DataFrame, slice_stats: DataFrame) -> DataFrame:
    """Return archives that have no term label, are missing a table or contain lines from another term."""
    return (
        archives.join(slice_stats, list(ARCHIVE_KEY), "left")
        .groupBy(*ARCHIVE_KEY, "term_label")
        .agg(
            array_except(lit(list(TABLES)), collect_set("table_name")).alias(
                "missing_tables"
            ),
            F.sum("other_term_lines").alias("other_term_lines"),
        )
        .filter(
            "term_label IS NULL OR size(missing_tables) > 0 OR other_term_lines > 0"
        )
    )


def assessment_archive_landing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the five CSV tables of each assessment archive by term, overwriting older downloads.

    Malformed lines are quarantined and invalid archives are reported. Archives without a term label
    are not published. Returns one row per file, with its line counts and published name.
    """
    warehouse = Warehouse(spark, source_dir)
    lake = Lake(spark, output_dir)
    files = read_files(warehouse)
    slices = materialize(with_line_labels(split_files(files)))
    labels = materialize(label_files(files, slices))
    slice_stats = _check_slices(slices.join(labels, list(FILE_KEY)))
    archives = warehouse.table("assessment_files").select(*ARCHIVE_KEY).distinct()
    run_concurrently(
        spark,
        lambda: _publish_files(slices, labels.filter("is_published"), lake),
        lambda: lake.table("quarantine/assessment_lines").replace(bad_lines(slices)),
        lambda: lake.table("reports/assessment_archives").replace(
            _find_invalid_archives(archives, slice_stats)
        ),
    )
    return _describe_files(slice_stats)
