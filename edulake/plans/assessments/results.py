"""Assessment results, the student roster and fall-to-winter growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    struct,
    try_subtract,
    when,
)

from edulake.concurrency import run_concurrently
from edulake.defaults import SCHOOL_YEAR
from edulake.functions.names import encode_folder_name
from edulake.functions.values import month_day_year, try_cast_strict
from edulake.operators.standings import with_rank_stats
from edulake.plans.assessments.landing import bad_lines
from edulake.sinks.table import Lake
from edulake.sources.assessment_files import (
    ACCOMMODATIONS,
    CLASSES,
    PROGRAMS,
    RESULTS,
    STUDENTS,
    filter_table_files,
    get_published_files,
    read_columns,
    read_files,
    split_files,
)
from edulake.sources.warehouse import Warehouse

# Maps each column of the results table to its CSV header name and data type.
RESULT_COLUMNS = {
    "term_name": ("TermName", "string"),
    "student_number": ("StudentID", "bigint"),
    "subject": ("Subject", "string"),
    "test_id": ("TestID", "bigint"),
    "test_date": ("TestStartDate", "date"),
    "score": ("TestScore", "int"),
    "test_minutes": ("TestMinutes", "int"),
}

# Maps each roster count to the table and CSV column whose distinct values it counts.
ROSTER_COUNTS = {
    "school_count": (STUDENTS, "SchoolName"),
    "subject_count": (RESULTS, "Subject"),
    "class_count": (CLASSES, "ClassName"),
    "program_count": (PROGRAMS, "Program"),
    "accommodation_count": (ACCOMMODATIONS, "Accommodation"),
}


def _result_files(files: DataFrame) -> DataFrame:
    return split_files(filter_table_files(get_published_files(files), RESULTS))


def _parse_results(slices: DataFrame) -> DataFrame:
    """Parse each valid line into a typed row, listing the columns that fail to cast in ``malformed``."""
    raw_df = read_columns(
        slices, {name: header for name, (header, _) in RESULT_COLUMNS.items()}
    )
    typed_columns = {
        name: (
            month_day_year(col(name))
            if data_type == "date"
            else try_cast_strict(col(name), data_type)
        )
        for name, (_, data_type) in RESULT_COLUMNS.items()
    }
    malformed = [
        when(col("texts")[name].isNotNull() & col(name).isNull(), name)
        for name in typed_columns
    ]
    return (
        raw_df.withColumns({"texts": struct(*typed_columns), **typed_columns})
        .withColumn("malformed", array_compact(array(*malformed)))
        .select("district_id", "term_label", *typed_columns, "malformed")
    )


def current_results(files: DataFrame) -> DataFrame:
    """Return the typed results from the latest download of each district and term in ``files``."""
    return _parse_results(_result_files(files)).drop("malformed")


def assessment_results_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the assessment results of all terms into one typed table, resolving columns by header name.

    Malformed lines are quarantined. Malformed values become null and are counted in a report.
    """
    lake = Lake(spark, output_dir)
    table = lake.table(
        "assessments/results", partition_by=["term_label"], few_partitions=True
    )
    slices = _result_files(read_files(Warehouse(spark, source_dir)))
    label = col("term_label")
    output_df = _parse_results(slices).withColumns(
        {"term_label": encode_folder_name(label), "full_term_label": label}
    )
    run_concurrently(
        spark,
        lambda: table.replace(output_df),
        lambda: lake.table("quarantine/assessment_result_lines").replace(
            bad_lines(slices)
        ),
    )

    results = table.read().withColumn("term_label", col("full_term_label"))
    malformed = results.select("term_label", explode("malformed").alias("column_name"))
    lake.table("reports/malformed_result_values").replace(
        malformed.groupBy(*malformed.columns).count()
    )
    return results.select("district_id", "term_label", *RESULT_COLUMNS)


def assessment_student_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine the five tables into one row per student and term, flagging whether the student was tested."""
    table = col("table_name")
    counted_column = coalesce(
        *[when(table == name, column) for name, column in ROSTER_COUNTS.values()]
    )
    slices = split_files(get_published_files(read_files(Warehouse(spark, source_dir))))
    student_keys = ["district_id", "term_label", "student_number"]
    counts = [
        count(when(table == name, col("value"))).alias(alias)
        for alias, (name, _) in ROSTER_COUNTS.items()
    ]
    return (
        read_columns(slices, {"student_number": "StudentID", "value": counted_column})
        .withColumn("student_number", try_cast_strict(col("student_number"), "bigint"))
        .select(*student_keys, table, "value")
        .distinct()
        .groupBy(*student_keys)
        .agg(bool_or(table == STUDENTS).alias("listed"), *counts)
        .filter(col("listed") & col("student_number").isNotNull())
        .select(
            *student_keys, *ROSTER_COUNTS, (col("subject_count") > 0).alias("tested")
        )
    )


def fall_to_winter_growth(warehouse: Warehouse, school_year: int) -> DataFrame:
    """Return the highest fall and winter scores and their difference for each student and subject with both."""
    fall, winter = (
        f"{season} {school_year}-{school_year + 1}" for season in ("Fall", "Winter")
    )
    term, score = col("term_name"), col("score")
    return (
        current_results(read_files(warehouse))
        .filter(term.isin(fall, winter))
        .groupBy("student_number", "subject")
        .agg(
            F.max(when(term == fall, score)).alias("fall_score"),
            F.max(when(term == winter, score)).alias("winter_score"),
        )
        .withColumn("growth", try_subtract("winter_score", "fall_score"))
        .dropna()
    )


def assessment_growth(
    spark: SparkSession, source_dir: str, *, school_year: int = SCHOOL_YEAR
) -> DataFrame:
    """Compute each student's fall-to-winter growth and its percentile within the subject."""
    growth = fall_to_winter_growth(Warehouse(spark, source_dir), school_year)
    percentile = col("rows_up_to") * 100 / col("rows_in_group")
    return with_rank_stats(growth, ["subject"], "growth").select(
        *growth.columns, percentile.alias("growth_percentile")
    )
