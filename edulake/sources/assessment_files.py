"""Read and parse the CSV files in downloaded assessment archives.

An *archive* is a single download for one district, labelled with the first term in its student
roster. For each district, table and term label, only the latest archive is published.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
)

from edulake.functions.csv_lines import (
    column_position,
    count_fields,
    field_at,
    split_fields,
    split_lines,
    unquote,
)
from edulake.functions.names import term_label
from edulake.operators.rows import with_costly_column
from edulake.scratch import materialize
from edulake.sources.warehouse import Warehouse

# Tables in an archive, each stored as '<table>.csv'.
RESULTS = "AssessmentResults"
STUDENTS = "StudentsBySchool"
PROGRAMS = "ProgramAssignments"
CLASSES = "ClassAssignments"
ACCOMMODATIONS = "AccommodationAssignment"
TABLES = (RESULTS, STUDENTS, PROGRAMS, CLASSES, ACCOMMODATIONS)

TERM_COLUMN = "TermName"

ARCHIVE_KEY = ("district_id", "downloaded_at")
FILE_KEY = (*ARCHIVE_KEY, "table_name")

LINES_PER_SLICE = 50_000


def read_files(warehouse: Warehouse) -> DataFrame:
    """Read the files for the five assessment tables and add ``table_name``."""
    return (
        warehouse.table("assessment_files")
        .filter(col("file_name").isin([f"{table}.csv" for table in TABLES]))
        .withColumn("table_name", substring_index("file_name", ".", 1))
    )


def filter_table_files(files: DataFrame, table: str) -> DataFrame:
    return files.filter(col("file_name") == f"{table}.csv")


def _slice_files(files: DataFrame) -> DataFrame:
    """Split each file's data lines into at least one ``slice`` and repartition the slices across tasks."""
    lines = col("lines")
    start_positions = sequence(
        lit(2), greatest(size(lines), lit(2)), lit(LINES_PER_SLICE)
    )
    slices = posexplode(
        transform(start_positions, lambda start: F.slice(lines, start, LINES_PER_SLICE))
    )
    return (
        with_costly_column(files, "lines", split_lines(col("csv_text")))
        .withColumn("header", get(lines, 0))
        .select(
            *files.drop("csv_text").columns,
            "header",
            slices.alias("slice", "data_lines"),
        )
        .repartition(*FILE_KEY, "slice")
    )


def split_files(files: DataFrame) -> DataFrame:
    """Return one row per file ``slice``, with its ``header``, column ``names``, and ``good`` and ``bad`` lines.

    A data line is valid (``good``) if its quotes are balanced and its field count matches the
    header. Slicing prevents a large district's file from being parsed by a single task.
    """

    def is_valid_line(line: Column) -> Column:
        return count_fields(line).eqNullSafe(size("names"))

    return (
        _slice_files(files)
        .transform(
            with_costly_column, "names", transform(split_fields(col("header")), unquote)
        )
        .transform(with_costly_column, "good", F.filter("data_lines", is_valid_line))
        .withColumn("bad", F.filter("data_lines", lambda line: ~is_valid_line(line)))
        .drop("data_lines")
    )


def label_of_line(line: Column) -> Column:
    """Extract the term label from a valid line returned by :func:`split_files`."""
    return term_label(
        field_at(split_fields(line), column_position(col("names"), TERM_COLUMN))
    )


def with_line_labels(slices: DataFrame) -> DataFrame:
    return slices.withColumn("labels", transform("good", label_of_line))


def label_files(files: DataFrame, slices: DataFrame) -> DataFrame:
    """Return one row per file with its archive's ``term_label`` and an ``is_published`` flag, omitting the text.

    ``slices`` must include the student roster slices, with ``labels`` for at least their first valid lines.
    """
    archive_labels = (
        filter_table_files(slices, STUDENTS)
        .filter(size("labels") > 0)
        .groupBy(*ARCHIVE_KEY)
        .agg(min_by(get("labels", 0), "slice").alias("term_label"))
    )
    # Each window partition has only one row per download for a district and term.
    latest_downloaded_at = F.max("downloaded_at").over(
        Window.partitionBy("district_id", "table_name", "term_label")
    )
    return (
        files.select(*FILE_KEY)
        .join(archive_labels, list(ARCHIVE_KEY), "left")
        .withColumn(
            "is_published",
            col("term_label").isNotNull()
            & (col("downloaded_at") == latest_downloaded_at),
        )
    )


def get_published_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each district, table and term, with its ``term_label``."""
    first_lines = split_files(filter_table_files(files, STUDENTS)).withColumn(
        "good", F.slice("good", 1, 1)
    )
    labelled_files = label_files(files, with_line_labels(first_lines))
    published_files = materialize(
        labelled_files.filter("is_published").drop("is_published")
    )
    return files.join(published_files, list(FILE_KEY))


def read_columns(slices: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Extract the requested columns as strings from labelled file slices, one row per valid line.

    ``columns`` maps output column names to CSV header names.
    """
    keys = (*FILE_KEY, "term_label")
    positions = [
        column_position(col("names"), header).alias(name)
        for name, header in columns.items()
    ]
    return (
        with_costly_column(slices, "positions", struct(*positions))
        .select(*keys, "positions", explode("good").alias("line"))
        .transform(with_costly_column, "fields", split_fields(col("line")))
        .select(
            *keys,
            *[
                field_at(col("fields"), col("positions")[name]).alias(name)
                for name in columns
            ],
        )
    )
