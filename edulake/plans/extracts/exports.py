"""Export ranges of warehouse tables as compressed JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from edulake.concurrency import run_concurrently
from edulake.defaults import SCHOOL_YEAR
from edulake.functions.names import file_stem
from edulake.operators.paging import PAGE_SIZE, with_page_number
from edulake.operators.rows import union_all
from edulake.sinks.table import COMPRESSED_JSON, Lake, Release
from edulake.sources.extracts import Extract, dropped_terms_predicate, terms_predicate
from edulake.sources.warehouse import Warehouse

SECTION_ENROLLMENT_COLUMNS = (
    "id",
    "studentid",
    "sectionid",
    "schoolid",
    "termid",
    "course_number",
    "teacherid",
    "dateenrolled",
    "dateleft",
    "origsectionid",
)
GRADE_COLUMNS = (
    "dcid",
    "studentid",
    "sectionid",
    "termid",
    "storecode",
    "grade",
    "grade_percent",
    "gpa_points",
    "earnedcrhrs",
    "comment_value",
)


class RowCountMismatchError(RuntimeError):
    """Raised when an export's row count does not match its source."""


def section_enrollment_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "section_enrollments",
    columns: Sequence[str] = SECTION_ENROLLMENT_COLUMNS,
    predicates: Sequence[str] = (
        terms_predicate(SCHOOL_YEAR),
        dropped_terms_predicate(SCHOOL_YEAR),
    ),
) -> DataFrame:
    """Export the year's active and dropped section enrollments, with one partition per range.

    Also supports other tables and ranges. All ranges are validated before any is written, and
    ranges previously exported under other predicates are preserved.
    """
    source = Warehouse(spark, source_dir).table(table)
    stems = {
        predicate: file_stem(lit(table), lit(predicate)) for predicate in predicates
    }
    ranges = union_all(
        Extract(table, predicate, tuple(columns))
        .select_from(source)
        .withColumns({"query_expression": lit(predicate), "file_stem": stem})
        for predicate, stem in stems.items()
    )

    export = Lake(spark, output_dir).table(
        f"exports/{table}",
        partition_by=["file_stem"],
        few_partitions=True,
        file_format=COMPRESSED_JSON,
    )
    # Overwrite a range's previous export even if the range is now empty.
    stems_to_overwrite = (
        spark.range(1).select(*stems.values()).first() if export.exists else ()
    )
    export.replace_partitions(ranges, covering=[(stem,) for stem in stems_to_overwrite])
    return (
        export.read()
        .filter(col("query_expression").isin(*predicates))
        .select(*columns[:1], "query_expression", *columns[1:])
    )


def stored_grades_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = GRADE_COLUMNS,
    predicate: str = terms_predicate(SCHOOL_YEAR - 1),
    page_size: int = PAGE_SIZE,
    pages_per_file: int = 1000,
) -> DataFrame:
    """Export last year's stored grades in numbered pages, always including the row id (``dcid``).

    The previous export is replaced only after the staged row count is validated against the source.
    """
    other_columns = [name for name in columns if name != "dcid"]
    extract = Extract("stored_grades", predicate, ("dcid", *other_columns))
    source = extract.select_from(Warehouse(spark, source_dir).table(extract.table))
    paged = with_page_number(source, "dcid", page_size).select(
        "dcid", "page_number", *other_columns
    )

    # Gzip files are not splittable, so cap the number of rows per file.
    file_format = COMPRESSED_JSON.with_rows_per_file(page_size * pages_per_file)
    name = "exports/stored_grades_pages"
    release = Release(Lake(spark, output_dir))
    staged, expected_count = run_concurrently(
        spark, lambda: release.draft(name, paged, file_format=file_format), source.count
    )
    if (written_count := staged.count()) != expected_count:
        raise RowCountMismatchError(
            f"{written_count} of {expected_count} stored grades were written"
        )
    return release.publish()[name].read()
