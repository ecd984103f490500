"""Household grouping and duplicate student detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from edulake.functions.names import plain_name
from edulake.operators.components import connected_components
from edulake.operators.joins import null_safe_join
from edulake.operators.near_texts import fuzzy_match_texts
from edulake.operators.rows import union_all
from edulake.scratch import materialize
from edulake.sources.extract_pages import read_current_records
from edulake.sources.warehouse import Warehouse

_LINK_FIELDS = {"person_id": "bigint", "relatedperson_id": "bigint"}


def household_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group students and guardians into households using the ingested family relationships."""
    warehouse = Warehouse(spark, source_dir)
    edges = (
        read_current_records(warehouse, "relationship", _LINK_FIELDS)
        .select(*_LINK_FIELDS)
        .dropna()
    )
    persons = connected_components(edges.toDF("a", "b")).toDF(
        "person_id", "household_id", "household_size"
    )
    student_counts = (
        warehouse.table("students")
        .join(persons, "person_id")
        .groupBy("household_id")
        .agg(count("*").alias("students"))
    )
    return null_safe_join(persons, student_counts, ["household_id"], "left").fillna(
        {"students": 0}
    )


def _get_min_ids(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("id").alias("id"))


def _link_to_min_id(df: DataFrame, min_ids: DataFrame, keys: list[str]) -> DataFrame:
    """Link each row to the minimum ID for its keys, producing at most one edge per row regardless of group size."""
    joined = null_safe_join(df, min_ids.withColumnRenamed("id", "b"), keys)
    return joined.filter(col("id") != col("b")).select(col("id").alias("a"), "b")


def duplicate_student_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate student records, which split or double-count a student's attendance.

    Records match if they share a student number, or share a date of birth and have names within an
    edit distance of two. Each group is a connected component of the match graph.
    """
    students = Warehouse(spark, source_dir).table("students")
    student_numbers = students.select("id", "student_number").dropna()
    names = students.select(
        "id", col("dob").alias("block"), plain_name(col("lastfirst")).alias("text")
    )
    names = names.filter(col("block").isNotNull() & (col("text") != ""))
    distinct_names = materialize(_get_min_ids(names, ["block", "text"]))

    edges = [
        _link_to_min_id(
            student_numbers,
            _get_min_ids(student_numbers, ["student_number"]),
            ["student_number"],
        ),
        _link_to_min_id(names, distinct_names, ["block", "text"]),
        fuzzy_match_texts(distinct_names),
    ]
    return connected_components(union_all(edges)).toDF("id", "group_id", "group_size")
