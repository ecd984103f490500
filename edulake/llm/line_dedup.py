"""Remove lines that are duplicated across many documents, such as notices, menus and signatures."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from edulake.operators.joins import null_safe_join
from edulake.operators.rows import with_costly_column
from edulake.scratch import materialize

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines across ``docs`` (``doc_id``, ``text``) and add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. For comparison, lines are normalised by trimming ASCII whitespace
    and lowercasing A-Z. A normalised line that has at least ``min_length`` code points and occurs in
    at least ``min_documents`` documents is kept only in the document with the largest id. All other
    lines keep their content and order. ``n_lines`` is the line count before deduplication.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with a
    null id are excluded from the counts and keep all their lines. Rows that share an id count as
    one document, but each row's text is filtered separately. Other columns are preserved, except
    that existing ``n_lines`` and ``n_dropped`` columns are overwritten.

    Counting shuffles only 128-bit hashes, after map-side aggregation. The texts are shuffled once.
    """
    line_hashes = materialize(_hash_lines(docs, min_length))
    duplicate_hashes = (
        line_hashes.groupBy("hash")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .filter(col("documents") >= min_documents)
    )
    # Make the temporary column names longer than any in ``docs`` to avoid collisions.
    prefix = "_" * max(map(len, docs.columns))
    version_col, lines_col, dropped_col, kept_col = (
        prefix + name for name in ("version", "split", "dropped", "kept")
    )
    positions_to_drop = (
        null_safe_join(line_hashes, duplicate_hashes, ["hash"])
        .filter(col("doc_id") != col("keeper"))
        .groupBy("doc_id", col("version").alias(version_col))
        .agg(collect_set("position").alias(dropped_col))
    )

    df = docs.withColumn(version_col, xxhash64("text")).join(
        positions_to_drop, ["doc_id", version_col], "left"
    )
    df = with_costly_column(
        df.select(docs["*"], dropped_col), lines_col, _split_lines(col("text"))
    )
    positions = sequence(lit(0), size(lines_col) - 1)
    df = with_costly_column(
        df, kept_col, array_except(positions, coalesce(dropped_col, array()))
    )
    output_columns = {
        "text": array_join(
            transform(kept_col, lambda position: col(lines_col)[position]), "\n"
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": (size(lines_col) - size(kept_col)).cast("long"),
    }
    return df.withColumns(output_columns).drop(lines_col, dropped_col, kept_col)


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position``, ``hash`` and text ``version`` of each line that meets ``min_length``."""
    docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("version"), "text"
    )
    lines = docs.select(
        "doc_id",
        "version",
        posexplode(_split_lines(col("text"))).alias("position", "line"),
    )
    lines = with_costly_column(lines, "line", btrim("line", lit(_ASCII_WHITE_SPACE)))
    # ``lower`` is much faster but also changes non-ASCII letters, so use it only on ASCII lines.
    dedup_key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    return lines.filter(length("line") >= min_length).select(
        "doc_id",
        "version",
        "position",
        unhex(substring(sha2(dedup_key, 256), 1, 32)).alias("hash"),
    )
