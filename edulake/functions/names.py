"""Helpers for output names, field names and personal names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    substring,
    translate,
    url_encode,
    when,
)

# Leaves room for the partition column name within the 255-byte file name limit.
_MAX_FOLDER_NAME_LENGTH = 200


def file_stem(table: Column, predicate_text: Column) -> Column:
    """The name of an extract's data set, like 'students' or 'cc_qtermidgt-3000termidle-2900'."""
    sanitized_predicate = regexp_replace(predicate_text, r"[^\p{L}\p{N}-]", "")
    return when(predicate_text == "", table).otherwise(
        concat(table, lit("_q"), sanitized_predicate)
    )


def term_label(term_name: Column) -> Column:
    """'Fall 2019-2020' becomes 'Fall_2019_2020'."""
    return translate(term_name, " -", "__")


def published_name(table: Column, label: Column) -> Column:
    """Like 'AssessmentResults/AssessmentResults_Fall_2019_2020.csv'."""
    return concat(table, lit("/"), table, lit("_"), label, lit(".csv"))


def encode_folder_name(name: Column) -> Column:
    """Encode a value as a portable directory name, using URL encoding with '~' in place of '%'.

    The encoding is reversible unless the result is too long, in which case it is truncated and
    suffixed with '~~' and a hash. Tables therefore also store the full name in their rows.
    """
    escaped = translate(replace(url_encode(name), lit("*"), lit("%2A")), "%", "~")
    shortened = concat(
        substring(escaped, 1, _MAX_FOLDER_NAME_LENGTH // 2), lit("~~"), sha2(name, 256)
    )
    return when(length(escaped) <= _MAX_FOLDER_NAME_LENGTH, escaped).otherwise(
        shortened
    )


def is_sensitive(field_name: Column) -> Column:
    """Check whether a field name indicates a national id or password, which must never be ingested."""
    name = lower(field_name)
    return (name == "ssn") | name.contains("password") | name.endswith("pw")


def plain_name(name: Column) -> Column:
    """Lowercase a person's name and remove all non-letter characters. Accented letters are preserved."""
    return regexp_replace(lower(name), r"\P{L}+", "")
