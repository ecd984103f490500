"""Parse lines and fields of CSV text whose columns are known only from its header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'"[^"]*+"'
_FIELD_AND_COMMA = rf'((?:[^",]++|{_QUOTED})*+),'


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines, stripping any leading byte order mark."""
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def count_fields(line: Column) -> Column:
    """Count the fields in a line. Return null if it has an unclosed quote."""
    stripped_line = when(
        line.contains('"'), regexp_replace(line, _QUOTED, "")
    ).otherwise(line)
    return when(~stripped_line.contains('"'), size(split(stripped_line, ",")))


def split_fields(line: Column) -> Column:
    """Split a line with balanced quotes into raw fields, preserving the quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def column_position(header: Column, name: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of ``name`` in the header, or -1 if not found."""
    return (array_position(header, name) - 1).cast("int")


def field_at(fields: Column, position: Column) -> Column:
    """Return the unquoted field at ``position``, or null if it is missing or empty."""
    field = get(fields, position)
    return when(~field.isin("", '""'), unquote(field))
