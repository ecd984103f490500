"""Shred JSON records of a known shape into typed parent and child tables.

Object fields become columns and arrays become child tables. No data is lost: a value that has
no column, or does not match its type, is kept as a string in the row's ``_unparsed`` column.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    map_keys,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from edulake.functions.json_values import element_texts, field_texts
from edulake.operators.rows import with_costly_column
from edulake.operators.shapes import (
    ARRAY,
    ELEMENT,
    KEYED,
    OBJECT,
    Shape,
    try_cast_to_kind,
)


@dataclass(frozen=True)
class ShreddedTable:
    """An output table. ``paths`` maps ``_row_id`` and each value column to its source JSON path."""

    name: str
    parent: str | None
    rows: DataFrame
    paths: Mapping[str, str]


class NameAllocator:
    """Allocates unique, sanitized, lowercase table or column names."""

    def __init__(self, max_length: int | None = None):
        self._taken, self._max_length = set(), max_length

    def take(self, requested_name: str) -> str:
        base_name = (
            re.sub(r"[^a-z0-9]+", "_", requested_name.lower()).strip("_")[
                : self._max_length
            ]
            or "field"
        )
        name, suffix = base_name, 1
        while name in self._taken:
            suffix += 1
            name = f"{base_name}_{suffix}"
        self._taken.add(name)
        return name


class _Columns:
    """Accumulates the typed columns, child collections and unparsed values of one table."""

    def __init__(self, records: DataFrame):
        self.records = records
        self.typed: dict[str, Column] = {}
        self.paths: dict[str, str] = {}
        self.collections: list[tuple[str, Column, Shape]] = []
        self.left_over: list[Column] = []
        self._names = NameAllocator()

    def parsed(self, value: Column) -> Column:
        """Add a column for a parsed object or array, so that it is parsed once for all its fields."""
        name = f"_parsed_{len(self.records.columns)}"
        self.records = with_costly_column(self.records, name, value)
        return col(name)

    def add_fields(self, fields: Column, shape: Shape, prefix: str = "") -> None:
        """Add the fields from a map of names to raw strings, recursively flattening nested objects."""
        parsed_names = []
        for name, child_shape in shape.fields.items():
            # Objects in an array get their own table, so their fields need no prefix.
            child_prefix = f"{prefix}{name}." if shape.kind == OBJECT else ""
            value = self._add_field(
                try_element_at(fields, lit(name)),
                child_shape,
                prefix + name,
                child_prefix,
            )
            parsed_names.append(when(value.isNotNull(), name))

        def to_unparsed_entry(name: Column) -> Column:
            return struct(
                concat(lit(prefix), name).alias("field"), fields[name].alias("text")
            )

        unparsed = transform(
            array_except(map_keys(fields), array(*parsed_names)), to_unparsed_entry
        )
        self.left_over.append(
            coalesce(
                F.filter(unparsed, lambda entry: entry["text"].isNotNull()), array()
            )
        )

    def _add_field(
        self, text: Column, shape: Shape, path: str, child_prefix: str
    ) -> Column:
        """Add one field and return its parsed value, which is null if it does not match ``shape.kind``."""
        value = try_cast_to_kind(text, shape.kind)
        if shape.kind not in (OBJECT, KEYED, ARRAY):
            name = self._names.take(path)
            self.typed[name], self.paths[name] = value, shape.path
            return col(name)
        parsed_value = self.parsed(
            element_texts(value) if shape.kind == ARRAY else field_texts(value)
        )
        if shape.kind == OBJECT:
            self.add_fields(parsed_value, shape, child_prefix)
        else:
            self.collections.append((path, parsed_value, shape))
        return parsed_value


def shred(
    records: DataFrame,
    shape: Shape,
    name: str,
    table_names: NameAllocator,
    parent: str | None = None,
) -> Iterator[ShreddedTable]:
    """Yield the table for ``records``, followed by a child table for each nested array or keyed object.

    ``records`` has a JSON string ``record``, a unique string ``_row_id``, and metadata columns prefixed
    with '_', which every child row inherits. Child rows also have ``_parent_id`` and ``_position``,
    plus ``_key`` if they come from a keyed object.
    """
    name = table_names.take(name)
    metadata_columns = records.drop("record").columns
    columns = _Columns(records)
    fields = (
        field_texts(col("record"))
        if shape.kind == OBJECT
        else create_map(lit(ELEMENT), "record")
    )
    columns.add_fields(columns.parsed(fields), shape)
    unparsed = concat(*columns.left_over).alias("_unparsed")
    table_df = columns.records.withColumns(columns.typed).select(
        *metadata_columns, *columns.typed, unparsed
    )
    yield ShreddedTable(
        name, parent, table_df, {"_row_id": shape.path, **columns.paths}
    )

    inherited_columns = [
        column
        for column in metadata_columns
        if column not in ("_parent_id", "_position", "_key")
    ]
    for path, elements, child_shape in columns.collections:
        index_columns = (
            ("_position", "_key") if child_shape.kind == KEYED else ("_position",)
        )
        children = columns.records.select(
            *inherited_columns, posexplode(elements).alias(*index_columns, "record")
        ).withColumns(
            {
                "_parent_id": col("_row_id"),
                "_row_id": concat_ws("/", "_row_id", "_position"),
            }
        )
        yield from shred(
            children, child_shape, f"{name}_{path}", table_names, parent=name
        )
