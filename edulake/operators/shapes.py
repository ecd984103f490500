"""Schema inference for schemaless JSON records.

Spark counts the value types of each field across all records, one nesting level at a time.
Only these counts are collected to the driver: one row per column of the output tables.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    map_values,
    struct,
    substring,
    transform,
    when,
)

from edulake.functions.json_values import (
    ANY_ARRAY,
    ANY_OBJECT,
    element_texts,
    field_texts,
    parse_json_strict,
)
from edulake.functions.values import try_cast_strict
from edulake.scratch import materialize

OBJECT, ARRAY, TEXT = "object", "array", "string"
# A map-like object whose keys are data, such as IDs. Its values are treated like array elements.
KEYED = "keyed"

# Array elements are modeled as a single field with this name.
ELEMENT = "value"

# Ordered from narrowest to widest. Values that match none of these fall back to string.
_SCALAR_TYPES = ("boolean", "bigint", "double", "date", "timestamp")
_KINDS = (OBJECT, ARRAY, *_SCALAR_TYPES)
_PATH_SEPARATOR = "\N{INFORMATION SEPARATOR ONE}"

# A double preserves any number with up to 15 digits and a moderate exponent.
_DOUBLE_SAFE_PATTERN = r"\A-?(?!0[0-9])(?:[0-9]{1,15}|(?=[0-9.]{3,16}(?![0-9.]))[0-9]+\.[0-9]+)(?:[eE][-+]?[0-9]{1,2})?\z"


@dataclass
class Shape:
    """Inferred schema of the field at ``path``: its kind (object, array or scalar type) and nested fields."""

    kind: str
    path: str = ""
    fields: dict[str, "Shape"] = field(default_factory=dict)

    def path_to(self, name: str) -> str:
        """Return a child's path, such as 'issued.date' for an object or 'actions[]' for an array."""
        if self.kind != OBJECT:
            return f"{self.path}[]"
        return f"{self.path}.{name}" if self.path else name


def try_cast_to_kind(text: Column, kind: str) -> Column:
    """Cast ``text`` to a scalar type, or pass through a valid object or array. Return null on a mismatch.

    Numeric casts must be lossless: they may not drop digits or the leading zeros of a code.
    """
    if kind in (OBJECT, KEYED, ARRAY):
        opening_char, schema = ("[", ANY_ARRAY) if kind == ARRAY else ("{", ANY_OBJECT)
        return when(
            text.startswith(opening_char) & parse_json_strict(text, schema).isNotNull(),
            text,
        )
    value = try_cast_strict(text, kind)
    if kind == "bigint":
        return when(value.cast("string") == text, value)
    if kind == "double":
        return when(
            text.rlike(_DOUBLE_SAFE_PATTERN) | (value.cast("string") == text), value
        )
    return value


def infer_shapes(
    records: DataFrame,
    sources: Sequence[str],
    *,
    keyed_objects: Collection[str] = (),
    min_match_ratio: float = 0.95,
) -> list[Shape]:
    """Infer the shape of the JSON objects in ``record`` per source. The ``group`` column indexes ``sources``.

    Each field gets the narrowest kind matching at least ``min_match_ratio`` of its values. All fields
    are discovered, at any depth. ``keyed_objects`` lists the map-like objects, such as 'users.roles'.
    """
    root_shapes = [Shape(OBJECT) for _ in sources]
    values = records.select(
        "group", col("group").cast("string").alias("path"), col("record").alias("value")
    )
    parents = {str(group): shape for group, shape in enumerate(root_shapes)}
    while parents:
        values = _explode_children(values, parents)
        next_parents = {}
        for counts in _count_kinds(values):
            parent = parents[counts.parent]
            kind = _infer_kind(counts, min_match_ratio)
            path = parent.path_to(counts.name)
            is_keyed = (
                kind == OBJECT and f"{sources[counts.group]}.{path}" in keyed_objects
            )
            parent.fields[counts.name] = Shape(KEYED if is_keyed else kind, path)
            if kind in (OBJECT, ARRAY):
                next_parents[counts.parent + _PATH_SEPARATOR + counts.name] = (
                    parent.fields[counts.name]
                )
        if parents := next_parents:
            values = materialize(_filter_by_paths(values, parents))
    return root_shapes


def _path_has_kind(parents: dict[str, Shape], kind: str) -> Column:
    return col("path").isin(
        [path for path, shape in parents.items() if shape.kind == kind]
    )


def _filter_by_paths(values: DataFrame, parents: dict[str, Shape]) -> DataFrame:
    """Select the objects and arrays at the paths in ``parents``."""
    value = col("value")
    groups = {int(path.partition(_PATH_SEPARATOR)[0]) for path in parents}
    valid_value = when(
        _path_has_kind(parents, ARRAY), try_cast_to_kind(value, ARRAY)
    ).otherwise(try_cast_to_kind(value, OBJECT))
    filtered_df = values.filter(col("group").isin(groups) & col("path").isin(*parents))
    return filtered_df.select("group", "path", valid_value.alias("value"))


def _explode_children(values: DataFrame, parents: dict[str, Shape]) -> DataFrame:
    """Explode the values at the paths in ``parents`` into one row per object field or array element."""

    def to_map_entry(element: Column) -> Column:
        return struct(lit(ELEMENT).alias("key"), element.alias("value"))

    fields = field_texts(col("value"))
    elements = when(_path_has_kind(parents, KEYED), map_values(fields)).otherwise(
        element_texts(col("value"))
    )
    entries = when(_path_has_kind(parents, OBJECT), map_entries(fields)).otherwise(
        transform(elements, to_map_entry)
    )
    return values.select(
        "group", col("path").alias("parent"), inline(entries).alias("name", "value")
    ).withColumn("path", concat_ws(_PATH_SEPARATOR, "parent", "name"))


def _count_kinds(values: DataFrame) -> list[Row]:
    """Count the values matching each kind per field. Empty strings carry no type information and are ignored."""
    value = col("value")
    # The first character rules out most kinds.
    first_chars = {OBJECT: "{", ARRAY: "[", "boolean": "tf"}
    match_counts = [
        count(
            when(
                substring(value, 1, 1).isin(*first_chars.get(kind, "-0123456789")),
                try_cast_to_kind(value, kind),
            )
        )
        for kind in _KINDS
    ]
    counts = values.groupBy("group", "parent", "name").agg(
        count_if(value != ""), *match_counts
    )
    return sorted(counts.toDF("group", "parent", "name", "filled", *_KINDS).collect())


def _infer_kind(counts: Row, min_match_ratio: float) -> str:
    for kind in _KINDS:
        if counts[kind] and counts[kind] >= min_match_ratio * counts.filled:
            return kind
    return TEXT
