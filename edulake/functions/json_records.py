"""Parse JSON records against a declared schema, accepting both quoted and unquoted values.

A record schema maps field names to a type name, to another record schema for a nested object, or
to a list that holds the schema of an array's elements::

    {"id": "bigint", "issued": {"date": "date"}, "actions": [{"minutes": "int"}]}

Every field is first parsed as a string, which succeeds for any value, and then validated and cast
to its declared type. Missing or malformed values become null.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    exists,
    from_json,
    lit,
    struct,
    try_variant_get,
    when,
    zip_with,
)

from edulake.functions.json_numbers import protect_numbers, restore_numbers
from edulake.functions.json_values import (
    ANY_OBJECT,
    element_texts,
    is_nested,
    looks_nested,
    try_cast_variant,
)
from edulake.functions.values import try_cast_strict

RecordSchema = Mapping[str, "str | RecordSchema | list[RecordSchema]"]


def text_record_type(schema: RecordSchema) -> str:
    """Build a struct type for ``from_json`` that reads every declared field as a string."""
    return f"struct<{', '.join(f'`{name}`: string' for name in schema)}>"


def zip_raw_records(
    text_records: Column, variant_records: Column, schema: RecordSchema
) -> Column:
    """Zip an array of records parsed as :func:`text_record_type` with the same array parsed as variants.

    The array [1] and the string "[1]" are identical as text, so the variant is needed to
    distinguish them. Variants are parsed only if at least one record has such an ambiguous value.
    """
    ambiguous_fields = [
        name
        for name, field_type in schema.items()
        if field_type == "string" or not isinstance(field_type, str)
    ]

    def needs_variant(text_record: Column) -> Column:
        return array_contains(
            array(
                lit(False),
                *[looks_nested(text_record[name]) for name in ambiguous_fields],
            ),
            True,
        )

    variants = when(exists(text_records, needs_variant), variant_records).otherwise(
        array()
    )
    return arrays_zip(text_records.alias("texts"), variants.alias("variant"))


def cast_fields(raw_record: Column, schema: RecordSchema) -> list[Column]:
    """Cast the fields of a record from :func:`zip_raw_records` to their declared types."""
    return _cast_fields(raw_record["texts"], raw_record["variant"], schema)


def _cast_fields(
    text_record: Column, variant: Column, schema: RecordSchema
) -> list[Column]:
    return [
        _cast_value(
            restore_numbers(text_record[name]),
            try_variant_get(variant, f"$.{name}", "variant"),
            field_type,
        ).alias(name)
        for name, field_type in schema.items()
    ]


def _cast_value(
    text: Column, variant: Column, field_type: "str | RecordSchema | list[RecordSchema]"
) -> Column:
    if isinstance(field_type, list):
        elements = try_cast_variant(variant, "array<variant>")
        return zip_with(
            elements,
            element_texts(text),
            lambda item, item_text: _cast_value(item_text, item, field_type[0]),
        )
    if isinstance(field_type, Mapping):
        json_object = when(
            try_cast_variant(variant, ANY_OBJECT).isNotNull(), protect_numbers(text)
        )
        return struct(
            *_cast_fields(
                from_json(json_object, text_record_type(field_type)),
                variant,
                field_type,
            )
        )
    if field_type == "string":
        return when(~is_nested(text, variant), text)
    return try_cast_strict(text, field_type)
