"""Inspect and transform schemaless JSON that may be malformed.

Variants are used only to determine a value's type; its text always comes from ``from_json``.
Spark 4.1 decodes variant strings with the JVM's default charset, which corrupts accented characters
on any machine where that is not UTF-8.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    exists,
    forall,
    from_json,
    get,
    json_object_keys,
    lit,
    locate,
    map_concat,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    map_zip_with,
    overlay,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
)

from edulake.functions.json_numbers import (
    STRING_PATTERN,
    may_lose_precision,
    protect_numbers,
    restore_numbers,
)

# Types that match any JSON object or array, for checks that don't need their contents.
ANY_OBJECT = "struct<>"
ANY_ARRAY = f"array<{ANY_OBJECT}>"

_STRING_MAP_TYPE = "map<string, string>"

# JSON type names, keyed by the first four characters of a variant's Spark type.
_JSON_TYPES = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}

# A token is a scalar or opening bracket with any preceding comma and key, or a closing bracket.
_KEY_PATTERN = rf"\s*+,?\s*+({STRING_PATTERN})\s*+:"
_TOKEN_PATTERN = (
    rf'(?:{_KEY_PATTERN}|\s*+,?)\s*+(?:{STRING_PATTERN}|[^\s",:\[\]{{}}]++|[\[\]{{}}])'
)
# Valid JSON never contains this character unescaped.
_TOKEN_SEPARATOR = "\x01"

# Matches an object with only string values, no escapes and no whitespace between tokens.
_PLAIN_OBJECT_PATTERN = r'\A\{(?:"[^"\\]*+":"[^"\\]*+",?)*+\}\z'


def try_cast_variant(variant: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, with null for any part that has an incompatible type."""
    return try_variant_get(variant, "$", data_type)


def is_string(variant: Column) -> Column:
    """Check whether a variant is a JSON string, the only JSON type that can be cast to binary."""
    return try_cast_variant(variant, "binary").isNotNull()


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_by_prefix = create_map(
        *[lit(text) for pair in _JSON_TYPES.items() for text in pair]
    )
    return try_element_at(type_by_prefix, substring(schema_of_variant(variant), 1, 4))


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``. Return null unless the entire input is exactly one valid JSON value.

    Spark's parser stops at the end of the first value. To detect trailing content, the text is
    wrapped in an envelope whose last field is reached only if nothing else follows that value.
    """
    envelope_json = concat(lit('{"framed":['), text, lit('],"frame_closed":true}'))
    envelope = try_cast_variant(
        try_parse_json(envelope_json),
        f"struct<framed: array<{data_type}>, frame_closed: boolean>",
    )

    def unwrap(parsed: Column) -> Column:
        return when(
            parsed["frame_closed"] & (size(parsed["framed"]) == 1), parsed["framed"][0]
        )

    # Bind the envelope to a lambda variable so that it is parsed once despite multiple references.
    return transform(array(envelope), unwrap)[0]


def contains_only_objects(objects: Column) -> Column:
    """Check that an array parsed as ``ANY_ARRAY`` is non-null and contains only objects."""
    return coalesce(forall(objects, lambda element: element.isNotNull()), lit(False))


def deduplicate_map_keys(fields: Column) -> Column:
    """Rebuild a map to keep the last value for each key, since ``from_json`` retains duplicate keys."""
    return map_concat(fields)


def field_texts(json_object: Column) -> Column:
    """Parse a JSON object into a string map. Strings are decoded, JSON null becomes null and other values stay verbatim."""
    raw_fields, protected_fields = (
        from_json(text, _STRING_MAP_TYPE)
        for text in (json_object, protect_numbers(json_object))
    )
    restored_fields = transform_values(
        protected_fields, lambda _, text: restore_numbers(text)
    )
    return deduplicate_map_keys(
        when(may_lose_precision(json_object), restored_fields).otherwise(raw_fields)
    )


def field_variants(json_object: Column) -> Column:
    return deduplicate_map_keys(from_json(json_object, "map<string, variant>"))


def element_texts(json_array: Column) -> Column:
    """Parse a JSON array into strings, using the same rules as :func:`field_texts`."""
    return transform(
        from_json(protect_numbers(json_array), "array<string>"), restore_numbers
    )


def looks_nested(text: Column) -> Column:
    return text.startswith("[") | text.startswith("{")


def is_nested(text: Column, variant: Column) -> Column:
    """Check whether a value is an array or object. Its variant is evaluated only if its text looks nested."""
    return when(looks_nested(text), ~is_string(variant)).otherwise(False)


def top_level_fields(json_object: Column) -> Column:
    """Return an object's top-level fields as an array of ``(name, text, is_nested)`` structs."""

    def to_field_struct(entry: Column) -> Column:
        name, text = entry["key"], entry["value"]
        nested = is_nested(text, field_variants(json_object)[name])
        return struct(name.alias("name"), text.alias("text"), nested.alias("is_nested"))

    return transform(map_entries(field_texts(json_object)), to_field_struct)


def canonicalize_json(json_text: Column) -> Column:
    """Return a canonical string for comparing JSON values regardless of key order and whitespace."""
    # Variants sort object keys. Percent-encode non-ASCII characters first so they stay distinct in any JVM charset.
    ascii_json = url_decode(
        regexp_replace(url_encode(json_text), "%(25|[89A-F].)", "%25$1")
    )
    return restore_numbers(to_json(parse_json(protect_numbers(ascii_json))))


def filled_names(json_object: Column) -> Column:
    """Return the names of an object's non-null fields. Values are decoded only if one of them may be null."""
    fields = deduplicate_map_keys(from_json(json_object, _STRING_MAP_TYPE))
    non_null_keys = map_keys(map_filter(fields, lambda _, text: text.isNotNull()))
    return when(json_object.contains("null"), non_null_keys).otherwise(
        array_distinct(json_object_keys(json_object))
    )


def string_fields(json_object: Column) -> Column:
    """Parse an object like :func:`field_texts`, replacing non-string values with null."""
    texts = field_texts(json_object)
    strings_only = map_zip_with(
        texts,
        field_variants(json_object),
        lambda _, text, variant: when(is_string(variant), text),
    )
    may_have_non_strings = json_object.rlike(':[^"]')
    return when(may_have_non_strings, strings_only).otherwise(texts)


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def select_json_fields(json_object: Column, field_names: Column) -> Column:
    """Keep only the top-level JSON fields in the ``field_names`` array, preserving their values and types."""

    def serialize_field(name: Column, text: Column, variant: Column) -> Column:
        json_value = when(is_string(variant), _to_json_string(text)).otherwise(
            coalesce(text, lit("null"))
        )
        return when(
            array_contains(field_names, name),
            concat(_to_json_string(name), lit(":"), json_value),
        )

    def serialize_plain_field(name: Column, text: Column) -> Column:
        return when(
            array_contains(field_names, name),
            concat(lit('"'), name, lit('":"'), text, lit('"')),
        )

    # Fast path: an object of plain strings needs no second parse for type detection and no JSON escaping.
    plain_fields = transform_values(
        deduplicate_map_keys(from_json(json_object, _STRING_MAP_TYPE)),
        serialize_plain_field,
    )
    fallback_fields = map_zip_with(
        field_texts(json_object), field_variants(json_object), serialize_field
    )
    selected_fields = map_values(
        when(json_object.rlike(_PLAIN_OBJECT_PATTERN), plain_fields).otherwise(
            fallback_fields
        )
    )
    return concat(lit("{"), array_join(selected_fields, ","), lit("}"))


def drop_json_fields(
    json_object: Column, should_drop: Callable[[Column], Column]
) -> Column:
    """Drop JSON fields at any depth whose name matches ``should_drop``, preserving the rest verbatim."""

    def has_excluded_key(token: Column) -> Column:
        quoted_key = regexp_extract(token, rf"\A{_KEY_PATTERN}", 1)
        decoded_key = get(
            from_json(concat(lit("["), quoted_key, lit("]")), "array<string>"), 0
        )
        key = when(token.contains("\\"), decoded_key).otherwise(
            btrim(quoted_key, lit('"'))
        )
        return coalesce(should_drop(key), lit(False))

    def scan_token(state: Column, token: Column) -> Column:
        """Advance the scan by one token. ``depth`` is the nesting depth within the value being dropped."""
        index = state["at"]
        depth = state["depth"]
        dropped_indices = state["dropped"]
        is_opening, is_closing = (
            token.endswith(bracket) | token.endswith(brace)
            for bracket, brace in ("[{", "]}")
        )
        state_if_dropped = _scan_state(
            index + 1,
            depth + is_opening.cast("int") - is_closing.cast("int"),
            array_append(dropped_indices, index),
        )
        return when((depth > 0) | has_excluded_key(token), state_if_dropped).otherwise(
            _scan_state(index + 1, depth, dropped_indices)
        )

    def rebuild_json(tokens: Column) -> Column:
        dropped_indices = aggregate(
            tokens, _scan_state(lit(0), lit(0), array().cast("array<int>")), scan_token
        )["dropped"]
        retained_tokens = transform(
            array_except(sequence(lit(0), size(tokens) - 1), dropped_indices),
            lambda index: tokens[index],
        )
        # Strip the leading comma from any field that is now first in its object.
        return regexp_replace(
            array_join(retained_tokens, _TOKEN_SEPARATOR), r"\x01(?:(?<=\{.)\s*+,)?", ""
        )

    tokens = regexp_extract_all(json_object, lit(_TOKEN_PATTERN), 0)
    can_skip_scan = (locate("{", json_object, 2) == 0) & ~exists(
        json_object_keys(json_object), should_drop
    )
    return when(can_skip_scan, json_object).otherwise(
        transform(array(tokens), rebuild_json)[0]
    )


def _scan_state(index: Column, depth: Column, dropped_indices: Column) -> Column:
    return struct(
        index.alias("at"), depth.alias("depth"), dropped_indices.alias("dropped")
    )


def with_json_field(json_object: Column, name: str, json_value: Column) -> Column:
    """Prepend a field to a JSON object. ``json_value`` must already be serialized as JSON."""

    def build_suffix(text: Column) -> Column:
        return when(text == "{}", "}").otherwise(overlay(text, lit(","), 1))

    # Bind the object to a lambda variable so that it is serialized once despite being referenced twice.
    suffix = transform(array(json_object), build_suffix)[0]
    return concat(lit("{"), _to_json_string(lit(name)), lit(":"), json_value, suffix)
