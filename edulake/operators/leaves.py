"""Flatten arbitrarily nested JSON into scalar values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from edulake.functions.json_values import element_texts, is_nested, top_level_fields
from edulake.operators.rows import union_all
from edulake.scratch import materialize


def flatten_to_scalars(df: DataFrame) -> DataFrame:
    """Return one row per non-null JSON scalar at any depth, repeating the other columns.

    ``df`` has ``path``, ``text`` and ``is_nested`` columns. Paths are extended as 'issued.date' for
    objects and 'actions[].name' for arrays. Each nesting level is parsed once.
    """
    text = col("text")
    other_cols = df.drop("path", "text", "is_nested").columns

    def build_element(item: Column, variant: Column) -> Column:
        return struct(
            lit("[]").alias("name"),
            item.alias("text"),
            is_nested(item, variant).alias("is_nested"),
        )

    elements = zip_with(
        element_texts(text), from_json(text, "array<variant>"), build_element
    )
    is_object = text.startswith("{")
    prefix = concat("path", when(is_object, ".").otherwise("")).alias("prefix")

    levels = [materialize(df)]
    while not (nested := levels[-1].filter("is_nested")).isEmpty():
        children = nested.select(
            *other_cols,
            prefix,
            inline(when(is_object, top_level_fields(text)).otherwise(elements)),
        )
        levels.append(
            materialize(
                children.withColumn("path", concat("prefix", "name")).drop(
                    "prefix", "name"
                )
            )
        )
    return (
        union_all(levels).filter(text.isNotNull() & ~col("is_nested")).drop("is_nested")
    )
