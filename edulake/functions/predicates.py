"""Parse and evaluate the range predicates that define extracts, e.g. 'termid=ge=2900;termid=lt=3000'."""

import operator
import re
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from edulake.functions.values import DATE_PATTERN, INTEGER_PATTERN, try_cast_strict

SEPARATOR = ";"
COMPARISONS = {
    "==": operator.eq,
    "=gt=": operator.gt,
    "=ge=": operator.ge,
    "=lt=": operator.lt,
    "=le=": operator.le,
}
_CONDITION = (
    rf"([A-Za-z0-9_]+)({'|'.join(COMPARISONS)})({DATE_PATTERN}|{INTEGER_PATTERN})"
)


@dataclass(frozen=True)
class Condition:
    field_name: str
    comparison: str
    bound: int | date

    def holds(self) -> Column:
        return COMPARISONS[self.comparison](col(self.field_name), lit(self.bound))


def parse_conditions(predicate_text: str) -> list[Condition]:
    """Parse a configured predicate into conditions. Raise ``ValueError`` if any is invalid."""
    conditions = []
    for clause in predicate_text.split(SEPARATOR) if predicate_text else ():
        match = re.fullmatch(_CONDITION, clause)
        if match is None:
            raise ValueError(
                f"{clause!r} is not a field, one of {' '.join(COMPARISONS)} and an integer or date"
            )
        field_name, comparison, bound = match.groups()
        is_date = re.fullmatch(DATE_PATTERN, bound)
        conditions.append(
            Condition(
                field_name,
                comparison,
                date.fromisoformat(bound) if is_date else int(bound),
            )
        )
    return conditions


def combine_conditions(conditions: list[Condition]) -> Column:
    return reduce(
        operator.and_, [condition.holds() for condition in conditions], lit(True)
    )


def condition_parts(piece: Column) -> Column:
    """Parse a condition column into a ``(field_name, comparison, bound)`` struct, or null if invalid."""
    field_name, comparison, bound = (
        regexp_extract(piece, rf"\A{_CONDITION}\z", group) for group in (1, 2, 3)
    )
    is_valid = (
        try_cast_strict(bound, "bigint").isNotNull()
        | try_cast_strict(bound, "date").isNotNull()
    )
    parts = struct(
        field_name.alias("field_name"),
        comparison.alias("comparison"),
        bound.alias("bound"),
    )
    return when(is_valid, parts)


def compare(value: Column, comparison: Column, bound: Column) -> Column:
    """Apply the operator given in the ``comparison`` column. Return null if either operand is null."""
    return coalesce(
        *[
            when(comparison == symbol, op(value, bound))
            for symbol, op in COMPARISONS.items()
        ]
    )
