"""Brute-force reference implementations of the graph, text and JSON operations."""

import json
import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_connected_components(edges: Iterable) -> list[tuple[int, int, int]]:
    """Return sorted (node, smallest node in its component, component size) tuples for the nodes in ``edges``."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def apply_schema(value, schema):
    """Cast a decoded JSON value to a record schema or field type, using None for invalid values."""
    if isinstance(schema, dict):
        fields = value if isinstance(value, dict) else {}
        return {
            name: apply_schema(fields.get(name), field_type)
            for name, field_type in schema.items()
        }
    if isinstance(schema, list):
        return (
            [apply_schema(item, schema[0]) for item in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(value, dict | list | None):
        return None
    text = value if isinstance(value, str) else json.dumps(value)
    if schema == "string":
        return text
    if schema == "date":
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        return None
    limit = {"int": 2**31, "bigint": 2**63}[schema]
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )
