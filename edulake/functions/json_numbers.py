"""Preserve the exact text of JSON numbers during parsing.

Spark parses a number with a fraction or an exponent as a double even when the target type is
string. This turns 92.50 into 92.5, rounds long decimals and overflows 1e400 to infinity. To avoid
that, such numbers are wrapped in strings with a marker prefix before parsing and unwrapped afterwards.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_NUMBER_MARKER = uuid4().hex
_LOSSY_NUMBER_HINT = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
_PLAIN_INTEGER = r"(?:-?[1-9][0-9]*+|0)(?![.eE])"
_NUMBER = r"-?(?:[1-9][0-9]*+|0)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:[^"0-9-]++|{STRING_PATTERN}|{_PLAIN_INTEGER})*+)({_NUMBER})'
)


def may_lose_precision(json_text: Column) -> Column:
    return json_text.rlike(_LOSSY_NUMBER_HINT)


def protect_numbers(json_text: Column) -> Column:
    protected = regexp_replace(
        json_text, _UP_TO_LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )
    return when(may_lose_precision(json_text), protected).otherwise(json_text)


def restore_numbers(text: Column) -> Column:
    """Undo :func:`protect_numbers` in a parsed string that holds either a single number or nested JSON."""
    restored = regexp_replace(
        text, rf'"{_NUMBER_MARKER}([^"]*)"|\A{_NUMBER_MARKER}', "$1"
    )
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)
