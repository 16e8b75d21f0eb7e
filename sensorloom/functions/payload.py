"""Lenient parsing of JSON payload fields.

Devices send inconsistent types, such as numbers as strings and ids as numbers. A typed
``from_json`` would return null on a mismatch, so fields are extracted as strings and coerced here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    schema_of_variant,
    substring,
    timestamp_millis,
    when,
)

from sensorloom.functions.values import clamp

_FIELDS_COLUMN = "_fields"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Patterns for numeric strings. Spark's cast alone would also accept "1d", "0x1p3" or "inf".
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DECIMAL_TEXT_PATTERN = rf"^\s*+{_DECIMAL_PATTERN}\s*+\z"
_NUMBER_TEXT_PATTERN = rf"^\s*+(?:{_DECIMAL_PATTERN}|NaN|-?Infinity)\s*+\z"

# How Spark renders a JSON number that overflows a double.
_INFINITY_LITERALS = ('"Infinity"', '"-Infinity"')

_YEAR_10000_MILLIS = 253_402_300_800_000


def with_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each ``payload`` once, so that ``Field`` can refer to the named top-level fields."""
    schema = ", ".join(
        f"`{name}` string" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    fields = from_json("payload", schema, _STRICT_JSON_OPTIONS)
    # The explode blocks predicate pushdown. Filters pushed through a plain projection would
    # reparse the payload for each field they reference.
    return messages.select("*", explode(array(fields)).alias(_FIELDS_COLUMN))


def is_json_object() -> Column:
    """Whether the payload starts with a complete, strictly valid JSON object after whitespace."""
    return (
        col(_FIELDS_COLUMN).isNotNull()
        & col(_FIELDS_COLUMN)[_CORRUPT_RECORD_COLUMN].isNull()
    )


def is_blank() -> Column:
    """Whether the payload is null or contains only JSON whitespace."""
    return col("payload").isNull() | ~col("payload").rlike(r"[^ \t\r\n]")


class Field:
    """A top-level payload field parsed by ``with_fields``. Duplicate keys use the last value."""

    def __init__(self, name: str):
        self._name = name
        self._text = col(_FIELDS_COLUMN)[name]

    def _is_unquoted(self) -> Column:
        """Distinguish ``true`` from ``"true"`` and ``[1]`` from ``"[1]"``, which are equal as text.

        This reparses the payload, so callers guard it with a cheap string check.
        """
        variant = from_json("payload", f"`{self._name}` variant", _STRICT_JSON_OPTIONS)[
            self._name
        ]
        return ~schema_of_variant(variant).eqNullSafe("STRING")

    def _is_overflow(self) -> Column:
        return self._text.isin(*_INFINITY_LITERALS) & self._is_unquoted()

    def _is_plain(self) -> Column:
        """Whether Spark's cast can only interpret the text as a decimal number, if at all.

        This fast path covers nearly all numbers, using a few byte comparisons instead of a regex.
        """
        has_no_leading_whitespace = self._text >= "!"
        ends_in_digit = substring(self._text, -1, 1).between("0", "9")
        is_hexadecimal = self._text.contains("x") | self._text.contains("X")
        return has_no_leading_whitespace & ends_in_digit & ~is_hexadecimal

    def is_missing(self) -> Column:
        """Whether the field is absent or null."""
        return self._text.isNull()

    def is_numeric(self) -> Column:
        """Whether the field is a JSON number or a decimal number encoded as a string."""
        return self._text.isNotNull() & (
            self._text.rlike(_DECIMAL_TEXT_PATTERN) | self._is_overflow()
        )

    def as_text(self) -> Column:
        """Return the decoded string or literal: empty for an object or array, null if missing."""
        starts_with_bracket = self._text.startswith("{") | self._text.startswith("[")
        return when(starts_with_bracket & self._is_unquoted(), "").otherwise(self._text)

    def as_number(self) -> Column:
        """Parse a number or numeric string. Return 1 for ``true``, 0 for other or missing input."""
        number = (
            when(
                self._is_plain() | self._text.rlike(_NUMBER_TEXT_PATTERN),
                self._text.try_cast("double"),
            )
            .when((self._text == "true") & self._is_unquoted(), 1.0)
            .when(self._is_overflow(), btrim(self._text, lit('"')).cast("double"))
        )
        return coalesce(number, lit(0.0))

    def as_time(self, default: Column) -> Column:
        """Parse epoch milliseconds. Use ``default`` if missing, the epoch if outside 1970-9999."""
        # Values clamped to the upper bound, including NaN, wrap around to the epoch.
        clamped = clamp(self.as_number(), 0.0, float(_YEAR_10000_MILLIS))
        millis = clamped.cast("bigint") % _YEAR_10000_MILLIS
        return when(self.is_missing(), default).otherwise(timestamp_millis(millis))
