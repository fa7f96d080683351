"""Strict conversion of text fields to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens import schema

# Validation patterns for each type. Spark's built-in casts are more lenient: they would trim
# whitespace, drop fractions of a cent and parse "yes" as true.
VALID_TEXT_PATTERNS = {
    schema.BIGINT: r"\A-?[0-9]{1,18}\z",
    schema.MONEY: r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z",
    schema.DOUBLE: r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z",
    schema.BOOLEAN: r"\A(?i)(true|false)\z",
}


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_valid(text: Column, data_type: str) -> Column:
    """Check whether ``text`` is a valid number or boolean of ``data_type``; null for null input."""
    return text.rlike(VALID_TEXT_PATTERNS[data_type])


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    if data_type == schema.STRING:
        return text
    if data_type in VALID_TEXT_PATTERNS:
        return F.when(is_valid(text, data_type), text.try_cast(data_type))
    return text.try_cast(data_type)
