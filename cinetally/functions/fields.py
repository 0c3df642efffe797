"""Expressions for parsing '::'-delimited lines into typed fields."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when
from pyspark.sql.types import DataType, FractionalType, IntegralType

SEPARATOR = "::"

# Matches a separator and the next field. Group 1 captures a quote only for a fully quoted field.
_FIELD_END = rf"(?={SEPARATOR}|\z)"
_QUOTABLE_FIELD = rf'(?s){SEPARATOR}("(?=[^"]*+"{_FIELD_END})|)(.*?)\1{_FIELD_END}'

# Stricter than Spark's casts, which accept padding, exponents and type suffixes.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)|NaN)\z"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def split_fields(line: Column, quoting: bool = True) -> Column:
    """Split a line into untrimmed fields, matching separators from left to right.

    With `quoting`, a field fully enclosed in double quotes is unquoted and may contain the
    separator. Other quotes are literals, so an unbalanced quote cannot consume the next field.
    """
    # A single-character split avoids regex matching. Newline is safe because no line contains one.
    raw_fields = split(replace(line, lit(SEPARATOR), lit("\n")), "\n")
    if not quoting:
        return raw_fields
    unquoted = regexp_extract_all(concat(lit(SEPARATOR), line), lit(_QUOTABLE_FIELD), 2)
    return when(line.contains('"'), unquoted).otherwise(raw_fields)


def is_only_digits(line: Column) -> Column:
    """Check whether the line contains only digits and colons, as nearly all rating lines do."""
    return line.rlike(r"\A[0-9:]*+\z")


def typed_field(text: Column, data_type: DataType, only_digits: Column) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or malformed.

    When the line passes `is_only_digits`, numeric fields skip regex validation and rely on the cast.
    """
    if isinstance(data_type, IntegralType):
        is_valid = only_digits | text.rlike(_INTEGER)
    elif isinstance(data_type, FractionalType):
        is_valid = only_digits | text.rlike(_DECIMAL)
    else:
        is_valid = text != ""
    return when(is_valid, text.try_cast(data_type))
