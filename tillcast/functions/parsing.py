"""Strict parsers for manually entered text. Malformed values become null, or raise via ``require_parsed``.

Spark's built-in casts are too lenient here: they accept ``NaN``, ``1e3`` and ``2018-1-5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
DOTTED_DATE_PATTERN = r"\A(\d{2})\.(\d{2})\.(\d{4})\z"
DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
CODE_PATTERN = r"\A\d{1,9}\z"
LONG_CODE_PATTERN = r"\A\d{1,18}\z"

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking, so long lines take linear time.
CSV_FIELD_PATTERN = r'( *+(?:"[^"]*+")++ *+|[^,]*+),'


def iso_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def dotted_date(text: Column) -> Column:
    """Parse a valid date in ``dd.MM.yyyy`` format."""
    return when(
        text.rlike(DOTTED_DATE_PATTERN),
        iso_date(regexp_replace(text, DOTTED_DATE_PATTERN, "$3-$2-$1")),
    )


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and an optional dot-separated fractional part as a double."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def code_number(text: Column) -> Column:
    """Parse a code of 1 to 9 digits as an integer."""
    return when(text.rlike(CODE_PATTERN), text.try_cast("int"))


def parse_long_code(text: Column) -> Column:
    """Parse a code of 1 to 18 digits as a long."""
    return when(text.rlike(LONG_CODE_PATTERN), text.try_cast("long"))


def require_parsed(parsed: Column, error_message: Column) -> Column:
    """Return the parsed value, or fail the job with ``error_message`` if the parser returned null."""
    return coalesce(parsed, raise_error(error_message))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into raw fields. Commas inside double quotes are not treated as delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Strip surrounding double quotes and spaces from a raw field."""
    return btrim(field, lit(' "'))
