"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates malformed quoting and accepts many number formats. Validating incoming
files requires strict parsing, so these expressions return null for any malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers avoid backtracking and stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def clean_line(line: Column | str) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(line, r"\A\ufeff|\r\z", "")


def split_fields(line: Column | str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~F.contains(line, F.lit('"')), F.split(line, ",")).when(
        F.rlike(line, F.lit(_VALID_LINE)), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_missing(field: Column) -> Column:
    """Check whether a field is a missing-value marker (empty or ``NaN``)."""
    return field.isin("", "NaN")


def to_integer(field: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional leading minus; return null for other text or on overflow."""
    return F.when(field.rlike(_INTEGER), field.try_cast(sql_type))


def to_double(field: Column) -> Column:
    """Parse a plain decimal such as ``3`` or ``-1.5`` as a double; return null for other text."""
    return F.when(field.rlike(_DECIMAL), field.try_cast("double"))
