"""String helpers for strict integer parsing, whitespace stripping and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_SHORT_INTEGER_TEMPLATE = r"\A[+-]?\d{{1,{digits}}}\z"
_MAX_SAFE_DIGITS = {"int": 9, "bigint": 18}

# Possessive quantifiers keep matching of long values to linear time and constant stack space.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_OPENING_QUOTE_PATTERN = rf'"(?={_QUOTED_TEXT_PATTERN}",)'
_FIELD_AND_COMMA_PATTERN = (
    rf'(?:{_OPENING_QUOTE_PATTERN})?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?+,'
)
_OPEN_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}\z'
_CLOSED_FIELD_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"(?=,|\r?\z)|[^,]*+)'
_UNTERMINATED_RECORD_PATTERN = (
    rf"(?:(?!{_OPEN_FIELD_PATTERN}){_CLOSED_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}"
)


def is_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Check whether `text` is an optional sign followed by ASCII digits, and fits in `sql_type`.

    A cast alone would also accept padding. Values too short to overflow skip the cast.
    """
    short_pattern = _SHORT_INTEGER_TEMPLATE.format(digits=_MAX_SAFE_DIGITS[sql_type])
    return text.rlike(short_pattern) | (
        text.rlike(_INTEGER_PATTERN) & text.try_cast(sql_type).isNotNull()
    )


def parse_integer(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, returning null if it is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only plain spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_non_empty(text: Column) -> Column:
    """Check whether `text` is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, removing their enclosing quotes.

    Unlike `from_csv`, this needs no schema and preserves the field count, so a single scan can read
    files with different headers and distinguish lines with missing fields from those with extras.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def opens_multiline_field(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A\uFEFF?+{_UNTERMINATED_RECORD_PATTERN}")


def continues_multiline_field(line: Column) -> Column:
    """Check whether a line that begins inside a quoted field also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"[^,]*+,{_UNTERMINATED_RECORD_PATTERN})'
    )


def to_sql_literal(value: str) -> str:
    """Escape and quote `value` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def csv_value(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_csv_line`, returning null if it is empty."""
    return nullif(replace(field, lit('""'), lit('"')), lit(""))
