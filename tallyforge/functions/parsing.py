"""Strict parsers for string columns. Malformed values become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    translate,
    trim,
    when,
)

from tallyforge.functions import ColumnLike, as_column

# Placeholders that upstream systems use for missing values.
NULL_TOKENS = ("", "NULL", "nan", "NaN")

# A quoted or unquoted field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'( *+"[^"]*+(?:""[^"]*+)*+" *+|[^,]*+),'


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line on unquoted commas, preserving each field's quotes and padding."""
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unquote_csv_field(field: ColumnLike) -> Column:
    """Strip a CSV field's enclosing quotes and surrounding spaces, and unescape doubled quotes."""
    trimmed = trim(field)
    unquoted = replace(trimmed.substr(lit(2), length(trimmed) - 2), lit('""'), lit('"'))
    is_quoted = trimmed.startswith('"') & trimmed.endswith('"') & (length(trimmed) > 1)
    return when(is_quoted, trim(unquoted)).otherwise(trimmed)


def null_if_token(text: ColumnLike, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


def cast_if_matches(text: ColumnLike, pattern: str, data_type: str) -> Column:
    """Cast strings that fully match `pattern`. Spark's casts alone are much more permissive."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_id(text: ColumnLike) -> Column:
    """Parse 1 to 18 digits as a bigint."""
    return cast_if_matches(text, r"\d{1,18}", "bigint")


def parse_integer(text: ColumnLike) -> Column:
    """Parse 1 to 18 digits with an optional minus sign as a bigint."""
    return cast_if_matches(text, r"-?\d{1,18}", "bigint")


def parse_date(text: ColumnLike) -> Column:
    """Parse a valid calendar date in `YYYY-MM-DD` format."""
    return cast_if_matches(text, r"(?!0000)\d{4}-\d{2}-\d{2}", "date")


def parse_decimal_comma(text: ColumnLike) -> Column:
    """Parse a decimal-comma number such as ' 87,5% ' as a double. Thousands separators are not supported."""
    return cast_if_matches(translate(text, ",% ", "."), r"-?\d+(?:\.\d+)?", "double")


def split_list(text: ColumnLike) -> Column:
    """Split a comma-separated string into trimmed, non-empty values, preserving their order."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[^, ](?:[^,]*[^, ])?"), 0)
