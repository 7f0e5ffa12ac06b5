"""Strict parsing of individual CSV lines. Spark's CSV reader repairs malformed quoting instead of reporting it."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_STRICT_FIELD = rf'"{_IN_QUOTES}"|[^",]*+'
# A quote inside an unquoted field is treated as a literal, e.g. 27" monitor
_FIELD = rf'"{_IN_QUOTES}"|(?!")[^,]*+'


def split_csv_fields(line: Column, bare_quotes: bool = False) -> Column:
    """Split a line into fields without unquoting them, returning null if the line is malformed.

    Each field must be fully quoted or contain no quotes, unless ``bare_quotes`` allows quotes in unquoted fields.
    """
    pattern = _FIELD if bare_quotes else _STRICT_FIELD
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A(?:{pattern})(?:,(?:{pattern}))*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({pattern}),")),
    )


def parse_record_fields(record: Column, has_quotes: bool = True) -> Column:
    """Split a record into fields, stripping a trailing CR and allowing bare quotes.

    Set ``has_quotes`` to False to skip quote handling when the record is known to contain no quotes.
    """
    trimmed = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return (
        split_csv_fields(trimmed, bare_quotes=True)
        if has_quotes
        else split(trimmed, ",")
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = text.rlike(rf'\A(?:(?:{_FIELD}),)*+"{_IN_QUOTES}\z')
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def empty_as_null(field: Column) -> Column:
    return when(octet_length(field) > 0, field)


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field, returning null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )


def parse_strict_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer, returning null for any other input."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("long"))


def header_layout(header: Column, columns: Sequence[str]) -> Column:
    """Return a struct of the header's field count (``_width``) and each column's first 0-based index (-1 if absent)."""
    names = transform(split_csv_fields(header), unquote)
    indices = (
        (coalesce(array_position(names, name), lit(0)) - 1).cast("int").alias(name)
        for name in columns
    )
    return struct(array_size(names).alias("_width"), *indices)
