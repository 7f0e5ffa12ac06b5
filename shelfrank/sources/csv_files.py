"""Read and write CSV with headers. Columns are matched by name, types are explicit, and empty strings are null.

The same parsing rules apply to files of any size. Records end with LF or CRLF, and blank records are skipped. A field
that starts with a quote extends to the closing quote and may contain commas, line breaks and doubled quotes; in any
other field a quote is a literal character. Malformed quoting or a field count differing from the header fails the job.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode_outer,
    format_string,
    get,
    lit,
    raise_error,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfrank.functions.csv_fields import empty_as_null, parse_record_fields, unquote
from shelfrank.operators.joins import skew_join, quoted
from shelfrank.sources.csv_records import CsvError, read_csv_records
from shelfrank.sources.parquet import create_overwrite_writer, require_columns
from shelfrank.sources.scratch import materialize

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of CSV files, each with a header."""
    create_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, using each file's own header and splitting large files across tasks.

    All schema columns are ``required`` by default; missing optional columns are read as null.
    With ``keep_others``, extra columns are appended as strings. An unparseable number fails the job.
    """
    required = list(schema.names if required is None else required)
    records = read_csv_records(spark, path, required[:1] or schema.names)
    if None in records.names:
        raise CsvError(f"{path} has a header with broken quoting")
    headers = sorted(map(list, set(map(tuple, records.names))), key=str)
    for names in headers or [[]]:
        require_columns(names, required, path)

    extra_columns = (
        name for names in headers for name in names if keep_others and name
    )
    columns = list(dict.fromkeys([*schema.names, *extra_columns]))
    fields = parse_record_fields(col("line"), records.has_quotes)
    decode = unquote if records.has_quotes else empty_as_null
    if len(headers) > 1:
        layouts = records.headers.select(
            "file", _header_layout(transform(fields, unquote), columns)
        )
        body = skew_join(records.body, materialize(layouts), ["file"])
        layout = col("layout")
    else:
        body = records.body
        layout = _header_layout(
            lit(headers[0] if headers else []).cast("array<string>"), columns
        )

    # Wrapping each step in a generator evaluates it once per record, regardless of which columns are used downstream.
    message = format_string(
        "%s has broken quoting or a wrong number of fields in: %.200s",
        lit(path),
        "line",
    )
    validated = when(
        array_size("unchecked") == layout["width"], col("unchecked")
    ).otherwise(raise_error(message))
    parsed = body.withColumn("unchecked", explode_outer(array(fields)))
    parsed = parsed.select(
        layout["places"].alias("places"),
        explode_outer(array(validated)).alias("fields"),
    )
    raw = parsed.select(
        *(
            get("fields", col("places")[index]).alias(name)
            for index, name in enumerate(columns)
        )
    )
    decoded = raw.select(*(decode(col(quoted(name))).alias(name) for name in columns))
    return decoded.withColumns(
        {field.name: _cast_field(field, path) for field in schema}
    )


def _header_layout(header: Column, columns: list[str]) -> Column:
    """Return a struct of the header's field count and each column's first 0-based index (-1 if missing)."""
    indices = array(
        *((array_position(header, name) - 1).cast("int") for name in columns)
    )
    return struct(array_size(header).alias("width"), indices.alias("places")).alias(
        "layout"
    )


def _cast_field(field: StructField, path: str) -> Column:
    text = col(field.name)
    if field.dataType == StringType():
        return text
    # DataFrame exports write integer columns that contain nulls as floats, e.g. 12.0.
    int_text = regexp_replace(text, r"\.0+\z", "")
    error = raise_error(concat(lit(f"{path} holds an unreadable {field.name}: "), text))
    return when(
        text.isNotNull(),
        coalesce(
            text.try_cast(field.dataType), int_text.try_cast(field.dataType), error
        ),
    )
