"""Parse and validate delivered CSV event files line by line, using each file's own header.

A line's ``status`` is the first that applies: ``bad_header`` (malformed or missing an event column),
``bad_fields`` (invalid quoting, or a field count that differs from the header), ``bad_number``, otherwise ``ok``.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    get,
    octet_length,
    posexplode_outer,
    split,
    when,
)
from pyspark.sql.types import LongType

from shelfrank.functions.csv_fields import (
    header_layout,
    split_csv_fields,
    parse_strict_integer,
    unquote,
)
from shelfrank.limits import SLICE_ROWS
from shelfrank.schemas import EVENTS

STATUS_OK = "ok"
LINE_KEY = ["file_name", "line_no"]
_BYTES_PER_LINE = 32
_NUMERIC_COLUMNS = [field.name for field in EVENTS if field.dataType == LongType()]


def split_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Split each (file_name, csv_text) into its data lines, with ``line_no`` and the header's ``layout``.

    Only lines from large files are repartitioned, so that a single task does not have to parse an entire large file.
    """

    def explode_lines(files: DataFrame) -> DataFrame:
        split_df = files.select("file_name", split("csv_text", r"\r?\n").alias("lines"))
        split_df = split_df.withColumn(
            "layout", header_layout(col("lines")[0], EVENTS.names)
        )
        lines = split_df.select(
            "file_name", "layout", posexplode_outer("lines").alias("place", "line")
        )
        return (
            lines.where("place > 0")
            .withColumn("line_no", col("place") + 1)
            .drop("place")
        )

    is_large = octet_length("csv_text") > _BYTES_PER_LINE * SLICE_ROWS.of(
        deliveries.sparkSession
    )
    return explode_lines(deliveries.where(~is_large)).unionByName(
        explode_lines(deliveries.where(is_large)).repartition(*LINE_KEY)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each non-empty line with its ``status`` and either its four typed values or, if rejected, its raw text."""
    split_df = lines.where(col("line") != "").withColumn(
        "fields", split_csv_fields(col("line"))
    )
    parsed_df = split_df.withColumns(
        {name: unquote(get("fields", col("layout")[name])) for name in EVENTS.names}
    )
    bad_number_checks = (
        col(name).isNotNull() & parse_strict_integer(col(name)).isNull()
        for name in _NUMERIC_COLUMNS
    )
    status = (
        when(
            array_contains(array(*(col("layout")[name] for name in EVENTS.names)), -1),
            "bad_header",
        )
        .when(~array_size("fields").eqNullSafe(col("layout._width")), "bad_fields")
        .when(reduce(operator.or_, bad_number_checks), "bad_number")
        .otherwise(STATUS_OK)
    )
    values = (
        when(col("status") == STATUS_OK, col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in EVENTS
    )
    line_no = col("line_no").cast("int").alias("line_no")
    raw_text = when(col("status") != STATUS_OK, col("line")).alias("raw_text")
    return parsed_df.withColumn("status", status).select(
        "file_name", line_no, "status", *values, raw_text
    )


def get_accepted_events(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("status") == STATUS_OK).select(
        *LINE_KEY, *EVENTS.names
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("status") != STATUS_OK).selectExpr(
        *LINE_KEY, "raw_text", "status AS reason"
    )
