"""Parquet table I/O. Writers overwrite existing output and return a DataFrame backed by the written files."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.session import run_in_parallel
from shelfrank.sources.filesystem import join, require_replaceable

PARQUET_FILES = "*.parquet"


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(
    columns: Sequence[str], required: Iterable[str], source: str
) -> None:
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(
            f"{source} lacks the required column(s) {missing}; it has {list(columns)}"
        )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    type_groups = (IntegralType, (FloatType, DoubleType))
    return actual == expected or any(
        isinstance(actual, group) and isinstance(expected, group)
        for group in type_groups
    )


def conform_to_schema(rows: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate the schema's columns and cast integers to their declared type. Extra columns pass through."""
    require_columns(rows.columns, schema.names, source)
    casts = {}
    for field in schema:
        actual_type = rows.schema[field.name].dataType
        if not _is_compatible_type(actual_type, field.dataType):
            expected_type = field.dataType.simpleString()
            raise SchemaError(
                f"{source} holds {field.name} as {actual_type.simpleString()}, not as {expected_type}"
            )
        if actual_type != field.dataType and isinstance(actual_type, IntegralType):
            casts[field.name] = col(field.name).cast(field.dataType)
    return rows.withColumns(casts) if casts else rows


def table_path(folder: str, name: str) -> str:
    return join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, raising ``SchemaError`` on a schema mismatch."""
    return conform_to_schema(spark.read.parquet(path), schema, path)


def read_parts(
    spark: SparkSession,
    path: str,
    required: Iterable[str],
    pattern: str = PARQUET_FILES,
) -> DataFrame:
    """Read the files in a folder that match a glob pattern and check for the required columns."""
    df = spark.read.option("pathGlobFilter", pattern).parquet(path)
    require_columns(df.columns, required, path)
    return df


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites all existing output at ``path``, with no limit on records per file."""
    require_replaceable(rows.sparkSession, path)
    return rows.write.mode("overwrite").options(
        maxRecordsPerFile=0, partitionOverwriteMode="static"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Snappy-compressed Parquet, one file per task and partition value."""
    create_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(
        path, compression="snappy"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several named tables to one folder in parallel."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, df, table_path(folder, name))
        for name, df in tables.items()
    )
    return dict(zip(tables, run_in_parallel(spark, write_tasks), strict=True))


def by_user(
    rows: DataFrame, sort_cols: Sequence[Column | str] = (), together: bool = False
) -> DataFrame:
    """Repartition by ``user_id`` for writing, then sort each partition by ``user_id`` and ``sort_cols``.

    Set ``together`` to skip the shuffle when the input is already partitioned by user.
    """
    return (rows if together else rows.repartition("user_id")).sortWithinPartitions(
        "user_id", *sort_cols
    )


def write_user_parts(
    rows: DataFrame,
    path: str,
    sort_cols: Sequence[Column | str] = (),
    together: bool = False,
) -> DataFrame:
    """Write rows so that no user spans multiple files and each file can be processed independently."""
    return write_table(by_user(rows, sort_cols, together), path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
