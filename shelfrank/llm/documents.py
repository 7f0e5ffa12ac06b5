"""Shared conventions and helpers for text operators.

* A documents DataFrame has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
* Operators that add columns or filter rows preserve all other columns, unless an output column has the same name.
  Operators that return a separate result table omit the other columns.
* Ties between documents are broken by the smallest id, with nulls last.
* Rows with the same id are distinguished by their text. Duplicate rows all get the same result.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from shelfrank.functions.arrays import to_numpy
from shelfrank.operators.joins import quoted

# Join key for intermediate tables, so that results can be joined back without carrying the text.
ROW_KEY = ["doc", "variant"]
NULL_ID = 2**63 - 1

# Bytes of text processed per chunk, sized to keep NumPy's temporary arrays in the CPU cache.
CHUNK_BYTES = 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def clean_text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns for a documents DataFrame."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID))
    return [doc_id.alias("doc"), F.hash(col("text").cast("string")).alias("variant")]


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, result_columns: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct. ``result_columns`` replace columns of the same name and are otherwise appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name: column.alias(name) for name, column in result_columns.items()}
        ).values()
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = to_numpy(pc.binary_length(texts)).astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // chunk_bytes)) + 1
    return map(slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(texts)])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def apply_text_udf(
    docs: DataFrame,
    func: Callable[..., pa.Array],
    result_type: str,
    *extra_columns: Column,
    chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text`` and ``extra_columns``. Only these columns leave the JVM."""
    limit_arrow_batch_size(docs.sparkSession)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        clean_text_column(), *extra_columns
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of rows using ``mapInArrow``. The ``text`` column must not contain nulls."""
    limit_arrow_batch_size(df.sparkSession)

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield func(batch[chunk])

    return df.mapInArrow(apply_in_chunks, schema)
