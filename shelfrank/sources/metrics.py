"""Run metrics, stored as JSON Lines in a ``_metrics`` folder alongside the output they describe.

Spark ignores folders that start with an underscore, so the metrics do not interfere with table reads.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfrank.limits import collect_bounded
from shelfrank.sources.filesystem import join, read_text, write_text

MAX_METRIC_ROWS = 100_000


def _metrics_path(folder: str, name: str) -> str:
    return join(folder, "_metrics", f"{name}.json")


def record(
    spark: SparkSession, folder: str, name: str, rows: Iterable[Mapping]
) -> None:
    write_text(
        spark,
        _metrics_path(folder, name),
        "".join(json.dumps(row) + "\n" for row in rows),
    )


def record_report(report_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Collect a small report once, write it as metrics and return it as a local DataFrame."""
    arrow_table = collect_bounded(report_df, MAX_METRIC_ROWS, "rows of metrics")
    record(report_df.sparkSession, folder, name, arrow_table.to_pylist())
    return report_df.sparkSession.createDataFrame(arrow_table, report_df.schema)


def read_recorded_report(spark: SparkSession, folder: str, name: str) -> list[dict]:
    return [
        json.loads(line)
        for line in read_text(spark, _metrics_path(folder, name)).splitlines()
    ]
