"""Event file ingestion. Ingested file names are stored with the data, which makes every load idempotent."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.deliveries import (
    get_accepted_events,
    split_delivery_lines,
    validate_lines,
    get_rejected_lines,
)
from shelfrank.operators.joins import skew_join
from shelfrank.schemas import DELIVERIES, EVENTS
from shelfrank.sources.parquet import read_table
from shelfrank.sources.raw import is_parquet
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.text_lines import (
    list_files,
    number_lines,
    read_named_files,
    under_headers,
)
from shelfrank.sources.versioned import VersionedTables

DELIVERY_FILE_GLOB = "*.{csv,csv.gz,csv.bz2}"
INGESTED_FILES_TABLE = "files"


class Arrivals(NamedTuple):
    """The names and lines of files that have not been ingested yet."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def among(cls, deliveries: DataFrame, tables: VersionedTables) -> "Arrivals":
        new_deliveries = _exclude_ingested_files(deliveries, tables)
        return cls(
            new_deliveries.select("file_name"), split_delivery_lines(new_deliveries)
        )

    @classmethod
    def at(cls, source: str, tables: VersionedTables) -> "Arrivals":
        """Read new files from a ``.parquet`` table of (file_name, csv_text) or a directory of CSV files."""
        if is_parquet(source):
            return cls.among(read_table(tables.spark, source, DELIVERIES), tables)
        name_counts = (
            list_files(tables.spark, source, DELIVERY_FILE_GLOB)
            .groupBy("file_name")
            .count()
        )
        new_files = materialize(_exclude_ingested_files(name_counts, tables))
        if duplicate := new_files.where("count > 1").first():
            raise ValueError(
                f"{source} holds several files named {duplicate.file_name}"
            )
        lines = read_named_files(tables.spark, source, DELIVERY_FILE_GLOB, new_files)
        return cls(
            new_files.select("file_name"),
            under_headers(number_lines(lines), EVENTS.names),
        )


def _exclude_ingested_files(df: DataFrame, tables: VersionedTables) -> DataFrame:
    return (
        skew_join(df, tables.read(INGESTED_FILES_TABLE), ["file_name"], "left_anti")
        if tables.parts
        else df
    )


def ingest_event_files(
    spark: SparkSession, source: str, out_dir: str
) -> VersionedTables:
    """Append new event files to a typed ``events`` table and write invalid lines to a ``quarantine`` table.

    ``source`` is a directory of CSV files, or a ``.parquet`` table of (file_name, csv_text).
    """
    tables = VersionedTables(spark, out_dir)
    append_arrivals(Arrivals.at(source, tables), tables)
    return tables


@scratch_scope()
def append_arrivals(arrivals: Arrivals, tables: VersionedTables) -> None:
    validated = materialize(validate_lines(arrivals.lines))
    tables.append(
        {
            "events": get_accepted_events(validated),
            "quarantine": get_rejected_lines(validated),
            INGESTED_FILES_TABLE: arrivals.files,
        }
    )
