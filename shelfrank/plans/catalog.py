"""Queries over the item attribute history and the category tree."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import preparation, updates
from shelfrank.operators import categories, properties
from shelfrank.sources.inputs import PROPERTY_EXPORTS, Inputs
from shelfrank.sources.parquet import table_path
from shelfrank.sources.scratch import resolve_output_folder


def latest_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each item and property."""
    return properties.latest_properties(Inputs(spark, data_dir).versions)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide item table joined to each item's category."""
    inputs = Inputs(spark, data_dir)
    return categories.item_catalog(inputs.versions, inputs.categories)


def wide_item_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item table with one column per property and return summary statistics for each property column."""
    inputs = Inputs(spark, data_dir)
    wide_items = preparation.write_wide_items(
        inputs.versions, inputs.categories, resolve_output_folder(spark, out_dir)
    )
    return properties.describe_property_columns(wide_items)


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the repeated exports into validity periods for each value (SCD Type 2)."""
    return properties.build_validity_periods(Inputs(spark, data_dir).versions)


def events_with_item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its item's category, availability and price as of the event time."""
    inputs = Inputs(spark, data_dir)
    return properties.with_item_state(inputs.interactions, inputs.versions)


def upsert_item_properties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the exports in order into a stored table and return it with the last merge's action for each key."""
    target_dir = resolve_output_folder(spark, out_dir)
    for export in PROPERTY_EXPORTS:
        merged = updates.upsert_item_properties(
            spark, table_path(data_dir, export), target_dir
        )
    return merged


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's category and all of its ancestors."""
    inputs = Inputs(spark, data_dir)
    return categories.item_ancestors(inputs.versions, inputs.categories)


def category_rollup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, purchases and buy rate over the category tree, as a fallback for sparse items."""
    inputs = Inputs(spark, data_dir)
    return categories.category_rollup(
        inputs.interactions, inputs.versions, inputs.categories
    )
