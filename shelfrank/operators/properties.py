"""Item attributes, which arrive as a history of (timestamp, itemid, property, value) versions.

One rule decides which version is newer, everywhere: the greater timestamp, then the bytewise greater value,
with null lowest in both. A newest version counts even if its value is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfrank.limits import collect_bounded
from shelfrank.operators.joins import quoted, union_all
from shelfrank.operators.ordering import (
    BEFORE,
    as_of_join,
    max_agg,
    min_agg,
    with_running_aggregates,
)
from shelfrank.sources.parquet import create_local_table

PROPERTY_KEY = ["item_id", "property"]
CATALOG_COLUMNS = ("categoryid", "available", "price", "brand", "color")
STATE_COLUMNS = ("categoryid", "available", "price")
MAX_PROPERTY_COLUMNS = 10_000


def _version_struct() -> Column:
    return struct("timestamp", "value")


def to_versions(history: DataFrame) -> DataFrame:
    """Standardize the column names of the raw history and drop rows with a null item id."""
    return history.selectExpr(
        "itemid AS item_id", "property", "value", "timestamp"
    ).where("item_id IS NOT NULL")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy(*PROPERTY_KEY).agg(
        F.max(_version_struct()).alias("newest")
    )
    return latest.select(*PROPERTY_KEY, "newest.value", "newest.timestamp")


def latest_properties(versions: DataFrame) -> DataFrame:
    """Return the latest version per item and property. Can be reapplied to a union of its results to merge them."""
    return _get_latest_versions(versions.where("property IS NOT NULL"))


def get_latest_value(versions: DataFrame, property_name: str) -> DataFrame:
    """Return each item's latest ``value`` for the given property."""
    return latest_properties(versions.where(col("property") == property_name)).select(
        "item_id", "value"
    )


def list_property_names(versions: DataFrame) -> list[str]:
    """Return the sorted distinct property names, for use as pivot columns."""
    names = versions.select("property").where("property IS NOT NULL").distinct()
    return sorted(
        collect_bounded(names, MAX_PROPERTY_COLUMNS, "properties as columns")[
            "property"
        ].to_pylist()
    )


def build_property_maps(versions: DataFrame) -> DataFrame:
    """Return one row per item with a ``properties`` map of its latest values, omitting nulls."""
    entry = when(
        col("property").isNotNull() & col("value").isNotNull(),
        struct("property", "value"),
    )
    entries = sort_array(collect_list(entry))
    return (
        _get_latest_versions(versions)
        .groupBy("item_id")
        .agg(map_from_entries(entries).alias("properties"))
    )


def pivot_properties(
    items: DataFrame, property_names: Sequence[str] = CATALOG_COLUMNS
) -> DataFrame:
    """Pivot the named entries of the ``properties`` map into columns, placed right after the item id.

    Column names are case-insensitive, so empty or colliding names are suffixed with underscores. The original
    property name is stored in the column metadata, which Parquet preserves.
    """
    used_names = {"", *(name.upper().lower() for name in items.columns)}
    pivot_columns = []
    for name in property_names:
        column_name = name
        while column_name.upper().lower() in used_names:
            column_name += "_"
        used_names.add(column_name.upper().lower())
        pivot_columns.append(
            try_element_at("properties", lit(name)).alias(
                column_name, metadata={"property": name}
            )
        )
    return items.select(
        "item_id",
        *pivot_columns,
        *(quoted(name) for name in items.columns if name != "item_id"),
    )


def get_property_columns(items: DataFrame) -> dict[str, str]:
    """Map each pivoted column of an item table to its original property name."""
    return {
        field.name: field.metadata["property"]
        for field in items.schema
        if "property" in field.metadata
    }


def describe_property_columns(items: DataFrame) -> DataFrame:
    """Return one row per pivoted column with its non-null count, distinct count and two example values."""
    columns = get_property_columns(items)
    value_array = expr(
        f"CAST(array({', '.join(map(quoted, columns))}) AS array<string>)"
    )
    unpivoted = items.select(
        "item_id", "parentid", posexplode(value_array).alias("place", "value")
    ).where("value IS NOT NULL")
    value_counts = unpivoted.groupBy("place", "value").agg(
        count("*").alias("n"),
        count("parentid").alias("n_with_parent"),
        F.min("item_id").alias("item_id"),
    )
    column_stats = value_counts.groupBy("place").agg(
        F.sum("n").alias("n_values"),
        count("*").alias("n_distinct"),
        F.sum("n_with_parent").alias("n_with_parent"),
        F.min("item_id").alias("first_item"),
        min_by("value", "item_id").alias("first_value"),
        F.max("value").alias("max_value"),
    )
    properties = create_local_table(
        items.sparkSession, enumerate(columns.values()), "place int, property string"
    )
    properties = properties.withColumn("n_rows", lit(items.count()).cast("long"))
    return (
        properties.join(column_stats, "place", "left")
        .drop("place")
        .fillna(0, ["n_values", "n_distinct", "n_with_parent"])
    )


def detect_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` versions newer than all existing ones, with an ``action`` of insert or update.

    ``incoming`` holds the latest version per key. Only existing rows with matching keys are compared.
    """
    latest_existing = (
        existing.join(incoming, PROPERTY_KEY, "left_semi")
        .groupBy(*PROPERTY_KEY)
        .agg(F.max(_version_struct()).alias("rival"))
    )
    action = when(col("rival").isNull(), "insert").when(
        _version_struct() > col("rival"), "update"
    )
    return (
        incoming.join(latest_existing, PROPERTY_KEY, "left")
        .withColumn("action", action)
        .where("action IS NOT NULL")
        .drop("rival")
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each property; ``valid_to`` is null for the current value."""
    timestamped = versions.where("timestamp IS NOT NULL AND property IS NOT NULL")
    deduplicated = timestamped.groupBy(*PROPERTY_KEY, "timestamp").agg(
        F.max("value").alias("value")
    )
    changes = with_running_aggregates(
        deduplicated,
        PROPERTY_KEY,
        ["timestamp"],
        BEFORE,
        timestamped,
        previous=max_agg(_version_struct()),
    ).where("previous IS NULL OR NOT previous.value <=> value")
    period_starts = changes.select(
        *PROPERTY_KEY, col("timestamp").alias("valid_from"), "value"
    )
    latest_first = [bitwise_not("valid_from")]
    periods = with_running_aggregates(
        period_starts,
        PROPERTY_KEY,
        latest_first,
        BEFORE,
        timestamped,
        valid_to=min_agg(col("valid_from")),
    )
    return periods.select(*PROPERTY_KEY, "valid_from", "valid_to", "value")


def with_item_state(
    interactions: DataFrame, versions: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Add the item's properties as of each event's timestamp; null where no value was known."""
    changes = versions.where(
        col("timestamp").isNotNull() & col("property").isin(*columns)
    )
    aggs = {
        f"_state{i}": max_agg(when(col("property") == name, _version_struct()))
        for i, name in enumerate(columns)
    }
    has_join_keys = col("timestamp").isNotNull() & col("item_id").isNotNull()
    joined = as_of_join(
        interactions.where(has_join_keys), changes, "item_id", inclusive=True, **aggs
    )
    value_columns = (
        col(state_column)["value"].alias(name)
        for state_column, name in zip(aggs, columns, strict=True)
    )
    return union_all(
        [
            joined.select(*interactions.columns, *value_columns),
            interactions.where(~has_join_keys),
        ]
    )
