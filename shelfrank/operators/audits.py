"""Data quality checks that count input problems that would otherwise silently distort results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfrank.functions.events import POSITIVE_EVENTS, is_event
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.encoding import id_occurrences
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.schemas import CATEGORIES, EVENTS, PROPERTIES
from shelfrank.sources.parquet import conform_to_schema


def audit_raw_inputs(
    events: DataFrame, properties: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return violation counts per source and rule, with each source's row count. Raise on a schema mismatch."""
    events = conform_to_schema(events, EVENTS, "the event log")
    properties = conform_to_schema(properties, PROPERTIES, "the attribute history")
    categories = conform_to_schema(categories, CATEGORIES, "the category tree")
    return union_all(
        [
            _audit_events(events, properties),
            _audit_properties(properties),
            _audit_categories(categories),
        ]
    )


def _build_audit_report(groups: DataFrame, source: str, **rules: Column) -> DataFrame:
    """Sum each rule's violations over pre-aggregated groups, each representing ``n`` source rows."""

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    findings = (
        struct(lit(rule).alias("rule"), sum_or_zero(expr).alias("n_found"))
        for rule, expr in rules.items()
    )
    totals = groups.agg(
        array(*findings).alias("findings"), sum_or_zero(col("n")).alias("n_rows")
    )
    return totals.select(lit(source).alias("source"), inline("findings"), "n_rows")


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("n"))


def _null_rules(*columns: str) -> dict[str, Column]:
    return {f"null_{name}": _row_count_if(col(name).isNull()) for name in columns}


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("n"))


def _audit_events(events: DataFrame, properties: DataFrame) -> DataFrame:
    known_items = properties.select("itemid").distinct().withColumn("listed", lit(True))
    return _build_audit_report(
        skew_join(
            _count_identical_rows(events),
            known_items,
            ["itemid"],
            "left",
            origin=events,
        ),
        "events",
        **_null_rules("timestamp", "visitorid", "itemid"),
        unknown_event=_row_count_if(
            col("event").isNull() | ~is_event(*POSITIVE_EVENTS)
        ),
        repeated_row=col("n") - 1,
        unlisted_item=_row_count_if(col("itemid").isNotNull() & col("listed").isNull()),
    )


def _audit_properties(properties: DataFrame) -> DataFrame:
    versions = (
        _count_identical_rows(properties)
        .groupBy("timestamp", "itemid", "property")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_distinct"),
            count("value").alias("n_values"),
        )
    )
    has_complete_key = (
        col("timestamp").isNotNull()
        & col("itemid").isNotNull()
        & col("property").isNotNull()
    )
    return _build_audit_report(
        versions,
        "properties",
        **_null_rules("timestamp", "itemid", "property"),
        repeated_row=col("n") - col("n_distinct"),
        conflicting_version=(has_complete_key & (col("n_values") > 1)).cast("int"),
    )


def _audit_categories(categories: DataFrame) -> DataFrame:
    known_ids = categories.select(
        col("categoryid").alias("parentid"), lit(True).alias("listed")
    ).distinct()
    parents = skew_join(
        categories.groupBy("parentid").agg(count("*").alias("n")),
        known_ids,
        ["parentid"],
        "left",
    )
    is_missing_parent = col("parentid").isNotNull() & col("listed").isNull()
    return _build_audit_report(
        parents, "categories", missing_parent=_row_count_if(is_missing_parent)
    )


def audit_id_coverage(
    interactions: DataFrame, model: Embeddings, candidates: DataFrame
) -> DataFrame:
    """Report id overlap across the event log, model and candidate lists. Low overlap indicates mismatched id spaces."""
    ids_by_source = {
        "log": id_occurrences(interactions),
        "model": model.stacked().select("side", "id"),
        "lists": id_occurrences(candidates),
    }
    id_counts = (
        union_all(
            df.withColumn("origin", lit(name)) for name, df in ids_by_source.items()
        )
        .groupBy("side", "id")
        .agg(*(count_if(col("origin") == name).alias(name) for name in ids_by_source))
    )
    return id_counts.groupBy(
        "side", *((col(name) > 0).alias(f"in_{name}") for name in ids_by_source)
    ).agg(
        count("*").alias("n_ids"),
        F.sum("log").alias("n_events"),
        F.sum("lists").alias("n_candidates"),
    )
