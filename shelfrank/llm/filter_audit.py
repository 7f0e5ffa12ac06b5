"""Measure what each filter in a cleaning pipeline removes under every possible filter order.

The text is scanned once to compute a bitmask of the filters each document fails. Documents with the same mask have
the same outcome in any order, so they are pre-aggregated into at most ``2 ** n`` groups per corpus partition for n
filters. Step counts for all orders are computed per group, then summed element-wise per partition. Only built-in
Spark functions are used, and no text is shuffled.
"""

import json
from collections.abc import Callable, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    bit_count,
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    from_json,
    getbit,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from shelfrank.llm.documents import clean_text_column
from shelfrank.operators.joins import skew_join, quoted
from shelfrank.sources.scratch import materialize

# The orders are broadcast as a literal in the query plan. Six filters give 720 orders, or 4,320 steps per group.
MAX_FILTERS = 6
COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)


class Filter(NamedTuple):
    """A document filter. ``fails`` takes the text, its words, and whether a smaller id has identical text."""

    letter: str
    fails: Callable[[Column, Column, Column], Column]


def min_words_filter(letter: str, min_words: int) -> Filter:
    return Filter(letter, lambda text, words, is_duplicate: size(words) < min_words)


def repetition_filter(letter: str, min_distinct_percent: int) -> Filter:
    def is_repetitive(text: Column, words: Column, is_duplicate: Column) -> Column:
        return _scale_count(100, size(array_distinct(words))) < _scale_count(
            min_distinct_percent, size(words)
        )

    return Filter(letter, is_repetitive)


def shouting(letter: str, max_uppercase_percent: int) -> Filter:
    def exceeds_uppercase_limit(
        text: Column, words: Column, is_duplicate: Column
    ) -> Column:
        return _scale_count(100, regexp_count(text, lit("[A-Z]"))) > _scale_count(
            max_uppercase_percent, length(text)
        )

    return Filter(letter, exceeds_uppercase_limit)


def regex_filter(letter: str, pattern: str) -> Filter:
    return Filter(letter, lambda text, words, is_duplicate: text.rlike(pattern))


def exact_duplicate_filter(letter: str) -> Filter:
    return Filter(letter, lambda text, words, is_duplicate: is_duplicate)


def _scale_count(factor: int, count: Column) -> Column:
    return factor * count.cast("long")


FILTERS = (
    min_words_filter("A", 100),
    repetition_filter("B", 80),
    shouting("C", 10),
    regex_filter("D", "[#$%&*|]"),
    exact_duplicate_filter("E"),
)


def compute_failure_masks(
    docs: DataFrame, filters: Sequence[Filter] = FILTERS, partition_column: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, ``part``, and a ``mask`` with bit i set if the row fails filter i.

    Null text and partition values are treated as empty, and a null predicate result counts as a pass. Words are split
    on ASCII whitespace. Duplicates are detected by SHA-256 across all partitions. Null ids sort last, and rows with
    the same id are not duplicates of each other. No other columns are read.
    """
    text = col("text")
    prepared_docs = docs.select(
        col("doc_id").cast("long"),
        clean_text_column(quoted(partition_column)).alias("part"),
        clean_text_column().alias("text"),
    )
    prepared_docs = prepared_docs.withColumn(
        "words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    )

    def build_mask(is_duplicate: bool) -> Column:
        failures = (
            doc_filter.fails(text, col("words"), lit(is_duplicate))
            for doc_filter in filters
        )
        return sum(
            (when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures)),
            lit(0),
        )

    # Materialize both possible masks to avoid rereading the text after duplicates are identified.
    mask_columns = build_mask(False).alias("as_first"), build_mask(True).alias(
        "as_copy"
    )
    doc_masks = materialize(
        prepared_docs.select(
            "doc_id", "part", unhex(sha2(text, 256)).alias("digest"), *mask_columns
        )
    )
    duplicate_groups = (
        doc_masks.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    is_duplicate = "first_id IS NOT NULL AND NOT (doc_id <=> first_id)"
    joined = skew_join(
        doc_masks, duplicate_groups, ["digest"], "left", origin=doc_masks
    )
    return joined.selectExpr(
        "doc_id", "part", f"if({is_duplicate}, as_copy, as_first) AS mask"
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter] = FILTERS,
    partition_column: str = "lang",
) -> DataFrame:
    """Return document counts, including zeros, per ``part``, ``filter_order`` and 1-based ``step``.

    * ``kept`` counts documents remaining after the step; ``removed`` counts those dropped by it.
    * ``redundant`` counts failures of the step's filter that were already removed; ``unique_fails`` counts documents
      that fail only this filter.
    * ``good_lost`` and ``toxic_lost`` count the step's removals with ``quality`` or ``toxic`` 1 in any ``labels`` row.
    * ``shapley`` is the total removed by the step's filter across all orders. Dividing it by the number of orders
      gives the filter's Shapley value.

    Documents are evaluated by ``compute_failure_masks``, and each duplicate row is counted. Empty input gives no rows.
    """
    letters = [doc_filter.letter for doc_filter in filters]
    if (
        not 0 < len(filters) <= MAX_FILTERS
        or len(set(letters)) < len(letters)
        or {*map(len, letters)} != {1}
    ):
        raise ValueError(
            f"need 1 to {MAX_FILTERS} filters, each with a letter of its own; got {letters}"
        )
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    labeled_masks = skew_join(
        compute_failure_masks(docs, filters, partition_column),
        doc_labels,
        ["doc_id"],
        "left",
    )
    mask_counts = labeled_masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"),
        count_if("good").alias("n_good"),
        count_if("toxic").alias("n_toxic"),
    )

    orders = list(permutations(range(len(filters))))
    step_counts = mask_counts.select(
        "part",
        flatten(
            transform(_json_literal(orders, "array<array<int>>"), _step_counts)
        ).alias("steps"),
    )
    counts_by_partition = step_counts.groupBy("part").agg(
        collect_list("steps").alias("cells")
    )
    totals = counts_by_partition.select(
        "part", _elementwise_sum(col("cells")).alias("steps")
    )
    with_shapley = totals.withColumn(
        "credits", array(*map(_removed_in_all_orders, range(len(filters))))
    )

    order_names = _json_literal(
        ["".join(letters[bit] for bit in order) for order in orders], "array<string>"
    )
    return with_shapley.select("part", "credits", posexplode("steps")).select(
        "part",
        order_names[expr(f"int(pos div {len(filters)})")].alias("filter_order"),
        (col("pos") % len(filters) + 1).alias("step"),
        *(f"col.{name}" for name in COUNT_COLUMNS),
        col("credits")[col("col.bit")].alias("shapley"),
    )


def _json_literal(value: list, ddl: str) -> Column:
    return from_json(lit(json.dumps(value)), ddl)


def _step_counts(order: Column) -> Column:
    """Return the counts that a (part, mask) group contributes to each step of one filter order."""

    def apply_filter(state: Column, bit: Column) -> Column:
        is_retained = state["alive"]
        fails = getbit("mask", bit) == 1
        metrics = {
            "kept": (is_retained & ~fails, "n"),
            "removed": (is_retained & fails, "n"),
            "redundant": (~is_retained & fails, "n"),
            "unique_fails": (fails & (bit_count("mask") == 1), "n"),
            "good_lost": (is_retained & fails, "n_good"),
            "toxic_lost": (is_retained & fails, "n_toxic"),
        }
        counts = (
            when(condition, col(weight)).otherwise(0).alias(name)
            for name, (condition, weight) in metrics.items()
        )
        steps = array_append(state["steps"], struct(bit.alias("bit"), *counts))
        return struct((is_retained & ~fails).alias("alive"), steps.alias("steps"))

    empty_steps = array().cast(
        f"array<struct<bit: int, {', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>>"
    )
    initial_state = struct(lit(True).alias("alive"), empty_steps.alias("steps"))
    return aggregate(order, initial_state, apply_filter, lambda state: state["steps"])


def _elementwise_sum(step_arrays: Column) -> Column:
    def add_counts(left: Column, right: Column) -> Column:
        return struct(
            left["bit"].alias("bit"),
            *((left[name] + right[name]).alias(name) for name in COUNT_COLUMNS),
        )

    return aggregate(
        F.slice(step_arrays, 2, size(step_arrays)),
        step_arrays[0],
        lambda acc, steps: zip_with(acc, steps, add_counts),
    )


def _removed_in_all_orders(bit: int) -> Column:
    filter_steps = F.filter("steps", lambda step: step["bit"] == bit)
    return aggregate(
        filter_steps, lit(0).cast("long"), lambda total, step: total + step["removed"]
    )
