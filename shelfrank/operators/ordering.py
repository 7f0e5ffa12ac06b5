"""Skew-resistant ranks, running aggregates and as-of joins that spread large groups across tasks.

A plain window sorts each group in a single task. Here the group sizes are estimated first. If one is too
large, the rows are range-partitioned into slices at sampled sort keys; each slice runs its own window and then
merges in the aggregate of the group's preceding slices. Sampling only affects load balancing, never results.

Sort orders are lists of ascending expressions; negate a number to sort it descending.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from shelfrank.limits import SLICE_ROWS, ceil_div, shuffle_partitions, task_slots
from shelfrank.operators.joins import estimate_group_sizes, quoted, union_all
from shelfrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Window frames for running aggregates: THROUGH includes the current row, BEFORE excludes it.
THROUGH = (Window.unboundedPreceding, Window.currentRow)
BEFORE = (Window.unboundedPreceding, -1)

MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 100
# Keep periods small relative to a task so that one extra period barely affects load balance.
_PERIODS_PER_TASK = 8
_SAMPLES_PER_PERIOD = 32


class MergeableAggregate(NamedTuple):
    """An aggregate that supports partial aggregation: ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_agg(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum, operator.add)


def max_agg(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def min_agg(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def score_desc_order(score: str, tie_breaker: str = "item_id") -> SortOrder:
    """Return the sort order used for all ranked lists: score descending, then id ascending."""
    return [-col(score), col(tie_breaker)]


def with_running_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    frame: tuple[int, int] = THROUGH,
    origin: DataFrame | None = None,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the window ``frame`` within each group; null for an empty frame.

    If ``rows`` is expensive to compute, pass its materialized source as ``origin`` to estimate group sizes from.
    """
    if group_keys and not _has_hot_group(
        rows if origin is None else origin, group_keys
    ):
        window = Window.partitionBy(*group_keys).orderBy(*order).rowsBetween(*frame)
        return rows.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )

    # A materialized row id lets exact duplicates be split across slices, deterministically across retries.
    materialized = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    order = [*order, "_row"]
    sliced, n_slices = _with_slices(materialized, group_keys, order)
    slice_keys = [*group_keys, "_slice"]

    # Each boundary splits at most one group, and unsplit groups share one row: at most 2 * MAX_SLICES + 1 rows.
    partial_key = struct(
        *(when(col("_cut"), col(name)).alias(name) for name in slice_keys)
    )
    partials = sliced.groupBy("_cut", partial_key.alias("_piece")).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    group_window = Window.partitionBy(
        "_cut", *(col("_piece")[name] for name in group_keys)
    )
    prefix_window = group_window.orderBy("_piece._slice").rowsBetween(*BEFORE)
    prefix_columns = (
        agg.aggregate(col(name)).over(prefix_window).alias(name)
        for name, agg in aggs.items()
    )
    prefix_totals = partials.select("_piece", struct(*prefix_columns).alias("_carried"))

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(*frame)
    local_totals = struct(
        *(
            agg.aggregate(agg.value).over(slice_window).alias(name)
            for name, agg in aggs.items()
        )
    )
    merged = {
        name: _merge(agg, col("_carried")[name], col("_own")[name])
        for name, agg in aggs.items()
    }
    return (
        sliced.repartitionById(n_slices, "_slice")
        .withColumns({"_own": local_totals, "_piece": struct(*slice_keys)})
        .join(broadcast(prefix_totals), "_piece", "left")
        .withColumns(merged)
        .drop("_piece", "_slice", "_cut", "_row", "_own", "_carried")
    )


def _merge(agg: MergeableAggregate, prefix: Column, local: Column) -> Column:
    return coalesce(agg.merge(prefix, local), prefix, local)


def _has_hot_group(rows: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether any group's estimated size exceeds both ``SLICE_ROWS`` and half an average shuffle partition."""
    spark = rows.sparkSession
    max_size, n_rows = (
        estimate_group_sizes(rows, group_keys).agg(F.max("size"), F.sum("size")).first()
    )
    return bool(max_size) and max_size > max(
        SLICE_ROWS.of(spark), n_rows / shuffle_partitions(spark) / 2
    )


def _with_slices(
    rows: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> tuple[DataFrame, int]:
    """Add each row's ``_slice`` and a ``_cut`` flag for groups split at its boundaries; also return the slice count."""
    columns = (
        col(column) if isinstance(column, str) else column
        for column in [*group_keys, *order]
    )
    keyed = rows.withColumn(
        "_key", struct(*(column.alias(f"k{i}") for i, column in enumerate(columns)))
    )
    boundaries, n_boundaries = _sample_boundaries(keyed.select("_key"))

    # A binary search, unrolled so that it is compiled with the rest of the stage.
    slice_id = col("_slice")
    keyed = keyed.withColumn("_slice", lit(0))
    for bit in reversed(range(max(n_boundaries.bit_length(), 1))):
        is_past_boundary = get(boundaries, slice_id + (2**bit - 1)) < col("_key")
        keyed = keyed.withColumn(
            "_slice", slice_id + when(is_past_boundary, 2**bit).otherwise(0)
        )

    def is_same_group(boundary: Column) -> Column:
        matches = (
            boundary[f"k{i}"].eqNullSafe(col(name)) for i, name in enumerate(group_keys)
        )
        return reduce(operator.and_, matches, boundary.isNotNull())

    is_split = is_same_group(get(boundaries, slice_id - 1)) | is_same_group(
        get(boundaries, slice_id)
    )
    return keyed.withColumn("_cut", is_split).drop("_key"), n_boundaries + 1


def _sample_boundaries(keys: DataFrame) -> tuple[Column, int]:
    """Sample evenly spaced sort keys as slice boundaries. Return a constant sorted array and its length."""
    spark = keys.sparkSession
    n_rows = max(keys.count(), 1)
    n_slices = min(ceil_div(n_rows, SLICE_ROWS.of(spark)), shuffle_partitions(spark))
    n_slices = min(max(n_slices, task_slots(spark)), MAX_SLICES)
    n_samples = min(n_rows, n_slices * _SAMPLES_PER_SLICE)
    stride = ceil_div(n_samples, n_slices)
    sample = sort_array(collect_list("_key"))
    boundaries = F.slice(
        F.filter(sample, lambda _, index: index % stride == stride - 1), 1, n_slices - 1
    )
    boundaries_json, n_boundaries = (
        keys.sample(n_samples / n_rows, seed=0)
        .agg(to_json(boundaries), size(boundaries))
        .first()
    )
    return (
        sort_array(
            from_json(lit(boundaries_json), ArrayType(keys.schema["_key"].dataType))
        ),
        n_boundaries,
    )


def with_running_aggregates_by_time(
    rows: DataFrame,
    key: str,
    order: SortOrder,
    frame: tuple[int, int] = THROUGH,
    origin: DataFrame | None = None,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add running aggregates per key to a log that is cheap to scan. ``order`` must start with ``timestamp``.

    Hot keys are split into periods at sampled timestamps. A row's period is derived from its own values, so the log
    need not be materialized, and only the hot keys' rows are aggregated twice. Keys must not be null.
    """
    hot_keys = _sample_period_boundaries(rows if origin is None else origin, key)
    hot_keys_arrow = hot_keys.toArrow()
    if any(hot_keys_arrow["_is_crowded"].to_pylist()):
        # Time boundaries cannot split rows that share a timestamp, so fall back to materialized row ids.
        return with_running_aggregates(rows, [key], order, frame, origin, **aggs)
    # The sample shows that no group will need slicing, so the calls below pass an empty origin to bypass skew detection.
    if not hot_keys_arrow.num_rows:
        return with_running_aggregates(rows, [key], order, frame, rows.limit(0), **aggs)

    spark = rows.sparkSession
    period_starts = spark.createDataFrame(hot_keys_arrow, hot_keys.schema).select(
        col(key).cast(rows.schema[key].dataType), "_starts"
    )
    with_periods = rows.join(broadcast(period_starts), key, "left").withColumn(
        "_period", lit(0)
    )
    # Binary search over each hot key's period starts. Other keys have none and stay in a single period.
    for bit in reversed(range(max(map(len, hot_keys_arrow["_starts"])).bit_length())):
        has_started = get("_starts", col("_period") + (2**bit - 1)) <= col("timestamp")
        with_periods = with_periods.withColumn(
            "_period", col("_period") + when(has_started, 2**bit).otherwise(0)
        )
    # Assign periods to partitions round-robin, starting at the key's hash partition.
    n_tasks = max(shuffle_partitions(spark), task_slots(spark))
    base_partition = pmod(F.hash(key), lit(n_tasks))
    with_periods = with_periods.withColumn("_period", base_partition + col("_period"))

    period_keys = [key, "_period"]
    has_value = reduce(operator.or_, (agg.value.isNotNull() for agg in aggs.values()))
    hot_values = with_periods.where(col("_starts").isNotNull() & has_value).select(
        *period_keys, *(agg.value.alias(name) for name, agg in aggs.items())
    )
    # List every period so that those without values still receive the aggregate of preceding periods.
    all_periods = period_starts.select(
        key,
        explode(sequence(base_partition, base_partition + size("_starts"))).alias(
            "_period"
        ),
    )
    agg_exprs = {name: agg.aggregate(col(name)) for name, agg in aggs.items()}
    partials = (
        union_all([hot_values, all_periods])
        .groupBy(*period_keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    prefix_window = Window.partitionBy(key).orderBy("_period").rowsBetween(*BEFORE)
    prefix_totals = partials.select(
        *period_keys,
        *(
            expr.over(prefix_window).alias(f"_carried_{name}")
            for name, expr in agg_exprs.items()
        ),
    )

    repartitioned = with_periods.drop("_starts").repartitionById(n_tasks, "_period")
    local_totals = with_running_aggregates(
        repartitioned, period_keys, order, frame, repartitioned.limit(0), **aggs
    )
    merged = {
        name: _merge(agg, col(f"_carried_{name}"), col(name))
        for name, agg in aggs.items()
    }
    columns = [*rows.columns, *(name for name in aggs if name not in rows.columns)]
    return (
        local_totals.join(broadcast(prefix_totals), period_keys, "left")
        .withColumns(merged)
        .select(*map(quoted, columns))
    )


def _sample_period_boundaries(log: DataFrame, key: str) -> DataFrame:
    """Return each hot key with its sorted period start times and whether a single timestamp fills a period.

    Hot keys are defined as in ``_has_hot_group``. There are only a few starts per shuffle partition, regardless of log size.
    """
    slice_rows = SLICE_ROWS.of(log.sparkSession)
    n_tasks = min(shuffle_partitions(log.sparkSession), MAX_SLICES)
    fraction = min(1.0, _PERIODS_PER_TASK * _SAMPLES_PER_PERIOD / slice_rows)
    sample = (
        log.select(key, "timestamp")
        .where(col(key).isNotNull())
        .sample(fraction, seed=0)
        .repartition(key)
    )
    samples_per_slice = lit(slice_rows * fraction)
    samples_per_task = sample.agg(count("timestamp") / n_tasks).scalar()
    time_window = Window.partitionBy(key).orderBy("timestamp")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = sample.select(
        "*",
        count("*").over(full_window).alias("_size"),
        row_number().over(time_window).alias("_place"),
    )
    is_hot = col("_size") > greatest(samples_per_slice, samples_per_task / 2)
    is_start = (
        col("_place")
        % ceil(greatest(samples_per_slice, samples_per_task) / _PERIODS_PER_TASK)
        == 0
    )
    start_times = collect_set("timestamp")
    starts_by_key = numbered.where(is_hot & is_start).groupBy(key)
    return starts_by_key.agg(
        sort_array(start_times).alias("_starts"),
        (size(start_times) < count("*")).alias("_is_crowded"),
    )


def number_rows(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add consecutive 64-bit row numbers within each group, or globally if ``group_keys`` is empty."""
    return with_running_aggregates(
        rows, group_keys, order, **{name: sum_agg(lit(1))}
    ).withColumn(name, col(name) + (start - 1))


def rank_rows(
    rows: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``rank`` within each group."""
    return number_rows(rows, group_keys, order, "rank", start=1).withColumn(
        "rank", col("rank").cast("int")
    )


def top_k_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    k: int,
    together: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    For a small ``k`` Spark applies the group limit before the shuffle, so a hot group needs no slicing.
    Set ``together`` to co-locate each group's output in one partition even for a large ``k``.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        )
    else:
        ranked = rank_rows(rows, group_keys, order)
        ranked = ranked.repartition(*group_keys) if together else ranked
    return ranked.where(col("rank") <= k)


def with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a 0-based index among duplicate rows that gives every row a deterministic identity."""
    chunk_size = SLICE_ROWS.of(rows.sparkSession)
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", explode(F.expr(f"sequence(0L, _copies - 1, {chunk_size})"))
    )
    rebalanced = chunks.where(f"_copies <= {chunk_size}").unionByName(
        chunks.where(f"_copies > {chunk_size}").repartition(
            task_slots(rows.sparkSession), *rows.columns, "_first"
        )
    )
    duplicate_indices = F.expr(
        f"sequence(_first, least(_first + {chunk_size}, _copies) - 1)"
    )
    return rebalanced.select(*rows.columns, explode(duplicate_indices).alias("copy"))


def as_of_join(
    probes: DataFrame,
    changes: DataFrame,
    key: str,
    *,
    inclusive: bool,
    origin: DataFrame | None = None,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """For each probe row, aggregate the changes with the same key up to the probe's ``timestamp``.

    Probes and changes are unioned into one sorted timeline, so cost scales with the sum of their sizes, not the product.
    ``inclusive`` controls whether changes at exactly the probe's timestamp count. Keys and timestamps must not be null.
    """
    value_columns = (agg.value.alias(name) for name, agg in aggs.items())
    timeline = union_all(
        [
            probes.withColumn("_probe", lit(True)),
            changes.select(
                key, "timestamp", *value_columns, lit(False).alias("_probe")
            ),
        ]
    )
    order = ["timestamp", col("_probe") if inclusive else ~col("_probe")]
    timeline_aggs = {name: agg._replace(value=col(name)) for name, agg in aggs.items()}
    aggregated = with_running_aggregates_by_time(
        timeline, key, order, origin=origin, **timeline_aggs
    )
    return aggregated.where("_probe").select(*probes.columns, *aggs)
