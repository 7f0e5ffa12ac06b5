"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfrank.limits import SLICE_ROWS
from shelfrank.schemas import ITEM, USER

MAX_SALTED_KEYS = 256
N_SALTS = 1_024
# Types of the id and time columns that are hashed to spread a hot key's rows across salts.
_SALT_TYPES = ("bigint", "int", "timestamp", "timestamp_ntz", "date")

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with one or a few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise skew is handled in two ways:

    * If ``origin``, the materialized source of the facts, is given, its hot keys are detected by sampling and
      salted: their fact rows are spread over many partitions, and their dimension rows replicated to each.
    * Adaptive query execution splits any partition that is still oversized. It only does so if both sides come
      straight from a shuffle and no later step reuses the partitioning, so an aggregated dimension or a
      downstream ``groupBy`` would silently disable it. The extra join column guards against both cases.
    """
    _require_equal_types(facts, dimension, keys)
    fact_join_key = dimension_join_key = key_hash = xxhash64(*keys)
    if (
        origin is not None
        and not _is_broadcastable(dimension)
        and (hot_keys := _find_hot_keys(origin, keys))
    ):
        n_salts = when(key_hash.isin(hot_keys), N_SALTS).otherwise(1)
        salt_columns = [
            name
            for name, dtype in origin.dtypes
            if dtype in _SALT_TYPES and name in facts.columns
        ]
        row_hash = xxhash64(*keys, *salt_columns)
        fact_join_key = key_hash.bitwiseXOR(pmod(row_hash, n_salts))
        dimension = dimension.withColumn(
            "_route", explode(sequence(lit(0), n_salts - 1))
        )
        dimension_join_key = key_hash.bitwiseXOR(col("_route"))
    keyed_dimension = dimension.withColumn("_route", dimension_join_key)
    joined = facts.withColumn("_route", fact_join_key).join(
        keyed_dimension, [*keys, "_route"], how
    )
    dimension_columns = [
        name for name in joined.columns if name not in (*facts.columns, "_route")
    ]
    return joined.select(*map(quoted, facts.columns + dimension_columns))


def join_users_and_items(
    facts: DataFrame, users: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized fact table to the user and item dimensions."""
    with_users = skew_join(facts, users, [USER.id], how, origin=facts)
    return skew_join(with_users, items, [ITEM.id], how, origin=facts)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark parses it as one identifier even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def _is_broadcastable(dimension: DataFrame) -> bool:
    """Return whether the planner's size estimate for the table is within the auto-broadcast threshold."""
    threshold = (
        dimension.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys exceeding ``SLICE_ROWS`` rows. Results are cached to avoid resampling."""
    cache = _hot_key_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        oversized_groups = estimate_group_sizes(df, keys).where(
            col("size") > SLICE_ROWS.of(df.sparkSession)
        )
        top_keys = (
            oversized_groups.orderBy(desc("size"))
            .select(xxhash64(*keys))
            .head(MAX_SALTED_KEYS)
        )
        cache[tuple(keys)] = [key_hash for (key_hash,) in top_keys]
    return cache[tuple(keys)]


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each group's ``size`` from a sample just large enough to detect groups exceeding ``SLICE_ROWS``."""
    fraction = min(1.0, 256 / SLICE_ROWS.of(df.sparkSession))
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("size"))
    )


def _require_equal_types(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if join key types differ, since equal values would hash differently and silently fail to match."""
    for key in keys:
        left = facts.schema[key].dataType
        right = dimension.schema[key].dataType
        if left != right:
            raise TypeError(
                f"join key {key} is {left.simpleString()} on one side, {right.simpleString()} on the other"
            )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def fill_missing_groups(
    report: DataFrame,
    key: str,
    expected_values: Sequence,
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one report row per expected value of ``key``, with ``count_columns`` set to 0 for empty groups."""
    key_type = report.schema[key].dataType.simpleString()
    expected_keys = explode(
        lit(list(expected_values)).cast(f"array<{key_type}>")
    ).alias(key)
    filled = (
        report.sparkSession.range(0, 1, 1, 1)
        .select(expected_keys)
        .join(report, key, "left")
    )
    return filled.fillna(0, list(count_columns)) if count_columns else filled
