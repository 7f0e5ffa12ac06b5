import random
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql.functions import col, least, lit

from shelfrank import limits
from shelfrank.operators.ordering import (
    BEFORE,
    as_of_join,
    max_agg,
    with_duplicate_index,
    number_rows,
    with_running_aggregates,
    top_k_per_group,
    sum_agg,
)
from shelfrank.operators.quantiles import OrderStatistics
from tests.helpers import assert_rows_equal, max_partition_size


def make_skewed_rows(n_rows=900):
    """Return (group, position, amount) rows with about a third in one hot group, plus a null group and null amounts."""
    rng = random.Random(3)
    groups = [None, *"abcdefghijklmnopqrs", *["hot"] * 10]
    return [
        (rng.choice(groups), position, rng.choice([None, 1, 5]))
        for position in rng.sample(range(9999), n_rows)
    ]


def test_running_aggregates_match_python_reference(table, either_size):
    rows, expected = make_skewed_rows(), []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        prior_amounts = []
        for row in group_rows:
            expected.append(
                (
                    *row,
                    sum(prior_amounts) if prior_amounts else None,
                    max(prior_amounts, default=None),
                )
            )
            prior_amounts += [] if row[2] is None else [row[2]]
    aggregates = {"sum": sum_agg(col("amount")), "top": max_agg(col("amount"))}
    assert_rows_equal(
        with_running_aggregates(
            table(rows, "g string, place int, amount int"),
            ["g"],
            ["place"],
            BEFORE,
            **aggregates,
        ),
        expected,
    )


def test_group_of_duplicate_rows_is_spread_across_partitions(table, as_if_large):
    with as_if_large():
        numbered = number_rows(
            table([(1, 1)] * 800, "g int, place int"), ["g"], ["place"], "number"
        )
        assert sorted(row.number for row in numbered.collect()) == list(range(800))
        assert max_partition_size(numbered) < 300


def test_plan_size_is_bounded_with_many_slices_and_unused_row_numbers(
    spark, configured
):
    with configured({"spark.sql.shuffle.partitions": 4_000, limits.SLICE_ROWS.key: 1}):
        numbered = number_rows(spark.range(4_000), [], ["id"], "number")
        assert (
            len(numbered.select("id")._jdf.queryExecution().optimizedPlan().toString())
            < 10_000_000
        )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 50])
def test_global_row_numbers_have_no_gaps(spark, n_rows):
    numbered = number_rows(spark.range(n_rows), [], [-col("id")], "number", start=1)
    assert_rows_equal(numbered, [(key, n_rows - key) for key in range(n_rows)])


@pytest.mark.parametrize("trim_limit", [1_000, -1])
def test_top_k_with_and_without_window_group_limit(
    table, configured, as_if_large, trim_limit
):
    df = table([(position % 2, position) for position in range(40)], "g int, place int")
    with configured(
        {"spark.sql.optimizer.windowGroupLimitThreshold": trim_limit}
    ), as_if_large():
        assert_rows_equal(
            top_k_per_group(df, ["g"], ["place"], 2),
            [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)],
        )


def test_duplicate_index_starts_at_zero(table, either_size):
    rows = [(1, None)] * 23 + [(1, 2)] * 5 + [(2, 2)]
    expected = [
        (*row, index) for row, count in Counter(rows).items() for index in range(count)
    ]
    assert_rows_equal(with_duplicate_index(table(rows, "a int, b int")), expected)


@pytest.mark.parametrize(("inclusive", "at_ten"), [(True, 3), (False, 1)])
def test_as_of_join_matches_equal_timestamps_only_when_inclusive(
    table, either_size, inclusive, at_ten
):
    probes = table([(1, 4), *[(1, 10)] * 20, (1, 11), (2, 10)], "k int, timestamp long")
    changes = table(
        [(1, 5, 1), (1, 10, 2), (3, 1, 9)], "k int, timestamp long, amount int"
    )
    joined_df = as_of_join(
        probes, changes, "k", inclusive=inclusive, so_far=sum_agg(col("amount"))
    )
    assert_rows_equal(
        joined_df, [(1, 4, None), *[(1, 10, at_ten)] * 20, (1, 11, 3), (2, 10, None)]
    )


@pytest.mark.parametrize("span_bits", [10, 43, 64])
def test_order_statistics_cover_full_int64_range(table, span_bits):
    values = sorted([-(2**63), -1, -1, 0, 1, 2**40, 2**40 + 1, 2**63 - 1])
    order_stats = OrderStatistics(
        table([(value,) for value in [None, *values]], "v long"), col("v"), span_bits
    )
    assert order_stats.at(range(order_stats.count)) == dict(enumerate(values))


@pytest.mark.parametrize("span_bits", [16, 64])
def test_quantiles_of_dense_values_are_exact_despite_wrong_span_hint(spark, span_bits):
    values = spark.range(300_000).select(least("id", lit(200_000)).alias("v"))
    quantiles = OrderStatistics(values, col("v"), span_bits).quantiles(
        [Fraction(1, 2), Fraction(9, 10)]
    )
    assert quantiles == [Fraction(299_999, 2), 200_000]
