import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import expr, lit

from shelfrank.limits import BLOCK_ROWS
from shelfrank.llm.key_sieve import DuplicateKeyFinder, make_entry_dtype
from tests.helpers import assert_rows_equal, max_partition_size


def make_key_sieve(df):
    dtype = make_entry_dtype(id=np.int64)

    def extract_entries(batch):
        entries = np.array(
            [*zip(*(batch[name].to_pylist() for name in dtype.names), strict=True)],
            dtype,
        )
        return np.array_split(entries, 10)

    return DuplicateKeyFinder(df, ["id"], extract_entries, dtype, df.count())


def test_classifies_entries_by_total_key_weight(table, either_size):
    rng, weight_by_key = random.Random(0), Counter()
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(1_500)),
    ]
    rows = [(rng.choice(keys), rng.randint(0, 1), row_id) for row_id in range(4_000)]
    for key, weight, _ in rows:
        weight_by_key[key] += weight
    finder = make_key_sieve(
        table(rows, "key long, weight int, id long").repartition(5, "id")
    )
    assert_rows_equal(
        finder.repeated(),
        [(key, row_id) for key, _, row_id in rows if weight_by_key[key] >= 2],
    )
    assert_rows_equal(
        finder.lone(),
        [(key, row_id) for key, _, row_id in rows if weight_by_key[key] < 2],
    )


def test_handles_bucket_spanning_multiple_arrow_batches(spark, configured):
    df = spark.range(0, 900, 1, 6).selectExpr("id % 600 AS key", "1 AS weight", "id")
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_rows_equal(make_key_sieve(df).lone().select("id"), zip(range(300, 600)))


def test_hot_key_does_not_skew_partitions(spark, configured):
    df = spark.range(0, 6_000, 1, 4).select(
        expr("if(id % 9 = 0, id, 7) AS key"), lit(1).alias("weight"), "id"
    )
    with configured(
        {BLOCK_ROWS.key: 640, "spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        duplicates_df = make_key_sieve(df).repeated()
        assert (
            duplicates_df.count() == 5_333 and max_partition_size(duplicates_df) < 2_000
        )
