import pytest

from shelfrank import limits
from shelfrank.plans.retrieval import covisit_candidates
from shelfrank.plans.retrieval_sql import COVISIT_CANDIDATES_SQL
from shelfrank.sources import parquet
from tests.helpers import (
    assert_matches_sql,
    read_user_partitioned_files,
    shuffled_columns,
    inject_failure,
)


def test_scored_candidates_are_written_without_shuffle(
    spark, odd_dir, out_dir, monkeypatch
):
    shuffled = []
    inject_failure(
        monkeypatch,
        parquet,
        "write_table",
        lambda df, _path: shuffled.append(shuffled_columns(df)),
    )
    assert_matches_sql(
        covisit_candidates(spark, odd_dir, out_dir), COVISIT_CANDIDATES_SQL, odd_dir
    )
    assert (
        len(shuffled) == 1
        and "user_id" in shuffled[0]
        and not {"sum", "score", "rank"} & shuffled[0]
    )


@pytest.mark.parametrize("max_trimmed", [10, 1_000])
def test_each_user_is_written_to_one_file_regardless_of_history_length(
    spark, odd_dir, out_dir, configured, max_trimmed
):
    settings = {
        limits.LIST_ROWS.key: 6,
        limits.SLICE_ROWS.key: 20,
        limits.BLOCK_ROWS.key: 400,
    }
    settings["spark.sql.adaptive.coalescePartitions.enabled"] = False
    with configured(
        {**settings, "spark.sql.optimizer.windowGroupLimitThreshold": max_trimmed}
    ):
        assert_matches_sql(
            covisit_candidates(spark, odd_dir, out_dir), COVISIT_CANDIDATES_SQL, odd_dir
        )
    assert (
        len(read_user_partitioned_files(parquet.table_path(out_dir, "candidates"))) > 1
    )
