"""Test that table updates are atomic and idempotent, and that the library only deletes files it created."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfrank.jobs import updates
from shelfrank.plans.registry import QUERIES
from shelfrank.sources import versioned
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.parquet import table_path
from shelfrank.sources.scratch import materialize, create_scratch_folder, scratch_scope
from shelfrank.sources.versioned import VersionedTables
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    read_user_partitioned_files,
    inject_failure,
)


def test_failed_commit_preserves_previous_version(spark, out_dir, monkeypatch):
    VersionedTables(spark, out_dir).replace({"a": spark.range(1), "b": spark.range(2)})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, versioned, "publish_json")
        VersionedTables(spark, out_dir).replace(
            {"a": spark.range(7), "b": spark.range(7)}
        )
    tables = VersionedTables(spark, out_dir)
    assert [tables.read(name).count() for name in "ab"] == [1, 2]
    tables.append({"a": spark.range(2), "b": spark.range(0)})
    assert [tables.read(name).count() for name in "ab"] == [3, 2]


def test_upsert_writes_only_changed_rows_and_rejects_unkeyed_reads(
    spark, odd_dir, out_dir
):
    merged = QUERIES["upsert_item_properties"](spark, odd_dir, out_dir)
    tables = updates.latest_properties_table(spark, out_dir)
    assert_rows_equal(
        tables.read_unmerged("latest", tables.parts[-1:]),
        merged.where("action != 'keep'").drop("action"),
    )
    with pytest.raises(ValueError, match="keyed"):
        VersionedTables(spark, out_dir).read("latest")


def test_concurrent_writer_is_rejected(spark, out_dir):
    first_writer = VersionedTables(spark, out_dir)
    second_writer = VersionedTables(spark, out_dir)
    first_writer.replace({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.replace({"a": spark.range(2)})


def test_compaction_limits_part_count_and_deletes_only_own_parts(spark, out_dir):
    previous_writer = VersionedTables(spark, out_dir)
    previous_writer.append({"a": spark.range(1)})
    tables = VersionedTables(spark, out_dir)
    for row_id in range(1, 12):
        tables.append({"a": spark.range(row_id, row_id + 1)})
    assert_rows_equal(tables.read("a"), spark.range(12))
    assert len(list(Path(out_dir).glob("part-*"))) <= 5
    assert (
        previous_writer.parts[0] not in tables.parts
        and previous_writer.read("a").count() == 1
    )


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
        assert exists_on_disk(inner_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_upsert_item_properties_is_idempotent(spark, odd_dir, out_dir):
    merged = QUERIES["upsert_item_properties"](spark, odd_dir, out_dir).collect()
    for export in ("item_props_b", "item_props_a"):
        rerun_df = updates.upsert_item_properties(
            spark, table_path(odd_dir, export), out_dir
        )
        assert_rows_equal(rerun_df, [(*row[:-1], "keep") for row in merged])


def test_merge_item_stats_skips_already_processed_files(spark, odd_dir, out_dir):
    merged = QUERIES["merge_item_stats"](spark, odd_dir, out_dir).collect()
    assert any(row.new_views for row in merged)
    rerun_df = updates.merge_item_stats(
        spark, table_path(odd_dir, "event_files"), out_dir
    )
    assert_rows_equal(rerun_df, [(*row[:-2], 0, 0) for row in merged])


def test_append_codes_is_idempotent(spark, odd_dir, out_dir):
    extended = QUERIES["extend_id_encoders"](spark, odd_dir, out_dir).collect()
    assert_rows_equal(
        updates.append_codes(Inputs(spark, odd_dir).splits.valid, "valid", out_dir),
        extended,
    )


def test_refresh_candidates_is_idempotent(spark, odd_dir, out_dir, configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        refreshed = QUERIES["refresh_candidates"](spark, odd_dir, out_dir).collect()
        rerun_df = updates.refresh_candidates(
            spark, odd_dir, table_path(odd_dir, "visitor_events"), out_dir
        )
    assert_rows_equal(rerun_df, refreshed)
    assert {row.refreshed for row in refreshed} == {True, False}
    assert (
        len(
            read_user_partitioned_files(
                Path(out_dir, VersionedTables(spark, out_dir).parts[0])
            )
        )
        > 1
    )
