"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.plans import streams, streams_sql
from shelfrank.sources import versioned
from shelfrank.sources.parquet import table_path
from shelfrank.sources.versioned import VersionedTables
from shelfrank.streaming.jobs import USER_STATS, stream_user_stats
from shelfrank.streaming.runner import TriggerConfig
from tests.helpers import assert_matches_sql, inject_failure

STREAMED_TABLES = {
    "stream_event_files": ["event_files"],
    "stream_user_stats": ["visitor_events"],
    "stream_item_windows": ["visitor_events"],
    "stream_latest_properties": ["item_props_a", "item_props_b"],
    "stream_candidate_labels": ["visitor_events"],
    "stream_rerank": ["candidate_lists"],
    "stream_daily_hit_rate": ["visitor_events"],
}


class StreamSimulator:
    """A copy of a data directory where selected tables start empty and receive their rows in randomized chunks."""

    N_PIECES = 3

    def __init__(self, source_dir: str, folder: Path, tables: list[str]):
        shutil.copytree(
            source_dir,
            folder,
            ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in tables)),
        )
        self.folder = str(folder)
        self._tables = {
            name: pq.read_table(table_path(source_dir, name)) for name in tables
        }
        for name in tables:
            Path(table_path(self.folder, name)).mkdir()

    def deliver(self, chunk_idx: int) -> None:
        for name, table in self._tables.items():
            row_indices = np.random.default_rng(0).permutation(len(table))[
                chunk_idx :: self.N_PIECES
            ]
            pq.write_table(
                table.take(row_indices),
                Path(table_path(self.folder, name), f"{chunk_idx}.parquet"),
            )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_input_is_processed_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, out_dir, monkeypatch, name
):
    simulator = StreamSimulator(odd_dir, tmp_path / "feed", STREAMED_TABLES[name])
    run_stream = getattr(streams, name)
    # Fail once after a batch is committed but before it is checkpointed, and once just before the commit.
    for chunk_idx, failure_point in enumerate(
        [(VersionedTables, "_remove_own_parts"), (versioned, "publish_json")]
    ):
        simulator.deliver(chunk_idx)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            inject_failure(patch, *failure_point)
            run_stream(spark, simulator.folder, out_dir)
    simulator.deliver(2)
    assert_matches_sql(
        run_stream(spark, simulator.folder, out_dir),
        getattr(streams_sql, f"{name.upper()}_SQL"),
        odd_dir,
    )


def test_stream_starts_empty_and_processes_one_file_per_batch(
    spark, odd_dir, tmp_path, out_dir
):
    simulator = StreamSimulator(odd_dir, tmp_path / "feed", ["visitor_events"])
    events_path = table_path(simulator.folder, "visitor_events")
    assert stream_user_stats(spark, events_path, out_dir).isEmpty()
    for chunk_idx in range(StreamSimulator.N_PIECES):
        simulator.deliver(chunk_idx)
    stream_user_stats(spark, events_path, out_dir, TriggerConfig(files_per_batch=1))
    assert VersionedTables(spark, out_dir).version.note == {
        "batch": StreamSimulator.N_PIECES - 1
    }
    assert_matches_sql(
        USER_STATS.read(spark, out_dir), streams_sql.STREAM_USER_STATS_SQL, odd_dir
    )
