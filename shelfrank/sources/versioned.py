"""Versioned Parquet tables with atomic multi-table commits.

Each commit writes a new part folder, then publishes a small version manifest that lists the current
parts. An interrupted write leaves an orphaned folder that no manifest references and readers never see.
Concurrent writers to the same folder are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.session import run_in_parallel
from shelfrank.sources.filesystem import (
    ManagedFolder,
    join,
    find_last_match,
    publish_json,
    read_json,
    total_bytes,
)
from shelfrank.sources.parquet import write_table

LARGE_PART_BYTES = 2**30

MergeFunction = Callable[[DataFrame], DataFrame]


class Version(NamedTuple):
    number: int
    part_bytes: dict[str, int]
    schemas: dict[str, dict]
    keyed: list[str]
    note: dict


class VersionedTables:
    """A set of tables stored in one folder and versioned together.

    Tables listed in ``merges`` are keyed, so appends act as upserts. Each table's merge function reduces any mix
    of old and new rows to the current records, and is applied on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merges: Mapping[str, MergeFunction] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._merges = merges or {}
        self._own_parts: list[ManagedFolder] = []
        latest_manifest = find_last_match(spark, join(path, "_versions", "*.json"))
        self.version = (
            Version(**read_json(spark, latest_manifest))
            if latest_manifest
            else Version(0, {}, {}, [], {})
        )

    @property
    def parts(self) -> list[str]:
        """The part folders of the current version, oldest first. Empty before the first commit."""
        return list(self.version.part_bytes)

    def read(self, table_name: str) -> DataFrame:
        if table_name in self.version.keyed and table_name not in self._merges:
            raise ValueError(
                f"{table_name!r} in {self.path} is keyed and must be read with its merge function"
            )
        df = self.read_unmerged(table_name)
        return (
            self._merges[table_name](df)
            if table_name in self._merges and len(self.parts) > 1
            else df
        )

    def read_unmerged(
        self, table_name: str, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the stored rows without merging. Keyed tables may include superseded rows."""
        if table_name not in self.version.schemas:
            raise FileNotFoundError(
                f"{self.path} holds no published table {table_name!r}"
            )
        paths = [join(self.path, part, table_name) for part in parts or self.parts]
        return self.spark.read.schema(
            StructType.fromJson(self.version.schemas[table_name])
        ).parquet(*paths)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        self._commit(tables, keep=[])

    def append(self, tables: Mapping[str, DataFrame], note: dict | None = None) -> None:
        """Append rows, compacting them with a part and all newer parts once the newer ones total half its size.

        This keeps the part count and write amplification logarithmic. If no table is keyed, large parts
        are skipped because compacting them has no benefit.
        """
        parts = self.parts
        sizes = list(self.version.part_bytes.values())
        n_retained, newer_bytes = len(parts), 0
        for index in reversed(range(len(parts))):
            if not self._merges and sizes[index] > LARGE_PART_BYTES:
                break
            if 2 * newer_bytes >= sizes[index]:
                n_retained = index
            newer_bytes += sizes[index]
        if parts[n_retained:]:
            tables = {
                name: self._together(name, df, parts[n_retained:])
                for name, df in tables.items()
            }
        self._commit(tables, parts[:n_retained], note)

    def _together(
        self, table_name: str, rows: DataFrame, parts: Sequence[str]
    ) -> DataFrame:
        rows = rows.unionByName(self.read_unmerged(table_name, parts))
        return (
            self._merges[table_name](rows)
            if table_name in self._merges
            else rows.hint("rebalance")
        )

    def _commit(
        self,
        tables: Mapping[str, DataFrame],
        keep: Sequence[str],
        note: dict | None = None,
    ) -> None:
        """Write ``tables`` to a new part and publish a version containing it and the parts in ``keep``."""
        part = ManagedFolder(
            self.spark, self.path, f"part-{self.version.number + 1:010d}"
        )
        write_tasks = (
            partial(write_table, df, join(part.path, name))
            for name, df in tables.items()
        )
        run_in_parallel(self.spark, write_tasks)
        retained_part_bytes = {name: self.version.part_bytes[name] for name in keep}
        version = Version(
            number=self.version.number + 1,
            part_bytes={
                **retained_part_bytes,
                part.name: total_bytes(self.spark, part.path),
            },
            schemas={name: df.schema.jsonValue() for name, df in tables.items()},
            keyed=list(self._merges),
            note=note or {},
        )
        publish_json(
            self.spark,
            join(self.path, "_versions", f"{version.number:010d}.json"),
            version._asdict(),
        )
        previous_version, self.version = self.version, version
        self._own_parts.append(part)
        self._remove_own_parts(
            except_for={*previous_version.part_bytes, *version.part_bytes}
        )

    def _remove_own_parts(self, except_for: set[str]) -> None:
        """Delete superseded parts created by this writer. Parts from earlier runs are retained."""
        for part in self._own_parts:
            if part.name not in except_for:
                part.remove()
        self._own_parts = [part for part in self._own_parts if part.name in except_for]
