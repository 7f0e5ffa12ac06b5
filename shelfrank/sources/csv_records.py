"""Split CSV files into headers and records, using multiple tasks per file.

An initial JVM scan finds each file's first line and checks whether any line ends inside quotes. If none does,
each remaining line is a complete record and no further scan is needed.

Only the other files need a quote-state scan. A task cannot know whether its input split starts inside quotes, so it
evaluates both cases; propagating the end state from split to split selects the correct one. Only lines of multi-line
records are materialized and concatenated. Single-line records are read directly from the file by excluding those lines.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    expr,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import to_numpy
from shelfrank.functions.csv_fields import ends_in_quotes, parse_record_fields, unquote
from shelfrank.limits import RECORD_BYTES, collect_bounded
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.session import run_in_parallel
from shelfrank.sources.scratch import materialize

MAX_HEADERS = 10_000
# Up to this many selected files are inlined in an IN filter, so Spark can prune the others.
_MAX_NAMED_FILES = 50_000
# Bytes retained from the start of a split in case it starts inside quotes. If insufficient, the scan is retried.
LOOKAHEAD_BYTES = 2**16

_SPLIT = ["file", "split"]
_LINE = ["file", "line"]
# Per-line state, assuming the split starts outside (0) or inside (1) quotes. open_*: the line ends inside quotes.
# first_*: position of the record's first line, or -1 if it is in an earlier split. cut_short: lines needed for
# case 1 have already been dropped.
_TRACES = (
    "open_0 boolean, open_1 boolean, first_0 long, first_1 long, cut_short boolean"
)


class CsvError(ValueError):
    """Raised when a CSV file cannot be split into records."""


class CsvRecords(NamedTuple):
    """Headers and data records as (``file``, ``line``) rows, plus the column names of each distinct header.

    If ``has_quotes`` is false, no file contains quotes and every comma is a field delimiter.
    """

    headers: DataFrame
    body: DataFrame
    names: list[list[str | None] | None]
    has_quotes: bool


def read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> CsvRecords:
    """Split files into records, skipping blank ones. Each header should contain at least one of ``columns``."""
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    files = materialize(_profile_files(lines, columns))
    profiles = _collect_distinct_headers(files.drop("file"), path)
    names = [profile["names"] for profile in profiles]
    has_quotes = any(profile["has_quotes"] for profile in profiles)
    headers = files.select(_LINE)
    non_blank = lines.where(~col("line").isin("", "\r")).select(_LINE)
    all_plain = all(profile["is_plain"] for profile in profiles)
    if all_plain and len({profile["line"] for profile in profiles}) == 1:
        return CsvRecords(
            headers,
            non_blank.where(col("line") != profiles[0]["line"]),
            names,
            has_quotes,
        )
    if all_plain:
        return CsvRecords(
            headers,
            skew_join(non_blank, headers, _LINE, "left_anti"),
            names,
            has_quotes,
        )

    non_plain_lines = _filter_by_files(non_blank, files.where("NOT is_plain"))
    known_headers = files.where("NOT is_plain AND NOT needs_trace")
    if any(profile["needs_trace"] for profile in profiles):
        fragments = _find_record_fragments(
            _filter_by_files(lines, files.where("needs_trace"))
        )
        get_single_line_records = partial(
            _subtract_lines,
            non_plain_lines,
            known_headers.select(_LINE).union(fragments.select(_LINE)),
        )
        (headers, multiline_records, names), single_line_records = run_in_parallel(
            spark,
            [
                partial(_parse_multiline_records, fragments, files, path),
                get_single_line_records,
            ],
        )
        body_parts = [multiline_records, single_line_records]
    else:
        body_parts = [_subtract_lines(non_plain_lines, known_headers.select(_LINE))]
    if any(profile["is_plain"] for profile in profiles):
        plain_files = files.where("is_plain")
        body_parts.append(
            skew_join(
                _filter_by_files(non_blank, plain_files),
                plain_files.select(_LINE),
                _LINE,
                "left_anti",
            )
        )
    return CsvRecords(headers, union_all(body_parts), names, has_quotes)


def _profile_files(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``file`` with its first ``line``. ``is_plain`` means every line that differs from it is a record.

    Only lines containing a column name get their own grouping key, so nearly all rows share one group per file and
    task. The rest use an empty string, because a null key would bypass Spark's fast first-level hash map.
    """
    line = col("line")
    has_column_name = reduce(operator.or_, map(line.contains, columns))
    annotated = lines.select(
        "file",
        when(has_column_name, line).otherwise("").alias("line"),
        when(col("split") == 0, monotonically_increasing_id()).alias("place"),
        # Null if the line contains no quotes.
        when(line.contains('"'), ends_in_quotes(line, starts_in_quotes=False)).alias(
            "opens"
        ),
    )
    line_stats = annotated.groupBy(_LINE).agg(
        *map(expr, ("count(*) AS n", "min(place) AS place", "bool_or(opens) AS opens"))
    )
    first_line = expr("min_by(struct(nullif(line, '') AS line, n), place) AS first")
    files = line_stats.groupBy("file").agg(first_line, bool_or("opens").alias("opens"))
    files = files.withColumn("needs_trace", expr("opens IS TRUE OR first.line IS NULL"))
    is_plain = "NOT needs_trace AND first.n = 1 AS is_plain"
    return files.selectExpr(
        "file", "first.line", "needs_trace", is_plain, "opens IS NOT NULL AS has_quotes"
    )


def _parse_multiline_records(
    pieces: DataFrame, files: DataFrame, path: str
) -> tuple[DataFrame, DataFrame, list]:
    """Return the headers of all files, the multi-line records, and the column names of each distinct header."""
    records = _assemble_records(pieces, path)
    headers = (
        files.where("NOT needs_trace")
        .select(_LINE)
        .union(records.where("is_header").select(_LINE))
    )
    names = [
        header["names"]
        for header in _collect_distinct_headers(headers.select("line"), path)
    ]
    return headers, records.where("NOT is_header").select(_LINE), names


def _collect_distinct_headers(headers: DataFrame, path: str) -> list[dict]:
    parsed_headers = headers.distinct().withColumn(
        "names", transform(parse_record_fields(col("line")), unquote)
    )
    return collect_bounded(
        parsed_headers, MAX_HEADERS, f"different headers in {path}"
    ).to_pylist()


def _filter_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    hashes = [f"{file}L" for (file,) in files.select("file").head(_MAX_NAMED_FILES + 1)]
    if len(hashes) > _MAX_NAMED_FILES:
        return skew_join(lines, files.select("file"), ["file"], "left_semi")
    return lines.where(f"file IN ({', '.join(hashes) or 'NULL'})")


def _subtract_lines(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """Return ``lines`` EXCEPT ALL ``taken``, counting and materializing only lines that appear in ``taken``."""
    excluded_keys = materialize(taken.distinct())
    remaining_duplicates = materialize(
        skew_join(lines, excluded_keys, _LINE, "left_semi").exceptAll(taken)
    )
    return skew_join(lines, excluded_keys, _LINE, "left_anti").union(
        remaining_duplicates
    )


def _find_record_fragments(lines: DataFrame) -> DataFrame:
    """Return header and multi-line record lines with their record start (``origin``) and quote state (``open``)."""
    transitions = {
        name: ends_in_quotes(col("line"), in_quotes)
        for name, in_quotes in (("opens", False), ("stays_open", True))
    }
    lines = lines.withColumns(transitions)
    lookahead = LOOKAHEAD_BYTES
    while True:
        schema = f"{lines.schema.toDDL()}, place long, {_TRACES}"
        scanned = materialize(
            lines.mapInArrow(partial(_scan_quote_state, lookahead=lookahead), schema)
        )
        end_states = scanned.groupBy(*_SPLIT).agg(
            *(max_by(name, "place").alias(name) for name in _TRACES.split()[::2])
        )
        schema = "file long, split long, inside boolean, cut_short boolean, origin array<long>"
        start_states = materialize(
            end_states.groupBy("file").applyInArrow(_propagate_quote_state, schema)
        )
        if start_states.where("inside AND cut_short").isEmpty():
            break
        lookahead *= 256

    resolved = skew_join(scanned, start_states.drop("cut_short"), _SPLIT)
    resolved = resolved.withColumns(
        {name: expr(f"if(inside, {name}_1, {name}_0)") for name in ("open", "first")}
    )
    resolved = resolved.withColumn(
        "origin", expr("if(first < 0, origin, array(split, first))")
    )
    return resolved.where("first != place OR open OR origin = array(0L, 0L)")


def _scan_quote_state(
    batches: Iterator[pa.RecordBatch], lookahead: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's first and last lines and possible multi-line record fragments, with their quote state.

    Each line preserves, toggles or sets the quote state, so the scan can be vectorized.
    """
    current_split = None
    for batch in filter(len, batches):
        splits = np.column_stack([to_numpy(batch[name]) for name in _SPLIT])
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(splits, axis=0).any(axis=1)) + 1), len(batch)]
        ):
            if current_split != (current_split := splits[start].tolist()):
                positions = [-1]
                is_open = np.array([[False], [True]])
                record_starts = np.full((2, 1), -1)
                n_bytes, is_truncated = [0], [False]
            lines = batch[start:end]
            offsets = np.arange(end - start)
            opens = to_numpy(lines["opens"])
            stays_open = to_numpy(lines["stays_open"])
            toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
            last_set = np.maximum.accumulate(np.where(opens == stays_open, offsets, -1))
            was_open = is_open[:, -1:]
            positions = positions[-1] + 1 + offsets
            is_open = (
                np.where(last_set >= 0, (opens ^ toggle_parity)[last_set], was_open)
                ^ toggle_parity
            )
            is_continuation = np.hstack([was_open, is_open[:, :-1]])
            record_starts = np.maximum.accumulate(
                np.where(is_continuation, record_starts[:, -1:], positions), axis=1
            )

            n_bytes = n_bytes[-1] + np.cumsum(
                to_numpy(pc.binary_length(lines["line"])) + 1
            )
            (is_fragment_0, is_fragment_1), in_lookahead = (
                is_open | is_continuation,
                n_bytes <= lookahead,
            )
            keep_mask = (
                is_fragment_0
                | (is_fragment_1 & in_lookahead & (current_split[1] > 0))
                | (positions == 0)
                | (positions == positions[-1])
            )
            is_truncated = is_truncated[-1] | np.logical_or.accumulate(
                is_fragment_1 & ~keep_mask
            )
            names = [*lines.schema.names, "place", *_TRACES.split()[::2]]
            yield pa.record_batch(
                [*lines.columns, positions, *is_open, *record_starts, is_truncated],
                names,
            ).filter(keep_mask)


def _propagate_quote_state(ends: pa.Table) -> pa.Table:
    """Determine whether each split of a file starts ``inside`` quotes and, if so, where the open record started."""
    start_states = []
    in_quotes = False
    origin = [0, 0]
    for end_state in ends.sort_by("split").to_pylist():
        start_states.append(
            {
                **{name: end_state[name] for name in (*_SPLIT, "cut_short")},
                "inside": in_quotes,
                "origin": origin,
            }
        )
        if (record_start := end_state[f"first_{in_quotes:d}"]) >= 0:
            origin = [end_state["split"], record_start]
        in_quotes = end_state[f"open_{in_quotes:d}"]
    return pa.Table.from_pylist(start_states)


def _assemble_records(pieces: DataFrame, path: str) -> DataFrame:
    """Concatenate record fragments into (file, is_header, line) rows.

    Raises ``CsvError`` before concatenating any lines if a quote is never closed or closes past the record size limit.
    """
    grouped = pieces.groupBy("file", "origin")
    too_long = bool_or("open") & (
        F.sum(octet_length("line") + 1) > RECORD_BYTES.of(pieces.sparkSession)
    )
    preview = F.max(when(col("first") == col("place"), left("line", lit(200))))
    if (
        malformed := grouped.agg(preview, (bool_and("open") | too_long).alias("broken"))
        .where("broken")
        .first()
    ):
        raise CsvError(
            f"{path} has a quote that is not closed, or not within {RECORD_BYTES.key}: {malformed[2]}"
        )
    text = array_join(
        sort_array(collect_list(struct("split", "place", "line")))["line"], "\n"
    )
    records = grouped.agg(text.alias("line"))
    return materialize(
        records.selectExpr("file", "origin = array(0L, 0L) AS is_header", "line")
    )
