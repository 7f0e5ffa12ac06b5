"""URL allow and block rules, looked up in a memory-mapped, sorted array of digests.

A rule consists of a host and a path prefix. It matches URLs with that prefix on the host or any of its subdomains.
Spark hashes, sorts and writes the rules. Tasks memory-map the files, so all workers on a machine share one copy and
read only the pages they probe. Digest matches are checked against the stored text to rule out hash collisions.

Each host also has an entry listing the path lengths of its rules. A lookup first probes the URL's host suffixes and
then only path prefixes of the listed lengths, so its cost does not grow with other hosts' rules.
"""

import posixpath
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfrank.functions.arrays import positions_in_segments, to_numpy
from shelfrank.limits import Limit, ceil_div, repartition_by_block
from shelfrank.llm.documents import (
    limit_arrow_batch_size,
    pack_row,
    clean_text_column,
    unpack_row,
)
from shelfrank.llm.task_files import create_file, mounted_path, create_output_dir
from shelfrank.operators.joins import union_all
from shelfrank.sources.filesystem import (
    join,
    publish_json,
    qualified,
    read_json,
    total_bytes,
)
from shelfrank.sources.scratch import materialize

# An index with more entries than this is partitioned by digest into several arrays, each built by one task.
PART_RULES = Limit("spark.shelfrank.llm.partRules", 2**21)
# Maximum size of an index outside a mounted folder, since it must be copied to every machine.
COPIED_INDEX_BYTES = Limit("spark.shelfrank.llm.copiedIndexBytes", 8 * 2**30)
_DESCRIPTION = "_index.json"
# Suffix for host entry keys. No rule can have this character right after the host, so the keys cannot collide.
_HOST_MARK = "?"
# The seed of Spark's ``xxhash64``.
_SEED = 42


class RuleIndex(NamedTuple):
    """Index metadata: file locations and host label counts, which limit the host suffixes to probe."""

    folder: str
    files: list[str | None]
    host_labels: list[int]
    digest_bits: int


def build_rule_index(
    rules: DataFrame, out_dir: str | None = None, digest_bits: int = 64
) -> RuleIndex:
    """Index rules (``host``, ``path``, ``verdict``) in a new folder under ``out_dir``.

    A null path matches every URL on the host. Among duplicate rules, ``block`` takes precedence. A missing host, a
    non-empty path without a leading slash, or a verdict other than ``allow`` or ``block`` raises ``ValueError``.
    """
    spark = rules.sparkSession
    normalised = rules.select(
        _lower_ascii(clean_text_column("host")).alias("host"),
        clean_text_column("path").alias("path"),
        "verdict",
    )
    is_valid = "host RLIKE '^[^/?#]+$' AND (path = '' OR path LIKE '/%') AND verdict IN ('allow', 'block')"
    aggregates = expr("bool_or(verdict = 'block') AS blocks"), expr(
        f"bool_and(({is_valid}) IS TRUE) AS is_valid"
    )
    deduped = materialize(normalised.groupBy("host", "path").agg(*aggregates))
    n_rules, n_invalid, host_labels = deduped.selectExpr(
        "count(*)", "count_if(NOT is_valid)", "collect_set(size(split(host, '[.]')))"
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} unusable URL rule(s), such as {deduped.where('NOT is_valid').first()[:2]}"
        )

    folder = create_output_dir(spark, out_dir, "rules")
    n_parts = max(ceil_div(2 * n_rules, PART_RULES.of(spark)), 1)

    def write_part(part: pa.Table) -> pa.Table:
        part_id = part["block"][0].as_py()
        entries = part.drop_columns("block").sort_by("digest").combine_chunks()
        name = f"{posixpath.basename(folder)}-{part_id:05}.arrow"
        with create_file(join(folder, name)) as stream, pa.ipc.new_file(
            stream, entries.schema
        ) as writer:
            writer.write_table(entries)
        return pa.table({"number": [part_id], "name": [name]})

    hosts = deduped.groupBy("host").agg(
        collect_set(F.length("path")).alias("path_lengths")
    )
    entry_key = concat("host", coalesce("path", lit(_HOST_MARK)))
    entries = union_all([deduped, hosts]).select(
        _digest(entry_key, digest_bits).alias("digest"),
        entry_key.alias("text"),
        "blocks",
        "path_lengths",
    )
    parts = repartition_by_block(
        entries, pmod("digest", lit(n_parts)), n_parts
    ).groupBy("block")
    file_names = dict(
        parts.applyInArrow(write_part, "number long, name string").collect()
    )
    index = RuleIndex(
        folder, [*map(file_names.get, range(n_parts))], sorted(host_labels), digest_bits
    )
    publish_json(spark, join(folder, _DESCRIPTION), index._asdict())
    return index


def load_rule_index(spark: SparkSession, folder: str) -> RuleIndex:
    """Load an index from the ``folder`` it was built in or copied to."""
    return RuleIndex(**read_json(spark, join(folder, _DESCRIPTION)))._replace(
        folder=qualified(spark, folder)
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to a slash, ``?`` or ``#``, with A-Z lower-cased; the path follows up to
    ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Ties between equally long rules go to the longer
    host. If no rule matches, the verdict is ``default``. Rows are evaluated independently, without a shuffle.
    """
    limit_arrow_batch_size(pages.sparkSession)
    if not mounted_path(index.folder):
        _distribute_index_files(pages.sparkSession, index)
    host, path = (
        regexp_extract(clean_text_column("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        pack_row(pages), _lower_ascii(host).alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn("keys", _host_keys(index))
    digests = transform("keys", lambda key: _digest(key, index.digest_bits))

    def probe_index(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parts = [name and _memory_map_part(index.folder, name) for name in index.files]
        return (
            _match_longest_rules(parts, index.digest_bits, *batch) for batch in batches
        )

    hit = arrow_udf(probe_index, "rule string, blocks boolean").asNondeterministic()(
        "keys", digests, "path"
    )
    verdict = (
        when(col("hit.blocks"), "block")
        .when(~col("hit.blocks"), "allow")
        .otherwise(default)
    )
    results = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("hit.rule"),
        "verdict": verdict,
    }
    return unpack_row(parsed.withColumn("hit", hit), results)


def _distribute_index_files(spark: SparkSession, index: RuleIndex) -> None:
    if total_bytes(spark, index.folder) > COPIED_INDEX_BYTES.of(spark):
        raise ValueError(
            f"{index.folder} is too large to copy; build it in a folder that all machines mount"
        )
    for name in filter(None, index.files):
        spark.sparkContext.addFile(join(index.folder, name))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _digest(rule: Column, bits: int) -> Column:
    return shiftright(xxhash64(rule), 64 - bits)


def _host_keys(index: RuleIndex) -> Column:
    """Build a lookup key for each host suffix whose label count matches an indexed host, longest first."""
    label_counts = lit(index.host_labels[::-1]).cast("array<int>")

    def build_suffix_key(n_labels: Column) -> Column:
        return concat(
            call_function("substring_index", col("host"), lit("."), -n_labels),
            lit(_HOST_MARK),
        )

    return transform(
        F.filter(label_counts, lambda n: n <= size(split("host", "[.]"))),
        build_suffix_key,
    )


def _memory_map_part(folder: str, name: str) -> pa.RecordBatch:
    """Memory-map an index file in place if it is mounted, otherwise from the local copy fetched by Spark."""
    return pa.ipc.open_file(
        pa.memory_map(mounted_path(join(folder, name)) or SparkFiles.get(name))
    ).get_batch(0)


def _find(
    parts: list[pa.RecordBatch | None],
    keys: pa.Array,
    digests: np.ndarray,
    field: pa.Field,
) -> pa.Array:
    """Look up ``field`` for each key, returning null for keys that are not in the index."""
    values = [pa.nulls(1, field.type)]
    value_idx = np.zeros(len(keys), np.int64)
    for part_id, part in enumerate(parts):
        if part:
            key_idx, stored_digests = np.flatnonzero(
                digests % len(parts) == part_id
            ), to_numpy(part["digest"])
            starts, ends = (
                np.searchsorted(stored_digests, digests[key_idx], side)
                for side in ("left", "right")
            )
            key_idx, entry_idx = np.repeat(key_idx, ends - starts), np.repeat(
                starts, ends - starts
            ) + positions_in_segments(ends - starts)
            is_match = to_numpy(
                pc.equal(keys.take(key_idx), part["text"].take(entry_idx))
            )
            value_idx[key_idx[is_match]] = sum(map(len, values)) + np.arange(
                is_match.sum()
            )
            values.append(part[field.name].take(entry_idx[is_match]).cast(field.type))
    return pa.concat_arrays(values).take(value_idx)


def _match_longest_rules(
    parts: list[pa.RecordBatch | None],
    digest_bits: int,
    keys: pa.ListArray,
    digests: pa.ListArray,
    paths: pa.Array,
) -> pa.StructArray:
    """Find each URL's longest matching rule from its host keys, their digests and its path. Ties go to the first."""
    path_lengths = _find(
        parts,
        keys.flatten(),
        to_numpy(digests.flatten()),
        pa.field("path_lengths", pa.list_(pa.int32())),
    )
    lengths = to_numpy(path_lengths.flatten())
    host_idx = to_numpy(pc.list_parent_indices(path_lengths))
    rows = np.repeat(np.arange(len(keys)), to_numpy(keys.value_lengths()))[host_idx]
    in_range = lengths <= to_numpy(pc.utf8_length(paths))[rows]
    rows = rows[in_range]
    host_keys = to_numpy(keys.flatten().take(host_idx[in_range]))
    full_paths = to_numpy(paths)

    candidates = zip(
        host_keys, full_paths[rows], lengths[in_range].tolist(), strict=True
    )
    rule_keys = [
        key.removesuffix(_HOST_MARK) + path[:length] for key, path, length in candidates
    ]
    rule_hashes = np.array(
        [xxh64_intdigest(key.encode(), _SEED) for key in rule_keys], np.uint64
    ).view(np.int64)
    rules = pa.array(rule_keys, pa.string())
    is_blocked = _find(
        parts, rules, rule_hashes >> (64 - digest_bits), pa.field("blocks", pa.bool_())
    )

    hits = np.flatnonzero(to_numpy(is_blocked.is_valid()))
    hits = hits[np.argsort(-to_numpy(pc.utf8_length(rules))[hits], kind="stable")]
    longest_idx = pa.array(hits).take(
        pc.index_in(pa.array(np.arange(len(keys))), pa.array(rows[hits]))
    )
    return pa.StructArray.from_arrays(
        [rules.take(longest_idx), is_blocked.take(longest_idx)], ["rule", "blocks"]
    )
