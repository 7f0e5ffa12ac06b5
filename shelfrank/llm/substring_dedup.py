"""Substring deduplication: remove repeated text from documents, keeping only its first occurrence.

Paragraphs (the lines of a text) are clustered by MinHash banding and exact Jaccard similarity, and only the first in
each connected component is kept. This misses passages embedded in a paragraph or spanning several, so every sliding
window of ``min_words`` words is also sketched. A window is removed if the same words occur in a document with a
smaller id, or in the same document before the window starts.

An edited passage may also span several lines, so lines are joined into overlapping blocks of at least ``min_words``
words and clustered in the same way, together with the paragraphs. A block may extend past the passage and is similar
to its own neighbours, so only the part that duplicates earlier text in its cluster is removed.

Texts are scanned four times: to list their blocks and windows, to compute band keys (which are never stored), to
fetch the shingles of colliding candidates, and to remove the spans. Occurrences of a paragraph or window are only
ever aggregated to find the first, so even a passage shared by a third of the corpus is spread across many tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shelfrank.llm.documents import (
    ROW_KEY,
    map_texts,
    pack_row,
    apply_text_udf,
    row_key,
    clean_text_column,
    unpack_row,
)
from shelfrank.llm.excerpts import (
    extract_excerpts,
    explode_parts,
    find_overlap_edges,
    count_unique_windows,
    materialize_regions,
    extract_hash_sets,
    replace_parts,
)
from shelfrank.llm.first_holders import find_duplicate_blocks, find_duplicate_windows
from shelfrank.llm.key_sieve import DuplicateKeyFinder
from shelfrank.llm.minhash import Banding, get_bucket_members, find_verified_edges
from shelfrank.llm.text_sketches import (
    BAND_ENTRY_DTYPE,
    SPAN_REMOVAL_SCHEMA,
    SKETCHES_SCHEMA,
    band_entries,
    cut,
    sketch,
)
from shelfrank.operators.components import find_component_roots
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.session import (
    eager_shuffle_cleanup,
    prefer_shuffled_hash_joins,
    disable_dictionary_encoding,
)
from shelfrank.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store_in,
)

_RANGE_COLUMNS = [*ROW_KEY, "start", "end"]


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Duplicates shorter than ``min_words`` are kept. Banding is tuned to reach ``recall`` at ``min_jaccard``."""

    min_words: int = 50
    shingle_words: int = 5
    min_jaccard: float = 0.8
    recall: float = 0.995
    max_hashes: int = 96

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words < self.min_words:
            raise ValueError("shingles must be shorter than min_words")


def remove_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return every row with duplicate spans removed from ``text``, adding ``n_removed_words`` and ``removed_spans``.

    Spans are 0-based character ranges in the original text. Words are runs without ASCII whitespace, or single
    Chinese or Japanese characters, and are compared exactly. Texts without duplicates, including null, empty and
    short texts, are returned unchanged; a full duplicate becomes empty. Rows with the same id and text count as one
    document and get the same result. Memory use for a very long text is proportional to its word count, regardless
    of line length.
    """
    output_columns = {
        name: col(name) for name in ("text", "n_removed_words", "removed_spans")
    }
    return unpack_row(_cut(docs, settings), output_columns)


def deduplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Deduplicate like ``remove_duplicate_spans``, but add no columns and drop documents that become empty."""
    return unpack_row(
        _cut(docs, settings).where("n_removed_words = 0 OR text != ''"),
        {"text": col("text")},
    )


def _cut(docs: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    def group_spans_by_row() -> DataFrame:
        spans = find_duplicate_spans(docs, settings)
        return spans.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("ranges")
        )

    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), prefer_shuffled_hash_joins(
        spark
    ), disable_dictionary_encoding(spark):
        spans_by_row = _materialize_and_cleanup(spark, group_spans_by_row)
    joined = skew_join(
        docs.select(pack_row(docs), *row_key()), spans_by_row, ROW_KEY, "left"
    )
    # Send only the texts that have spans to remove to the Python UDF.
    has_duplicates = col("ranges").isNotNull()
    joined = joined.withColumn("text", when(has_duplicates, col("row.text")))
    joined = joined.withColumn(
        "cut",
        apply_text_udf(joined, cut, SPAN_REMOVAL_SCHEMA, coalesce("ranges", array())),
    )
    text = when(has_duplicates, col("cut.text")).otherwise(col("row.text"))
    return joined.select(
        "row", text.alias("text"), "cut.n_removed_words", "cut.removed_spans"
    )


def find_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return the word ranges that ``remove_duplicate_spans`` removes, keyed by ``ROW_KEY``. Ranges may overlap.

    ``found_as`` gives the match type: a duplicate ``paragraph``, part of a ``block`` of lines, or ``verbatim``.
    """
    spark = docs.sparkSession
    texts = docs.select(*row_key(), clean_text_column().alias("text"))
    sketch_folder = create_scratch_folder(spark, "sketches")
    sketches = store_in(
        sketch_folder,
        map_texts(
            texts, partial(sketch, min_words=settings.min_words), SKETCHES_SCHEMA
        ),
    )
    blocks = _with_paragraphs(sketches.select(*ROW_KEY, inline("blocks")), "node")
    n_blocks = sketches.select(explode("blocks.start")).count()
    members = _materialize_and_cleanup(
        spark,
        lambda: get_bucket_members(_find_band_collisions(texts, n_blocks, settings)),
    )
    node_summaries = materialize(_summarize_nodes(blocks, members))
    paragraphs = materialize(blocks.where("node < 0"))
    anchor_spans = materialize(
        _find_shared_anchor_spans(
            sketches.select(*ROW_KEY, inline("stretches")), settings.min_words
        )
    )
    sketch_folder.remove()

    candidates = node_summaries.where("leads OR follows").selectExpr(
        "first.*", "node AS key", "leads", "follows"
    )
    parts = [
        candidates.drop("digest").withColumn("width", lit(settings.shingle_words)),
        anchor_spans.where("NOT alike").selectExpr(
            *_RANGE_COLUMNS, "anchor AS key", f"{settings.min_words} AS width"
        ),
    ]
    regions = materialize_regions(texts, union_all(parts))
    shingles, windows = (
        regions.where(col("width") == width)
        for width in (settings.shingle_words, settings.min_words)
    )

    clusters = _materialize_and_cleanup(
        spark, lambda: _cluster_nodes(members, shingles, settings.min_jaccard)
    )
    # Anchor spans never share a window, so each forms its own region.
    windows = windows.select(
        *ROW_KEY, col("parts")[0]["key"].alias("key"), "start", "size", "hashes"
    )
    verbatim = (
        anchor_spans.where("alike AND is_later")
        .select(*_RANGE_COLUMNS)
        .union(find_duplicate_windows(windows, settings.min_words))
    )
    spans_by_type = {
        "paragraph": _find_duplicate_paragraphs(
            paragraphs, node_summaries.where("node < 0"), clusters
        ),
        "block": _find_duplicate_block_spans(
            shingles, clusters.where("node >= 0"), settings
        ),
        "verbatim": verbatim,
    }
    return union_all(
        spans.withColumn("found_as", lit(match_type))
        for match_type, spans in spans_by_type.items()
    )


def _materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope():
        return store_in(folder, compute())


def _with_paragraphs(blocks: DataFrame, *key_columns: str) -> DataFrame:
    """Add a copy of each single-line block with bit-inverted keys, so one search also clusters paragraphs separately."""
    exploded = blocks.withColumn(
        "flip", explode(expr("if(is_line, array(0L, -1L), array(0L))"))
    )
    return exploded.withColumns(
        {key: col(key).bitwiseXOR(col("flip")) for key in key_columns}
    ).drop("flip", "is_line")


def _find_band_collisions(
    texts: DataFrame, n_blocks: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the ``band`` key and ``node`` of each block or paragraph that shares the key with a separate one."""
    banding = Banding.tuned(settings.min_jaccard, settings.recall, settings.max_hashes)
    compute_entries = partial(
        band_entries,
        min_words=settings.min_words,
        shingle_words=settings.shingle_words,
        banding=banding,
    )
    collisions = DuplicateKeyFinder(
        texts, ROW_KEY, compute_entries, BAND_ENTRY_DTYPE, n_blocks * banding.bands
    ).repeated()
    return _with_paragraphs(collisions.withColumnRenamed("key", "band"), "band", "node")


def _summarize_nodes(blocks: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence and number of ``copies`` of each colliding node or duplicated paragraph.

    ``leads`` is true if the node is the pivot of any bucket, and ``follows`` if it is a non-pivot member of any.
    """
    is_pivot = col("node") == col("pivot")
    roles = members.groupBy("node").agg(
        bool_or(is_pivot).alias("leads"), bool_or(~is_pivot).alias("follows")
    )
    nodes = blocks.groupBy("node").agg(
        F.min(struct(*_RANGE_COLUMNS, "digest")).alias("first"),
        count("*").alias("copies"),
    )
    return nodes.join(roles, "node", "left").where(
        "leads OR follows OR (node < 0 AND copies > 1)"
    )


def _cluster_nodes(
    members: DataFrame, regions: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return each connected ``node`` with its cluster's ``root``.

    Overlapping blocks are compared locally within their region. For all other pairs, a shingle that occurs at only
    one position cannot be shared, regardless of how many blocks contain it.
    """

    def filter_parts(condition: str) -> DataFrame:
        return regions.withColumn(
            "parts", expr(f"filter(parts, part -> part.{condition})")
        )

    keyed_tables = (
        extract_hash_sets(filter_parts("follows")),
        materialize(count_unique_windows(regions)),
        extract_hash_sets(filter_parts("leads")),
    )
    shingles, unique_counts, pivot_shingles = (
        table.withColumnRenamed("key", "node") for table in keyed_tables
    )
    edges = find_verified_edges(
        members, shingles, min_jaccard, unique_counts, pivot_shingles
    )
    roots = find_component_roots(
        edges.union(find_overlap_edges(filter_parts("key >= 0"), min_jaccard))
    )
    return roots.union(roots.select("root", "root").distinct())


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, node_summaries: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return every paragraph occurrence except the first in its cluster."""
    duplicates = node_summaries.join(clusters, "node", "left").where(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.selectExpr(
            "node", "first.digest", "first", "coalesce(root, node) AS root"
        )
    )
    canonical = skew_join(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("keeper")),
        ["root"],
        origin=duplicates,
    )
    occurrences = skew_join(
        paragraphs,
        canonical.select("node", "digest", "keeper"),
        ["node", "digest"],
        origin=paragraphs,
    )
    return occurrences.where(struct(*_RANGE_COLUMNS, "digest") != col("keeper")).select(
        *_RANGE_COLUMNS
    )


def _find_duplicate_block_spans(
    regions: DataFrame, clusters: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the span of each block that duplicates earlier text in its cluster, if it covers enough of the block.

    A block always qualifies if a similar block ends before it, and never if its cluster contains only its neighbours
    and later text.
    """
    parts = explode_parts(regions).join(
        clusters.selectExpr("node AS key", "root"), "key"
    )
    excerpts = materialize(
        extract_excerpts(replace_parts(regions, parts.withColumn("key", col("root"))))
    )
    return find_duplicate_blocks(excerpts, settings.shingle_words, settings.min_jaccard)


def _corpus_position(offset: Column) -> Column:
    """Return a corpus-wide sort key for an offset in a row's text."""
    return struct(*ROW_KEY, offset.alias("place"))


def _find_shared_anchor_spans(anchor_spans: DataFrame, window_size: int) -> DataFrame:
    """Return the spans whose anchor occurs in at least two non-overlapping windows.

    If all spans of an anchor are identical (``alike``), no window-level comparison is needed. A span long enough to
    contain two non-overlapping windows always needs that comparison.
    """
    start, end = col("start"), col("end")
    anchor_stats = anchor_spans.groupBy("anchor").agg(
        F.min(_corpus_position(start + window_size)).alias("first_end"),
        F.max(_corpus_position(end - window_size)).alias("last_start"),
        (
            (F.min("digest") == F.max("digest"))
            & (F.max(end - start) < 2 * window_size)
        ).alias("alike"),
    )
    anchor_stats = materialize(
        anchor_stats.where("first_end <= last_start").drop("last_start")
    )
    shared_spans = skew_join(
        anchor_spans.drop("digest"), anchor_stats, ["anchor"], origin=anchor_spans
    )
    return shared_spans.withColumn(
        "is_later", col("first_end") <= _corpus_position(start)
    ).drop("first_end")
