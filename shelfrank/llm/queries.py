"""Predefined text queries over a directory of input tables. Each takes ``(spark, data_dir)`` and reads full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring_index,
)

from shelfrank.llm import simhash
from shelfrank.llm.bpe import Vocabulary, encode_texts
from shelfrank.llm.compression_classifier import (
    score_by_compression,
    train_compression_classifier,
)
from shelfrank.llm.decontamination import flag_contaminated
from shelfrank.llm.documents import clean_text_column
from shelfrank.llm.filter_audit import audit_filters
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.prefix_trie import build_prefix_trie
from shelfrank.llm.quality_rules import (
    STATISTIC_COLUMNS,
    NgramModel,
    evaluate_quality,
    train_quality_model,
)
from shelfrank.llm.sharding import assign_shards, shard_for_key
from shelfrank.llm.substring_dedup import remove_duplicate_spans
from shelfrank.llm.toxicity import score_toxicity, train_toxicity_model
from shelfrank.llm.url_filter import build_rule_index, apply_url_rules
from shelfrank.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from shelfrank.sources.parquet import require_columns, create_local_table, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    require_columns(df.columns, REQUIRED_COLUMNS[table_name], path)
    return df


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").where(~is_held_out())


def quality_model(spark: SparkSession, data_dir: str) -> NgramModel:
    return train_quality_model(
        read_input(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count, SHA-256 digests of its token ids and decoded text, and ``token_ids``."""
    vocabulary = Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return encode_texts(
        docs.select("doc_id", "text"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and report the closest item."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_input(spark, data_dir, "benchmark")).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans substring deduplication removes per document, and the remaining text's length and digest."""
    return remove_duplicate_spans(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (col("n_removed_words") > 0).alias("has_repeats"),
        "n_removed_words",
        "removed_spans",
        length(clean_text_column()).cast("long").alias("n_kept_chars"),
        sha2(clean_text_column(), 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages as whole-file gzip, normalise the archives, and read each record back by its offset."""
    archives = normalise_archives(
        spark, write_archives(read_input(spark, data_dir, "pages")), out_dir
    )
    return read_records(read_index(spark, archives), with_payload=False).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def rendezvous_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned with ``n_shards + 1`` shards."""
    doc_stats = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(clean_text_column()).cast("long") + 1).alias("size"),
        crc32(clean_text_column()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_stats, "doc_id", n_shards).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), n_shards + 1)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate component."""
    components = simhash.simhash_components(read_input(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and allow/block verdict from the longest matching rule in ``URL_RULES``."""
    rule_index = build_rule_index(
        create_local_table(spark, URL_RULES, "host string, path string, verdict string")
    )
    return apply_url_rules(
        read_input(spark, data_dir, "pages").select("page_id", "url"), rule_index
    ).drop("url")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document references or contains, and the score of the best match."""
    return scan_licenses(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def compression_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Return each document's calibrated probability of being high quality. Training excludes held-out labels."""
    docs = read_input(spark, data_dir, "documents")
    scored = score_by_compression(
        docs, train_compression_classifier(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the token count and a digest of both results."""
    return token_digests(read_input(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the n-gram model."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(docs, quality_model(spark, data_dir))
    return evaluated.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "probability"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per language, at every step of all 120 filter permutations."""
    return audit_filters(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Predict each document's toxicity probability with a weakly supervised model trained without held-out labels."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it, and the potential text savings."""
    return build_prefix_trie(read_input(spark, data_dir, "conversations"))


QUERIES = (
    benchmark_contamination,
    repeated_passages,
    warc_round_trip,
    rendezvous_shards,
    simhash_components,
    url_verdicts,
    license_scan,
    compression_quality,
    bpe_round_trip,
    quality_verdicts,
    filter_interactions,
    toxicity_scores,
    conversation_prefixes,
)
