"""Write WARC archives, make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
``normalise_archives`` streams each such file once, rewrites every record as a separate gzip member, and writes a
sidecar index of their offsets. ``read_records`` then distributes byte ranges of those files across tasks.

Tasks write directly to shared storage, and a file only appears at its final path once it is complete.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    encode,
    expr,
    length,
    lit,
    make_valid_utf8,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_hexdigest

from shelfrank.limits import Limit, shuffle_partitions
from shelfrank.llm.documents import NULL_ID, limit_arrow_batch_size, clean_text_column
from shelfrank.llm.task_files import create_file, create_output_dir, open_file
from shelfrank.llm.warc_records import (
    CHUNK_BYTES,
    RECORD_END,
    WarcError,
    format_digest,
    format_header,
    format_record,
    parse_fields,
    read_block,
    read_header,
)
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.operators.ordering import with_duplicate_index, number_rows
from shelfrank.session import eager_shuffle_cleanup
from shelfrank.sources.filesystem import join, qualified
from shelfrank.sources.scratch import materialize

# Approximate compressed size of each contiguous range of records that a task reads from an archive.
RANGE_BYTES = Limit("spark.shelfrank.llm.rangeBytes", 2 * 2**20)

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
RECORDS_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, date string, page_id long, "
    "refers_to string, refers_to_page long, payload binary, payload_bytes long, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    out_dir: str | None = None,
    min_revisit_bytes: int = 0,
    level: int = 1,
) -> str:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new directory in ``out_dir`` and return its path.

    Each file is a single gzip stream. The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a ``response``
    and the rest become ``revisit`` records, including exact duplicates of that row. Null ids sort last, and null ids
    and URLs are omitted from the header. Other columns are ignored. Empty input produces an empty directory.
    """
    spark = pages.sparkSession
    folder = create_output_dir(spark, out_dir, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if first_row := next(rows, None):
            path = join(folder, f"part-{TaskContext.get().partitionId():05}.warc.gz")
            compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
            with create_file(path) as archive:
                for row in chain([first_row], rows):
                    archive.write(compressor.compress(_format_page_record(row, date)))
                archive.write(compressor.flush())
            yield pa.record_batch({"path": [path]})

    limit_arrow_batch_size(spark)
    with eager_shuffle_cleanup(spark):
        materialize(
            _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
                write_partition, "path string"
            )
        )
    return folder


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page to each revisit and the payload to each response, grouping on digests only."""
    payload = encode(clean_text_column("html"), "UTF-8")
    page_id = col("page_id").cast("long")
    rank = coalesce(page_id, lit(NULL_ID))
    url = col("url").cast("string")
    page = struct(
        rank.alias("rank"), page_id.alias("id"), make_valid_utf8(url).alias("url")
    )
    rows = pages.select(page.alias("page"), payload.alias("payload")).withColumns(
        {"sha1": unhex(F.sha1("payload")), "size": length("payload")}
    )
    digests = materialize(rows.drop("payload"))
    originals = digests.groupBy("sha1").agg(
        F.min("page").alias("original"), count("*").alias("n")
    )
    duplicates = materialize(
        with_duplicate_index(
            skew_join(
                digests, originals.where("n > 1").drop("n"), ["sha1"], origin=digests
            )
        )
    )
    is_original = expr("page = original AND copy = 0")
    is_revisit = (col("size") >= min_revisit_bytes) & ~is_original

    # Join on page as well as digest so that a heavily duplicated payload does not become a hot key.
    join_keys = ["sha1", "page"]
    payloads = (
        rows.join(duplicates.where(is_original), join_keys, "left_semi")
        .select("sha1", "payload")
        .distinct()
    )
    responses = skew_join(
        duplicates.where(~is_revisit).drop("original"), payloads, ["sha1"]
    )
    return union_all(
        [
            rows.join(duplicates, join_keys, "left_anti"),
            responses,
            duplicates.where(is_revisit),
        ]
    )


def _record_id(page: dict, sha1: bytes, duplicate_index: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['id'], page['url'], sha1, duplicate_index)))}>"


def _format_page_record(row: dict, date: str) -> bytes:
    page, original = row["page"], row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["sha1"], row["copy"] or 0),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": format_digest(row["sha1"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["sha1"], 0),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["size"]},
    )
    return format_record(fields, http_header + (row["payload"] or b""))


def normalise_archives(
    spark: SparkSession, in_dir: str, out_dir: str | None = None, level: int = 4
) -> str:
    """Rewrite each ``*.warc`` and ``*.warc.gz`` under ``in_dir`` to a new directory in ``out_dir`` and return its path.

    Each record is copied byte for byte into its own gzip member, whether or not the input is gzipped and regardless
    of its member boundaries. Offsets and lengths are written to a sidecar JSON Lines index. Each file is streamed by
    one task in 1 MiB chunks. Files with no records produce no output; a corrupt file fails the job with its path.
    """
    folder = create_output_dir(spark, out_dir, "normalised")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield pa.record_batch(
                {"n_records": [_normalise_file(source_path, folder, level)]}
            )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(in_dir)
    numbered_paths = number_rows(files.select("path"), [], ["path"], "place")
    source_paths = numbered_paths.repartitionById(
        max(len(files.inputFiles()), 1), col("place").cast("int")
    )
    materialize(source_paths.mapInArrow(normalise_partition, "n_records long"))
    return folder


def _normalise_file(source_path: str, folder: str, level: int) -> int:
    stem = posixpath.basename(source_path).removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{xxh64_hexdigest(source_path)}.warc.gz"
    n_records = 0
    try:
        with open_file(source_path) as raw:
            stream = _open_decompressed(raw)
            if not (header := read_header(stream)):
                return 0
            # Commit the index last so that it never references a missing archive.
            with create_file(join(folder, name + INDEX_SUFFIX)) as index, create_file(
                join(folder, name)
            ) as archive:
                while header:
                    offset, compressor = archive.tell(), zlib.compressobj(
                        level, wbits=_GZIP_WINDOW
                    )
                    for chunk in chain(
                        [header.raw], read_block(stream, header), [RECORD_END]
                    ):
                        archive.write(compressor.compress(chunk))
                    archive.write(compressor.flush())
                    entry = {
                        "archive": name,
                        "offset": offset,
                        "length": archive.tell() - offset,
                    }
                    index.write(
                        json.dumps(
                            entry | _extract_identity_fields(header.fields)
                        ).encode()
                        + b"\n"
                    )
                    header, n_records = read_header(stream), n_records + 1
    except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcError(
            f"{source_path} is damaged after {n_records} record(s): {error}"
        ) from error
    return n_records


def _open_decompressed(raw: pa.NativeFile) -> BinaryIO:
    stream = io.BufferedReader(raw, CHUNK_BYTES)
    is_gzip = stream.peek(2).startswith(_GZIP_MAGIC)
    return (
        io.BufferedReader(gzip.GzipFile(fileobj=stream), CHUNK_BYTES)
        if is_gzip
        else stream
    )


def _extract_identity_fields(fields: dict[str, str]) -> dict[str, str | None]:
    column_to_field = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in column_to_field.items()}


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location of each record in a normalised directory. Filter the result to fetch a subset of records."""
    entries = spark.read.options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    ).json(folder, INDEX_SCHEMA)
    return entries.withColumn(
        "archive", concat(lit(f"{qualified(spark, folder)}/"), "archive")
    )


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the indexed records by offset into a DataFrame with ``RECORDS_SCHEMA``.

    The payload is the HTTP body, or the entire content block for non-HTTP records; its size and digest are computed
    from the bytes read. Revisit records have no payload and report the size and digest they declare for the original.
    """
    spark = index.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for path, entries in groupby(index_entries, itemgetter("archive")):
            with io.BufferedReader(open_file(path), CHUNK_BYTES) as archive:
                for entry in entries:
                    archive.seek(entry["offset"])
                    record = zlib.decompress(
                        archive.read(entry["length"]), _GZIP_WINDOW
                    )
                    rows.append(entry | _parse_record(record, with_payload))
                    if (n_bytes := n_bytes + len(record)) > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = index.select("archive", "offset", "length").repartition(
        shuffle_partitions(spark),
        "archive",
        expr(f"offset DIV {RANGE_BYTES.of(spark)}"),
    )
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def _parse_record(record: bytes, with_payload: bool) -> dict:
    stream = io.BytesIO(record)
    header = read_header(stream)
    fields = header.fields
    http_header = b""
    payload = b"".join(read_block(stream, header))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload = [*re.split(rb"\r?\n\r?\n", payload, maxsplit=1), b""][:2]
    row = _extract_identity_fields(fields) | {
        "date": fields.get("warc-date"),
        "page_id": _parse_int64(fields.get("page-id", "")),
        "refers_to": fields.get("warc-refers-to"),
        "refers_to_page": _parse_int64(fields.get("refers-to-page-id", "")),
    }
    if row["record_type"] == "revisit":
        declared_size = _parse_int64(
            parse_fields(http_header).get("content-length", "")
        )
        return row | {
            "payload_bytes": declared_size,
            "payload_digest": fields.get("warc-payload-digest"),
        }
    digest = format_digest(hashlib.sha1(payload).digest())
    return row | {
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )
