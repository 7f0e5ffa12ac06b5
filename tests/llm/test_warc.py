"""All pages and archives in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfrank.llm import queries, warc
from shelfrank.llm.task_files import create_file, mounted_path
from shelfrank.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.helpers import Stopped, assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né"


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


def read_gzip_members(path):
    data, members = Path(path).read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def record(record_id, content):
    headers = f"warc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\nContent-Length: {len(content)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + content + b"\r\n\r\n"


def read_archive_records(spark, folder):
    return read_records(read_index(spark, normalise_archives(spark, folder)))


def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(spark, table):
    large_html = "<p>🧦</p>" * 300_000
    pages = [
        (5, "http://a/", WARC_LIKE_PAYLOAD),
        (2, "http://b/\r\nX: y", WARC_LIKE_PAYLOAD),
        (None, None, WARC_LIKE_PAYLOAD),
    ]
    pages += [
        (7, None, None),
        (8, "http://c/", ""),
        (-1, "http://d/", large_html),
        (-1, "http://d/", large_html),
        (9, "", "alone"),
    ]
    folder = write_archives(
        table(pages, PAGES_SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS sha1")
        .repartition(3)
    )
    assert all(
        len(read_gzip_members(path)) == 1
        for path in Path(mounted_path(folder)).glob("*.warc.gz")
    )

    records = read_archive_records(spark, folder).collect()
    assert_rows_equal(
        [(row.page_id, row.record_type, row.refers_to_page) for row in records],
        [
            (2, "response", None),
            (5, "revisit", 2),
            (None, "revisit", 2),
            (7, "response", None),
            (8, "revisit", 7),
        ]
        + [(-1, "response", None), (-1, "revisit", -1), (9, "response", None)],
    )
    records_by_id = {row.record_id: row for row in records}
    html_by_page = {page[0]: page[2] or "" for page in pages}
    assert len(records_by_id) == len(pages)
    for row in records:
        html = html_by_page[row.page_id]
        assert records_by_id[row.refers_to or row.record_id].payload == html.encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(html.encode()),
            f"sha1:{digest(html)}",
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, table):
    pages = table(
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGES_SCHEMA,
    )
    records = read_archive_records(
        spark, write_archives(pages, min_revisit_bytes=4)
    ).select("page_id", "payload")
    assert_rows_equal(records, [(1, b"abc"), (2, b"abc"), (3, b"abcd"), (4, None)])


def test_empty_input_produces_no_records(spark, table):
    assert read_archive_records(
        spark, write_archives(table([], PAGES_SCHEMA))
    ).isEmpty()


def test_normalises_gzip_layouts_to_one_member_per_record_with_correct_offsets(
    spark, tmp_path, out_dir, configured
):
    contents = [b"", WARC_LIKE_PAYLOAD.encode(), bytes(range(256)) * 9_000, b"last"]
    records = [record(record_id, content) for record_id, content in enumerate(contents)]
    warc_bytes = b"".join(records)
    layouts = {
        "whole.warc.gz": gzip.compress(warc_bytes),
        "nested/whole.warc.gz": gzip.compress(warc_bytes[:50])
        + gzip.compress(warc_bytes[50:]),
        "by record %20.warc.gz": b"".join(map(gzip.compress, records)),
        "plain.warc": warc_bytes,
    }
    (tmp_path / "in/nested").mkdir(parents=True)
    for name, data in {
        **layouts,
        "empty.warc.gz": gzip.compress(b""),
        "notes.txt": b"no archive",
    }.items():
        (tmp_path / "in" / name).write_bytes(data)

    folder = normalise_archives(spark, str(tmp_path / "in"), out_dir)
    archives = list(Path(mounted_path(folder)).glob("*.warc.gz"))
    assert len(archives) == len(layouts)
    for archive in archives:
        entries = map(
            json.loads, Path(f"{archive}{warc.INDEX_SUFFIX}").read_text().splitlines()
        )
        slices = [
            archive.read_bytes()[entry["offset"] :][: entry["length"]]
            for entry in entries
        ]
        assert read_gzip_members(archive) == [*map(gzip.decompress, slices)] == records
    with configured({warc.RANGE_BYTES.key: 100}):
        selected_df = read_records(
            read_index(spark, folder).where("record_id = '<urn:x:3>'")
        )
    assert [row.payload for row in selected_df.collect()] == [b"last"] * len(layouts)


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(record(1, b"abc") * 2)[:-12],
        gzip.compress(record(1, b"abcdefgh")[:-8]),
        gzip.compress(record(1, b"abc").replace(b"Length: 3", b"Length: 1")),
        gzip.compress(record(1, b"abc") + b"<html>"),
    ],
    ids=["cut stream", "cut record", "wrong length", "no record"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, data):
    (tmp_path / "bad.warc.gz").write_bytes(data)
    with pytest.raises(PySparkException, match="bad.warc.gz is damaged"):
        normalise_archives(spark, str(tmp_path))


def test_interrupted_task_does_not_commit_partial_file(tmp_path):
    with pytest.raises(Stopped), create_file(f"file:{tmp_path}/a.warc.gz") as stream:
        stream.write(b"half")
        raise Stopped
    assert not (tmp_path / "a.warc.gz").exists()


def test_round_trip_query_returns_metadata_for_every_page(spark, medium_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(
        queries.read_input(spark, medium_dir, "pages")
        .select("page_id", "html")
        .collect()
    ):
        first_id = first_id_by_html.setdefault(html or "", page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len((html or "").encode()), digest(html), *type_and_ref)
        )
    assert_rows_equal(queries.warc_round_trip(spark, medium_dir), expected)
