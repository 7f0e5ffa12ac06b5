"""Tests for reading raw files and writing tables. All files are synthetic, and some are deliberately malformed."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfrank.jobs import features
from shelfrank.jobs.ingestion import ingest_event_files
from shelfrank.plans.features import build_labels
from shelfrank.schemas import EVENTS, PROPERTIES, USER
from shelfrank.sources.csv_files import read_csv, write_csv
from shelfrank.sources.parquet import SchemaError, conform_to_schema, table_path
from shelfrank.sources.raw import read_events, read_property_files
from tests.helpers import assert_rows_equal
from tests.odd_tables import CSV_FILES, LONG, write_rows

TEXTS = [
    "007",
    " padded ",
    "a,b",
    '"',
    'say "hi"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\n\n",
    "\r",
    "#",
    "null",
]
LONG_TEXT = "🧦" * 25_000


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_round_trip_preserves_text(spark, table, out_dir, either_size):
    rows = [
        (None, None, None, None),
        *((i, -(2**63), text, text) for i, text in enumerate(TEXTS)),
    ]
    rows.append((0, 0, "title", LONG_TEXT))
    write_csv(table([*rows, (1, 1, "", "")], PROPERTIES.toDDL()), out_dir)
    assert_rows_equal(read_csv(spark, out_dir, PROPERTIES), [*rows, (1, 1, None, None)])


def test_property_files_are_parsed_with_per_file_headers(
    spark, tmp_path, configured, either_size
):
    first_path = write(
        tmp_path / "a.csv",
        '\ufefftimestamp,itemid,property,value\r\n1,2,p,"x\r\ny"\r\n\r\n3,4.0,q,z\r\n',
    )
    second_path = write(
        tmp_path / "b.csv",
        ',value,itemid,property\n0,"a ""b""\n\nc",5,012\n' + "1,v,6,p\n" * 20,
    )
    with configured(
        {"spark.sql.files.maxPartitionBytes": 25, "spark.sql.files.maxPartitionNum": 4}
    ):
        expected = [
            (1, 2, "p", "x\r\ny"),
            (3, 4, "q", "z"),
            (None, 5, "012", 'a "b"\n\nc'),
        ]
        expected += [(None, 6, "p", "v")] * 20
        assert_rows_equal(
            read_property_files(spark, [first_path, second_path]), expected
        )


def test_invalid_inputs_raise_descriptive_errors(spark, table, tmp_path):
    with pytest.raises(SchemaError, match="itemid"):
        read_events(
            spark,
            write(tmp_path / "short.csv", "timestamp,visitorid,event\n1,2,view\n"),
        )
    with pytest.raises(PySparkException, match="unreadable visitorid: two"):
        read_events(
            spark,
            write(
                tmp_path / "text.csv",
                "timestamp,visitorid,event,itemid\n1,two,view,3\n",
            ),
        ).collect()
    with pytest.raises(SchemaError, match="timestamp as string"):
        conform_to_schema(
            table([], "timestamp string, visitorid long, event string, itemid long"),
            EVENTS,
            "the log",
        )


def test_folder_ingestion_is_idempotent_and_matches_table_ingestion(
    spark, odd_dir, tmp_path, configured, either_size
):
    folder = tmp_path / "deliveries"
    out_dir = str(tmp_path / "from_folder")
    with configured(
        {"spark.sql.files.maxPartitionBytes": 64, "spark.sql.files.maxPartitionNum": 4}
    ):
        for names in (list(CSV_FILES)[:3], CSV_FILES, CSV_FILES):
            for name in names:
                write(folder / name, CSV_FILES[name])
            loaded = ingest_event_files(spark, str(folder), out_dir)
    expected = ingest_event_files(
        spark, table_path(odd_dir, "event_files"), str(tmp_path / "from_table")
    )
    for name in ("events", "quarantine"):
        assert_rows_equal(loaded.read(name), expected.read(name))
    assert ("a b+c.csv", 2, None, -4, 'a "b", c', 7) in loaded.read("events").collect()
    assert ("quotes.csv", 2, '1,2,vi"ew,3', "bad_fields") in loaded.read(
        "quarantine"
    ).collect()


def test_gzip_file_with_long_line_is_ingested_once(spark, tmp_path, out_dir):
    event = 'x",' * 50_000
    text = 'timestamp,visitorid,event,itemid\n1,2,"{}",3\n'.format(
        event.replace('"', '""')
    )
    write(tmp_path / "in/notes.txt", "not a delivery\nat all\n")
    (tmp_path / "in/a.csv.gz").write_bytes(gzip.compress(text.encode()))
    loaded = ingest_event_files(spark, str(tmp_path / "in"), out_dir)
    assert_rows_equal(loaded.read("events"), [("a.csv.gz", 2, 1, 2, event, 3)])
    assert loaded.read("quarantine").isEmpty()

    write(
        tmp_path / "in/a.csv.gz",
        "unreadable now, but loaded before and so never opened again",
    )
    write(tmp_path / "in/later/b.csv", "timestamp,visitorid,event,itemid\n4,5,view,6\n")
    assert (
        ingest_event_files(spark, str(tmp_path / "in"), out_dir).read("events").count()
        == 2
    )


def test_csv_log_statistics_are_joined_to_candidate_files_matching_glob(
    spark, tmp_path, out_dir
):
    lines = (
        ["1,view"] * 2
        + ["1,transaction"]
        + ["5,view"] * 4
        + ["5,transaction"] * 6
        + ["9,transaction", "9,View"]
    )
    log_path = write(
        tmp_path / "log.csv",
        "timestamp,itemid,visitorid,event\n"
        + "".join(f",3,{line}\n" for line in lines),
    )
    users_dir = str(tmp_path / "users")
    items_dir = str(tmp_path / "items")
    features.user_stats(spark, log_path, users_dir)
    features.item_stats(spark, log_path, items_dir)
    assert (
        next(Path(users_dir).glob("*.csv"))
        .read_text()
        .startswith("visitorid,user_total_views,")
    )
    assert_rows_equal(
        features.read_statistics(spark, USER, users_dir),
        [(1, 2, 1, 0.5), (5, 4, 6, 1.5)],
    )

    for name, rows in {
        "part_0": [(5, 2**40 + 1, 1.0), (9, 4, 0.5)],
        "stale_0": [(1, 3, 0.0)],
    }.items():
        write_rows(
            tmp_path / f"lists/{name}.parquet",
            rows,
            user_id=LONG,
            item_id=LONG,
            score="float32",
        )
    merged = features.merge_features(
        spark,
        str(tmp_path / "lists"),
        users_dir,
        items_dir,
        out_dir,
        "part_*",
        float32=True,
    )
    assert_rows_equal(
        merged,
        [(5, 2**40 + 1, 1.0, 4.0, 6.0, 1.5, *[None] * 3), (9, 4, 0.5, *[None] * 6)],
    )
    assert [dtype for _, dtype in merged.dtypes] == ["bigint"] * 2 + ["float"] * 7


def test_rejects_output_path_containing_unrelated_files(spark, tmp_path):
    notes_path = write(tmp_path / "notes.txt", "not job output")
    for path in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), path)
    assert Path(notes_path).read_text() == "not job output"
