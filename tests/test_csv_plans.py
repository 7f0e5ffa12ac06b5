"""Tests for the cost of CSV reads: Python UDF usage and materialized lines. All file contents are synthetic."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.udf import UserDefinedFunction

from shelfrank.plans import features
from shelfrank.schemas import PROPERTIES
from shelfrank.sources import csv_records
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.raw import read_category_tree, read_events, read_property_files
from tests.helpers import assert_rows_equal, inject_failure

HEADER = "timestamp,itemid,property,value\n"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_csv_lines(timestamps):
    return "".join(f"{ts},1,p,v\n" for ts in timestamps)


@pytest.fixture
def folder_of(tmp_path):
    def write_files(*contents):
        for i, text in enumerate(contents):
            (tmp_path / f"{i}.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


@pytest.fixture
def without_python(monkeypatch):
    """Fail if any query plan, including an intermediate one, uses a Python UDF."""
    inject_failure(monkeypatch, UserDefinedFunction, "__call__")


def test_event_log_is_read_in_single_codegen_stage(spark, folder_of, without_python):
    events = read_events(
        spark, folder_of(*["itemid,timestamp,visitorid,event\n3,1,2,timestamp\n"] * 2)
    )
    assert_rows_equal(events, [(1, 2, "timestamp", 3)] * 2)
    assert all(
        "*(1)" in node or "FileScan" in node
        for node in get_executed_plan(events).strip().split("\n")
    )


def test_quote_parsing_is_skipped_when_no_file_contains_quotes(
    spark, folder_of, without_python
):
    unquoted_df = read_csv(
        spark, folder_of(HEADER + "1,1,,v\r\n", HEADER + "2,1.0, ,\n"), PROPERTIES
    )
    assert_rows_equal(unquoted_df, [(1, 1, None, "v"), (2, 1, " ", None)])
    assert "regexp_extract_all" not in get_executed_plan(unquoted_df)
    mixed_df = read_csv(
        spark, folder_of(HEADER + "1,1,,v\r\n", HEADER + '2,"1","","a,b"\n'), PROPERTIES
    )
    assert_rows_equal(mixed_df, [(1, 1, None, "v"), (2, 1, None, "a,b")])
    assert "Join" not in get_executed_plan(mixed_df)


def test_header_shared_by_multiline_files_counts_once_toward_limit(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_HEADERS", 2)
    df = read_csv(
        spark, folder_of(*(f'{HEADER}{ts},1,p,"a\nb"\n' for ts in range(5))), PROPERTIES
    )
    assert_rows_equal(df, [(ts, 1, "p", "a\nb") for ts in range(5)])


def test_category_tree_preserves_extra_columns_without_python_udfs(
    spark, folder_of, without_python
):
    folder = folder_of(
        'categoryid,name,parentid\n1,"a, ""b""",\n', "parentid,categoryid\r\n1,2\r\n"
    )
    categories = read_category_tree(spark, folder)
    assert_rows_equal(categories, [(1, None, 'a, "b"'), (2, 1, None)])
    assert not re.search("Python|Arrow|Exchange hash", get_executed_plan(categories))


def test_merge_features_uses_no_python_udfs(spark, odd_dir, without_python):
    assert (
        features.merge_features(spark, odd_dir).where("user_total_views > 0").count()
        > 0
    )


def test_repeated_header_line_is_parsed_as_data(spark, folder_of, without_python):
    folder = folder_of(
        "property,value\na,b\nproperty,value\nproperty,value\n",
        "value,property\nproperty,value\n",
    )
    expected = [("a", "b"), *[("property", "value")] * 2, ("value", "property")]
    assert_rows_equal(
        read_property_files(spark, [folder]).select("property", "value"), expected
    )
    with pytest.raises(PySparkException, match="unreadable timestamp"):
        read_csv(spark, folder_of(HEADER * 2, HEADER), PROPERTIES).collect()


def test_multiline_value_materializes_only_a_few_lines_of_its_file(
    spark, folder_of, configured, monkeypatch
):
    materialized_dfs = []
    materialize = csv_records.materialize
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(csv_records, "LOOKAHEAD_BYTES", 100)
    # The quoted value contains a line identical to a real record in the same file.
    multiline_csv = (
        HEADER
        + make_csv_lines(range(10_000))
        + '0,2,p,"a\n7,1,p,v\nb"\n'
        + make_csv_lines(range(10_000, 20_000))
    )
    with configured({"spark.sql.files.maxPartitionBytes": 100_000}):
        result_df = read_csv(
            spark,
            folder_of(multiline_csv, HEADER + make_csv_lines(range(20_000, 30_000))),
            PROPERTIES,
        )
    assert_rows_equal(
        result_df,
        [(0, 2, "p", "a\n7,1,p,v\nb"), *((ts, 1, "p", "v") for ts in range(30_000))],
    )
    assert max(df.count() for df in materialized_dfs) < 40 and not re.search(
        "Python|Arrow", get_executed_plan(result_df)
    )
    (traced_df,) = (df for df in materialized_dfs if "place" in df.columns)
    assert traced_df.select("file").distinct().count() == 1


def test_parses_multiline_value_spanning_splits_beyond_lookahead(
    spark, folder_of, configured, monkeypatch
):
    monkeypatch.setattr(csv_records, "LOOKAHEAD_BYTES", 20)
    monkeypatch.setattr(csv_records, "_MAX_NAMED_FILES", 0)
    value = make_csv_lines(range(300))
    with configured({"spark.sql.files.maxPartitionBytes": 1_000}):
        df = read_csv(
            spark,
            folder_of(f'{HEADER}1,2,p,"{value}"\n5,1,p,v\n', HEADER + "6,1,p,v"),
            PROPERTIES,
        )
        assert_rows_equal(df, [(1, 2, "p", value), (5, 1, "p", "v"), (6, 1, "p", "v")])
