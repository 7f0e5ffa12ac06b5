"""Tests for CSV parsing with one or many input splits. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from shelfrank import limits
from shelfrank.schemas import PROPERTIES
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.csv_records import CsvError
from shelfrank.sources.parquet import SchemaError
from shelfrank.sources.raw import read_category_tree
from tests.helpers import assert_rows_equal

HEADER = "timestamp,itemid,property,value"


@pytest.fixture(params=[2**27, 29], ids=["whole", "split"])
def folder_of(request, tmp_path, configured):
    """Yield a function that writes CSV files to one folder, to be read whole or in splits of one or two lines."""

    def write_files(*contents):
        for i, text in enumerate(contents):
            (tmp_path / f"{i}.csv").write_bytes(text.encode())
        return str(tmp_path)

    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.files.maxPartitionNum": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with configured(settings):
        yield write_files


def test_handles_mixed_line_endings_and_column_orders(spark, folder_of):
    folder = folder_of(
        f"{HEADER}\r\n1,1,p,a\n2,1,p,b\n3,1,p,c",
        f"{HEADER}\n4,1,p,0\r\n5,1,p,12\r\n",
        f'{HEADER}\n6,1,p,27" monitor\n7,1,p,"a,b"\r\n',
        "value,property,itemid,timestamp\r\nd,p,1,8\r\n",
        "",
    )
    values = ["a", "b", "c", "0", "12", '27" monitor', "a,b", "d"]
    assert_rows_equal(
        read_csv(spark, folder, PROPERTIES),
        [(ts, 1, "p", value) for ts, value in enumerate(values, 1)],
    )


def test_category_tree_preserves_extra_columns(spark, folder_of):
    folder = folder_of(
        "categoryid,parentid\r\n1,\n2,1\n", 'the.name,parentid,categoryid\n"a\nb",2,3\n'
    )
    assert_rows_equal(
        read_category_tree(spark, folder),
        [(1, None, None), (2, 1, None), (3, 2, "a\nb")],
    )


def test_quote_and_line_break_parsing_matches_python_csv_module(spark, folder_of):
    rng = random.Random(0)

    def make_field():
        quoted = (
            '"'
            + "".join(
                rng.choices(['""', "\n", "\r\n", ",", "text"], k=rng.randint(0, 9))
            )
            + '"'
        )
        return rng.choice([quoted, quoted, 'bare"', 'two""', ""])

    records = [
        f"{ts},1,{make_field()},{make_field()}" + rng.choice(["\n", "\r\n", "\n\n"])
        for ts in range(24)
    ]
    body = "".join(records) + '24,1,p,"' + "no quote on this line\n" * 5 + '"'
    parsed = filter(None, csv.reader(io.StringIO(body, newline="")))
    expected = [
        (int(ts), 1, name or None, value or None) for ts, _, name, value in parsed
    ]
    assert len(expected) == 25
    assert_rows_equal(
        read_csv(spark, folder_of(f"{HEADER}\n{body}"), PROPERTIES), expected
    )


@pytest.mark.parametrize("record", ["2,1,p", "2,1,p,v,extra", '2,1,p,"v"x'])
def test_malformed_record_raises_even_on_count(spark, folder_of, record):
    with pytest.raises(PySparkException, match="wrong number of fields"):
        read_csv(spark, folder_of(f"{HEADER}\n1,1,p,v\n{record}\n"), PROPERTIES).count()


@pytest.mark.parametrize(("ending", "record_bytes"), [("", 2**20), ('2,1,p,27"\n', 50)])
def test_unclosed_quote_raises_instead_of_consuming_rest_of_file(
    spark, folder_of, configured, ending, record_bytes
):
    folder = folder_of(f'{HEADER}\n1,1,p,"stray\n' + "2,1,p,v\n" * 10 + ending)
    with configured({limits.RECORD_BYTES.key: record_bytes}), pytest.raises(
        CsvError, match='not closed.*"stray'
    ):
        read_csv(spark, folder, PROPERTIES)


def test_required_columns_are_validated_per_file(spark, folder_of):
    with pytest.raises(SchemaError, match="value"):
        read_csv(
            spark,
            folder_of(f"{HEADER}\n1,1,p,v\n", "timestamp,itemid,property\n1,1,p\n"),
            PROPERTIES,
        )
