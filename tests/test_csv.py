"""Tests for reading and writing CSV. The malformed values are synthetic test data."""

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from orderloom.functions.fields import cast_to_declared_type
from orderloom.model import MONEY, ORDER_ITEMS, ORDERS, SELLERS, TIMESTAMP, INTEGER
from orderloom.plans.delivery import csv_scan
from orderloom.plans.streams import stream_csv_load
from orderloom.scaling.skew import GROUP_ROWS_SETTING
from orderloom.sources.csv_files import CsvFiles
from orderloom.sources.formats import read_folders, replace_csv_tables, write_folder
from tests.comparing import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.side_by_side

PARSE_CASES = {
    INTEGER: {
        "7": 7,
        " 7.00 ": 7,
        "-007": -7,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "2.5", "1e3", "#7", " ", "\t7", "7L", "٧", None]
        ),
    },
    MONEY: {
        "9.995": Decimal("10.00"),
        "-0.005": Decimal("-0.01"),
        " 12 ": Decimal("12.00"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
        **dict.fromkeys(["1" * 17, "12,50", "1e2", "NaN", ".", "- 1"]),
    },
    TIMESTAMP: {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        " 2025-03-09T02:30:59.9999999Z ": datetime(2025, 3, 9, 2, 30, 59),
        "2024-03-02T02:00:00+03:00": datetime(2024, 3, 1, 23),
        "2024-12-31T23:45-00:30": datetime(2025, 1, 1, 0, 15),
        **dict.fromkeys(["31.05.2025", "2025-02-30", "2025-01-01T24:00"]),
        **dict.fromkeys(["2025-5-1", "2025", "now"]),
    },
}


def random_texts(count, alphabet="ab ,\"\\'#\té🪑"):
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)]


@pytest.mark.parametrize("data_type", PARSE_CASES, ids=str)
def test_casts_strings_to_declared_type(strained, data_type):
    raw_df = make_df(
        strained, [(text,) for text in PARSE_CASES[data_type]], "text string"
    )
    parsed_df = raw_df.select(
        "text", cast_to_declared_type("text", data_type).alias("value")
    )
    assert dict(collect_rows(parsed_df)) == PARSE_CASES[data_type]


def test_parsed_fields_match_python_csv_reader(spark, samples):
    expected, header = [], []
    lines_df = spark.read.parquet(f"{samples}/sf0.01/orders_csv.parquet")
    for file_name, line_no, line in sorted(collect_rows(lines_df)):
        fields = next(csv.reader([line]))
        if line_no == 1:
            header = fields
        elif line:
            record = dict(zip(header, fields, strict=False))
            values = (record.get(column) or None for column in ORDERS.columns)
            expected.append((file_name, line_no, *values, len(fields) - len(header)))
    assert_same_rows(collect_rows(csv_scan(spark, samples / "sf0.01")), expected)


def test_files_split_across_tasks_preserve_line_numbers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    names = [*random_texts(400), '"' * 5_000]
    with open(
        tmp_path / "large.csv", "w", newline="", encoding="utf-8-sig"
    ) as large_file:
        csv.writer(large_file).writerows(
            [("id", "name"), (), *enumerate(names, start=3)]
        )
    with gzip.open(tmp_path / "packed.csv.gz", "wt") as gzip_file:
        gzip_file.write("name,id\nlast,2")
    (tmp_path / "blank.csv").touch()

    records_df = CsvFiles.read(session, str(tmp_path)).records(SELLERS)
    expected = [
        (line_no, str(line_no), name)
        for line_no, name in enumerate(["last", *names], 2)
    ]
    assert_same_rows(collect_rows(records_df.select("line_no", "id", "name")), expected)


@pytest.mark.parametrize("large", [False, True], ids=["plain", "sliced"])
def test_randomly_quoted_records_match_python_csv_reader(spark, tmp_path, large):
    session = spark.newSession()
    rng = random.Random(5)
    expected = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set(GROUP_ROWS_SETTING, "20" if large else "100000")
    for file_index, quote_weight in enumerate((0.2, 2, 6)):
        tokens = rng.choices(
            ["a", "é", ",", '"', "\n", "\r\n"], [4, 1, 3, quote_weight, 2, 1], k=4000
        )
        # The suffix ends the last line outside a quoted field, whether or not one was open.
        text = "id,name\n" + "".join(tokens) + 'a"\n'
        (tmp_path / f"{file_index}.csv").write_text(text, encoding="utf-8", newline="")
        reader = csv.reader(io.StringIO(text, newline=""))
        line_no = 1
        for fields in reader:
            if fields and line_no > 1:
                values = (field or None for field in [*fields, ""][:2])
                expected.append((line_no, *values, len(fields) - 2))
            line_no = reader.line_num + 1
    records_df = CsvFiles.read(session, str(tmp_path)).records(SELLERS)
    assert_same_rows(collect_rows(records_df.drop("file_name", "line")), expected)


def test_stream_loads_files_with_cr_line_endings(spark, tmp_path):
    (tmp_path / "order_items").mkdir()
    lines = [",".join(ORDER_ITEMS.columns), "1,A,1,2.00,1.00", "2,B,1,3.00,1.00"]
    (tmp_path / "order_items" / "first.csv").write_bytes("\r".join(lines).encode())
    load_log_df = stream_csv_load(spark, tmp_path, output=tmp_path / "out")
    assert collect_rows(load_log_df["accepted_count", "rejected_count"]) == [(2, 0)]


def test_csv_overwrite_replaces_rows_and_preserves_unrelated_files(spark, tmp_path):
    replace_csv_tables(
        spark, str(tmp_path), {"numbers": spark.range(0, 40, numPartitions=4)}
    )
    (tmp_path / "numbers" / "notes.txt").write_text("mine")
    written_tables = replace_csv_tables(
        spark, str(tmp_path), {"numbers": spark.range(50, 56, 1, 2)}
    )
    part_contents = [
        path.read_text().split() for path in sorted(tmp_path.glob("*/*.csv"))
    ]
    assert part_contents == [
        ["id", "50", "51", "52"],
        ["id", "53", "54", "55"],
        ["id"],
        ["id"],
    ]
    assert written_tables["numbers"].count() == 6 and [
        path.name for path in tmp_path.iterdir()
    ] == ["numbers"]
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "mine"


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [*random_texts(600, 'a ,"\\#\t\n\r\x00\ufeffé'), "NA", "null", '""']
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    df = make_df(spark, rows, "first string, id bigint, last string")
    write_folder(df, f"{tmp_path}/out", "csv")
    assert_same_rows(
        collect_rows(read_folders(spark, [f"{tmp_path}/out"], df.schema, "csv")), rows
    )
