"""Tests for reading and writing CSV. All data, including malformed input, is synthetic."""

import csv

import pytest

from kerbside.schema import MissingColumnsError
from kerbside.sources.csv_files import export_csv, read_csv, read_export, write_csv
from tests.support import assert_rows_equal, table

SINGLE_LINE_VALUES = [
    "NA",
    "N/A",
    "null",
    " both ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "#x",
]
SINGLE_LINE_VALUES += ["Côte", "Côte", "\U0001f695", "\ttab", "x" * 100_000, None]
MULTI_LINE_VALUES = ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "end\n\n"]


def test_export_writes_single_sorted_file_that_round_trips(spark, tmp_path):
    rows = [
        (text, text, number)
        for number, text in enumerate(SINGLE_LINE_VALUES + MULTI_LINE_VALUES)
    ]
    report_df = table(
        spark, rows, "first string, second string, number bigint"
    ).repartition(4)
    path = tmp_path / "report.csv"
    export_csv(report_df, str(path), order=["number"])

    assert_rows_equal(
        read_export(spark, str(path), report_df.schema), rows, ordered=True
    )
    (file,) = path.glob("*.csv")
    with file.open(newline="", encoding="utf-8") as stream:
        header, *records = csv.reader(stream)
    assert header == report_df.columns
    assert records == [
        [first or "", second or "", str(number)] for first, second, number in rows
    ]


def test_empty_export_includes_header(spark, tmp_path):
    export_csv(table(spark, [], "a string, b int"), str(tmp_path / "out"))
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == ["a,b\n"]


def test_export_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "kept.csv").write_text("a\n1\n")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["kept.csv"]


@pytest.mark.parametrize(
    "texts, multi_line",
    [(SINGLE_LINE_VALUES, False), (SINGLE_LINE_VALUES + MULTI_LINE_VALUES, True)],
)
def test_csv_round_trip_preserves_values(spark, tmp_path, texts, multi_line):
    rows = [*zip(texts, reversed(texts)), ("a", "b"), (None, None)]
    write_csv(table(spark, rows, "a string, b string"), str(tmp_path / "in"))
    df = read_csv(spark, str(tmp_path / "in"), ["a", "b"], multi_line=multi_line)
    assert_rows_equal(df, rows)
    assert df.count() == len(rows)


@pytest.mark.parametrize("multi_line", [False, True])
def test_resolves_columns_by_name_in_spreadsheet_export(spark, tmp_path, multi_line):
    (tmp_path / "in.csv").write_bytes(
        "\ufeffZone;Extra;LocationID\r\nNA;x;07\r\n".encode()
    )
    df = read_csv(
        spark,
        str(tmp_path),
        ["locationid", "zone"],
        delimiter=";",
        multi_line=multi_line,
    )
    assert df.dtypes == [
        ("zone", "string"),
        ("Extra", "string"),
        ("locationid", "string"),
    ]
    assert_rows_equal(df.select("locationid", "zone"), [("07", "NA")])


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n1,2\n")
    with pytest.raises(MissingColumnsError, match="c, d; it has: a, b"):
        read_csv(spark, str(tmp_path), ["a", "c", "d"])


@pytest.mark.parametrize("multi_line", [False, True])
def test_parses_each_file_using_its_own_header(spark, tmp_path, multi_line):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two [2].csv").write_text("B,extra,A\n4,x,3\n")
    (tmp_path / "three.csv").write_text("a,b\nb,a\n")
    (tmp_path / "nothing.csv").touch()
    df = read_csv(spark, str(tmp_path), ["a", "b"], multi_line=multi_line)
    assert_rows_equal(df, [("1", "2", None), ("3", "4", "x"), ("b", "a", None)])
    with pytest.raises(MissingColumnsError, match="one.csv lacks"):
        read_csv(spark, str(tmp_path), ["extra"], multi_line=multi_line)


@pytest.mark.parametrize("line", ['"x\ny",2,3', '1,"x\ny",3', '1,2,"x\ny"'])
def test_quoted_newline_raises_without_multi_line(spark, tmp_path, line):
    (tmp_path / "in.csv").write_text(f"a,b,c\n{line}\n")
    df = read_csv(spark, str(tmp_path), ["a"])
    for action in (
        df.count,
        df.filter("a = 'none' AND c = 'such'").select("b").collect,
    ):
        with pytest.raises(Exception, match="--multi-line"):
            action()


def test_keeps_rows_with_missing_or_extra_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n"short"\n1,2,long\n')
    assert_rows_equal(
        read_csv(spark, str(tmp_path), ["a"]), [("short", None), ("1", "2")]
    )
