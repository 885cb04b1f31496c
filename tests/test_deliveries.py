"""Tests for ingesting delivery files. All files, including malformed ones, are synthetic."""

import csv
import io

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from kerbside.schema import DELIVERY_SCHEMA, TRIP_COLUMNS
from kerbside.sources.deliveries import (
    check_deliveries,
    list_deliveries,
    read_deliveries,
    scan_deliveries,
)
from tests.awkward_tables import make_edge_case_deliveries
from tests.support import HEADER, arrow_table, assert_rows_equal, collect_rows, table

LINE = "1,2,3,4,5,6,7,8,9"
FIELDS = tuple(LINE.split(","))


def files(spark, *contents):
    return table(spark, enumerate(contents), "delivery_id bigint, content string")


def read_folder(spark, folder):
    return read_deliveries(spark, list_deliveries(spark, str(folder)))


def test_parses_each_file_using_its_own_header(spark):
    reversed_header = ",".join(reversed(TRIP_COLUMNS))
    parsed_df = scan_deliveries(
        files(
            spark,
            f"{HEADER}\n{LINE}",
            f"\ufeff\r\n  \n{reversed_header.upper()}\r\n\r\n{LINE[::-1]}\r\n",
            f'"note, free",{HEADER},business\n"a, b",{LINE},second\n',
            f"{HEADER.replace('date', ' date')}\n{LINE}",
            f"{LINE}\n{LINE}",
            None,
        )
    )
    assert_rows_equal(parsed_df, [(delivery_id, *FIELDS) for delivery_id in range(3)])


def test_parses_ragged_lines_and_repeated_header(spark):
    content = "\n".join(
        [HEADER, HEADER, ' a ,"",,NA', f"{LINE},10", "\t", ",", 'x,"cut']
    )
    expected = [
        TRIP_COLUMNS,
        (" a ", None, None, "NA"),
        FIELDS,
        ("\t",),
        (),
        ("x", '"cut'),
    ]
    padded_rows = [(0, *row, *[None] * (len(FIELDS) - len(row))) for row in expected]
    assert_rows_equal(scan_deliveries(files(spark, content)), padded_rows)


def test_handles_very_long_fields_and_many_blank_lines(spark):
    long_value = 'a,"' * 20_000
    content = "\n" * 50_000 + HEADER + '\n"' + long_value.replace('"', '""') + '",2'
    assert collect_rows(scan_deliveries(files(spark, content)))[0][1:3] == (
        long_value,
        "2",
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(*[st.text('a é,"\\', max_size=4)] * len(FIELDS)), min_size=10
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([TRIP_COLUMNS, *rows])
    expected = [(0, *(field or None for field in row)) for row in rows]
    assert_rows_equal(scan_deliveries(files(spark, buffer.getvalue())), expected)


def test_check_reports_status_and_ragged_lines(spark):
    partial_header = HEADER.replace("business,", "").replace(",date", "")
    ragged_csv = f'{HEADER}\n{LINE}\n"1,1"{LINE[1:]}\n\n1,2\n{LINE},\n'
    assert_rows_equal(
        check_deliveries(
            files(
                spark,
                None,
                "\ufeff \r\n ",
                HEADER,
                ragged_csv,
                f"{partial_header}\n{LINE}",
            )
        ),
        [
            (0, "empty", None, 0, 0),
            (1, "empty", None, 0, 0),
            (2, "ok", None, 0, 0),
            (3, "ok", None, 4, 2),
            (4, "missing_columns", "business,date", 1, 1),
        ],
    )


def test_files_in_single_row_group_are_parsed_in_parallel(spark, tmp_path):
    contents = enumerate(["\n".join([HEADER, *[LINE] * 500])] * 100)
    deliveries = arrow_table(contents, "delivery_id bigint, content string")
    pq.write_table(
        deliveries, tmp_path / "files.parquet", compression="none", use_dictionary=False
    )
    parsed_df = scan_deliveries(spark.read.parquet(str(tmp_path)))
    rows_per_partition = dict(
        collect_rows(parsed_df.groupBy(spark_partition_id()).count())
    )
    assert sum(rows_per_partition.values()) == 50_000
    assert len(rows_per_partition) == min(3, spark.sparkContext.defaultParallelism)


def test_folder_and_table_sources_produce_same_trips(spark, tmp_path):
    deliveries = make_edge_case_deliveries()
    for delivery_id, name, _, content in deliveries:
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / str(delivery_id)).write_bytes((content or "").encode())
    expected_df = scan_deliveries(table(spark, deliveries, DELIVERY_SCHEMA))
    folder_df = read_folder(spark, tmp_path).withColumn(
        "delivery_id", expr("bigint(file_name)")
    )
    assert_rows_equal(scan_deliveries(folder_df), expected_df)


def test_files_in_flat_folder_get_unique_delivery_ids(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(HEADER)
    actual = collect_rows(
        read_folder(spark, tmp_path).select("delivery_id", "file_name")
    )
    assert sorted(dict(actual).values()) == ["a.csv", "b.csv"]
