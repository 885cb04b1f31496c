"""End-to-end tests for the jobs and CLI, using input files written by Python's csv module."""

import csv
from unittest.mock import patch

import pytest

from kerbside.cli import main
from kerbside.functions.calendar import format_date_column
from kerbside.jobs import report_exports, table_load, trip_reports, zone_graph
from kerbside.jobs.inputs import CsvInputs
from kerbside.plans import zone_graph as graph_plans
from kerbside.plans.catalog import discover_queries, get_reference_sql
from kerbside.plans.streams import STREAM_MONTHLY_TOTALS_SQL
from kerbside.schema import TRIP_COLUMNS
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table
from kerbside.streaming.trips import read_running_totals
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    make_trip,
)


@pytest.fixture
def inputs(tmp_path):
    """Write the edge-case trips and zones as CSV files, with their columns in reverse order."""
    headers = {
        "trips": TRIP_COLUMNS,
        "zones": ("LocationID", "Borough", "Zone", "service_zone"),
    }
    (tmp_path / "in").mkdir()
    for name, header in headers.items():
        with (tmp_path / "in" / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                row[::-1] for row in [header, *make_edge_case_tables()[name]]
            )
    return str(tmp_path / "in")


@pytest.fixture(scope="module")
def same_tables(spark, awkward_dir, tmp_path_factory):
    """Write the edge-case tables as Parquet with empty strings as null, since CSV cannot distinguish them."""
    folder = tmp_path_factory.mktemp("as_read")
    for name in make_edge_case_tables():
        df = spark.read.parquet(f"{awkward_dir}/{name}.parquet").replace("", None)
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def read_exported_rows(folder):
    (csv_path,) = folder.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_report_job(spark, inputs, same_tables, tmp_path, capsys):
    reports = trip_reports.run(spark, CsvInputs(inputs), str(tmp_path))

    assert len(reports) == 15
    for name, report_df in reports.items():
        assert_matches_sql(
            format_date_column(report_df),
            get_reference_sql(discover_queries()[name]),
            same_tables,
        )
    for name, folder in trip_reports.EXPORTS.items():
        header, *rows = read_exported_rows(tmp_path / folder)
        assert header == reports[name].columns
        assert [label for label, _ in rows] == [
            label for label, _ in collect_rows(reports[name])
        ]
    stdout = capsys.readouterr().out
    assert all(
        title in stdout for title in [*reports, "corridor_trips", "|-- pickup_borough"]
    )

    union_rows = collect_rows(trip_reports.union_reports(reports))
    route, uber, lyft, total = reports["top_routes_by_business"].first()
    assert ("top_routes_by_business", route, str(uber), str(lyft), total) in union_rows
    (row_count,) = reports["enriched_trip_count"].first()
    assert ("enriched_trip_count", None, None, None, row_count) in union_rows

    with pytest.raises(SystemExit, match="already exists"):
        main(["reports", inputs, str(tmp_path)])


def test_long_reports_and_names_are_printed_without_truncation(spark, tmp_path, capsys):
    zone_name = "Quay " * 100 + "End"
    businesses = [f"Firm{i}" for i in range(130)]
    trips = (
        ",".join(make_trip(business=business, dropoff_location=1))
        for business in businesses
    )
    (tmp_path / "trips.csv").write_text("\n".join([HEADER, *trips]))
    (tmp_path / "zones.csv").write_text(
        f"locationid,borough,zone,service_zone\n1,B,{zone_name},Core"
    )
    main(["reports", str(tmp_path), str(tmp_path / "out")])
    stdout = capsys.readouterr().out
    assert all(stdout.count(f"|{business}-1") == 3 for business in businesses)
    assert f"{zone_name} to {zone_name}" in stdout and "only showing" not in stdout


def test_report_exports_are_complete_and_ordered(spark, inputs, same_tables, tmp_path):
    manifest = report_exports.run(
        spark, CsvInputs(inputs), str(tmp_path / "out")
    ).collect()
    assert len(manifest) == len(list((tmp_path / "out").iterdir())) == 15
    for entry in manifest:
        header, *rows = read_exported_rows(tmp_path / "out" / entry.export_name)
        assert (entry.header, entry.row_count) == (",".join(header), len(rows))
        report_df = discover_queries()[entry.report](spark, same_tables)
        labels = [
            ["" if v is None else str(v) for v in row[:-1]]
            for row in collect_rows(report_df)
        ]
        is_sorted = entry.report.startswith(("top", "monthly", "daily"))
        assert header == report_df.columns
        assert_rows_equal(
            (tuple(row[:-1]) for row in rows), map(tuple, labels), ordered=is_sorted
        )
    with pytest.raises(SystemExit, match="already exists"):
        main(["export", inputs, str(tmp_path / "out")])


def test_load_recovers_from_failed_commit_and_is_idempotent(
    spark, inputs, same_tables, tmp_path
):
    tables_dir = str(tmp_path / "tables")
    with patch.object(TableStore, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        main(["load", inputs, tables_dir])
    assert not TableStore(spark, tables_dir).has("trips")
    main(["load", inputs, tables_dir])
    profile_df = table_load.run(spark, CsvInputs(inputs), tables_dir)
    assert ("zones", "locationid", 12, 1, 9, 12) in collect_rows(profile_df)
    for name in ("trips", "zones"):
        actual_df = read_table(spark, tables_dir, name)
        expected_df = read_table(spark, same_tables, name)
        assert_rows_equal(actual_df.select(expected_df.columns), expected_df)


def test_query_reads_csv_files_from_bucket(
    spark, inputs, same_tables, tmp_path, monkeypatch
):
    monkeypatch.setenv("DATA_REPOSITORY_BUCKET", f"file://{inputs}")
    monkeypatch.setenv("BUCKET_NAME", f"file://{tmp_path}/mine")
    main(["query", "route_summary", "", "--csv", "--buckets", "--save", "routes"])
    saved_df = spark.read.parquet(f"{tmp_path}/mine/routes")
    assert_matches_sql(
        saved_df, get_reference_sql(discover_queries()["route_summary"]), same_tables
    )


def test_quoted_newline_fails_job_with_multi_line_hint(spark, inputs, tmp_path):
    (tmp_path / "in" / "trips.csv").write_text(
        HEADER + "\n" + ",".join(make_trip(date='"1\n2"'))
    )
    with pytest.raises(SystemExit, match="--multi-line.*trips.csv"):
        main(["reports", inputs, str(tmp_path / "out")])


def test_graph_job(spark, inputs, same_tables):
    summary_df = zone_graph.run(spark, CsvInputs(inputs))
    sql_by_metric = {
        "vertices": graph_plans.GRAPH_VERTICES_SQL,
        "edges": graph_plans.GRAPH_EDGES_SQL,
        "triplets": graph_plans.GRAPH_TRIPLETS_SQL,
        "same_attribute_pairs": graph_plans.SAME_ATTRIBUTE_PAIRS_SQL,
    }
    with connect_duckdb(same_tables) as conn:
        counts = [
            (name, None, float(len(conn.sql(sql))))
            for name, sql in sql_by_metric.items()
        ]
        ranks = conn.sql(graph_plans.TOP_RANKED_ZONES_SQL).fetchall()
    assert_rows_equal(summary_df, counts + [("pagerank", *row) for row in ranks])


def test_missing_column_fails_job_before_writing(spark, inputs, tmp_path):
    (tmp_path / "in" / "trips.csv").write_text("business,pickup_location\nUber,1\n")
    for command in (["reports", inputs, str(tmp_path / "out")], ["graph", inputs]):
        with pytest.raises(SystemExit, match="trips.csv lacks .* dropoff_location"):
            main(command)
    assert not (tmp_path / "out").exists()


def test_publish_writes_only_to_user_bucket(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setenv("DATA_REPOSITORY_BUCKET", f"file://{inputs}")
    monkeypatch.setenv("BUCKET_NAME", f"file://{tmp_path}/mine")
    main(["publish", "", "2024"])
    export_names = {folder.name for folder in (tmp_path / "mine" / "2024").iterdir()}
    assert export_names == {"trip_counts1.csv", "profits.csv", "driver_pay.csv"}
    assert {file.name for file in (tmp_path / "in").iterdir()} == {
        "trips.csv",
        "zones.csv",
    }


def test_queries_run_by_name_with_typed_parameters(
    spark, awkward_dir, tmp_path, capsys
):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())

    main(
        [
            "query",
            "trip_preview",
            awkward_dir,
            "--set",
            "rows=3",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 3

    main(["query", "monthly_profit", awkward_dir, "--set", f"output={tmp_path}"])
    assert read_exported_rows(tmp_path / "profits.csv")[0] == ["business", "profit_sum"]
    with pytest.raises(SystemExit, match="already exists"):
        main(
            [
                "query",
                "monthly_profit",
                f"{tmp_path}/never_read",
                "--set",
                f"output={tmp_path}",
            ]
        )

    with pytest.raises(SystemExit, match="no parameter colour"):
        main(["query", "trip_preview", awkward_dir, "--set", "colour=red"])


def test_stream_runs_from_cli(spark, same_tables, tmp_path):
    zone_args = ["--zones", f"{same_tables}/zones.parquet"]
    main(
        ["stream", "totals", f"{same_tables}/trips.parquet", str(tmp_path), *zone_args]
    )
    assert_matches_sql(
        read_running_totals(spark, str(tmp_path)),
        STREAM_MONTHLY_TOTALS_SQL,
        same_tables,
    )
