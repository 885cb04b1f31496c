"""Analyse hired-car trips with Spark."""

import argparse
import inspect
import re
import time
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import SparkSession

from kerbside.analytics.enrichment import enrich_trips, with_pickup_seconds
from kerbside.jobs import (
    bucket_reports,
    report_exports,
    table_load,
    trip_reports,
    zone_graph,
)
from kerbside.jobs.display import preview, show
from kerbside.jobs.inputs import CsvInputs
from kerbside.plans.catalog import Query, discover_queries
from kerbside.schema import MESSAGE_SCHEMA, TRIP_SCHEMA, MissingColumnsError
from kerbside.session import build_session
from kerbside.sources.csv_files import MULTI_LINE_ERROR
from kerbside.sources.object_store import BucketSettingsError, ObjectStore
from kerbside.sources.scratch import checkpoint, new_folder
from kerbside.streaming import feed, ingest, trips
from kerbside.streaming.sources import read_landing_stream

_TRIP_STREAMS = ("trips", "totals", "leaderboard", "waits")
_FEED_STREAMS = ("corrections", "lateness")
_OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process's arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (
        AnalysisException,
        BucketSettingsError,
        FileExistsError,
        MissingColumnsError,
    ) as error:
        raise SystemExit(f"kerbside: {error}") from error
    except (Py4JJavaError, PySparkException) as error:
        if error_match := re.search(
            f"{re.escape(MULTI_LINE_ERROR)} [(].*[)]", str(error)
        ):
            raise SystemExit(f"kerbside: {error_match[0]}") from error
        raise


def _reports(options: argparse.Namespace) -> None:
    """Run all standard reports on the CSV inputs and export the monthly ones."""
    spark = _create_spark_session(options, "reports")
    trip_reports.run(
        spark, _build_csv_inputs(options), _resolve_output_path(options, options.output)
    )


def _export(options: argparse.Namespace) -> None:
    """Run all standard reports on the CSV inputs and save each as a CSV file."""
    spark = _create_spark_session(options, "export")
    show(
        "saved",
        report_exports.run(
            spark,
            _build_csv_inputs(options),
            _resolve_output_path(options, options.output),
        ),
    )


def _load(options: argparse.Namespace) -> None:
    """Load the CSV inputs into a data directory for queries and profile their columns."""
    spark = _create_spark_session(options, "load")
    profile = table_load.run(
        spark, _build_csv_inputs(options), _resolve_output_path(options, options.output)
    )
    show("stored", checkpoint(profile.orderBy("table_name", "column_name")))


def _graph(options: argparse.Namespace) -> None:
    """Build the zone graph from the CSV inputs, summarise it, and rank the zones."""
    show(
        "summary",
        checkpoint(
            zone_graph.run(
                _create_spark_session(options, "graph"), _build_csv_inputs(options)
            )
        ),
    )


def _publish(options: argparse.Namespace) -> None:
    """Export the monthly reports from the shared bucket's inputs to your own bucket."""
    published = bucket_reports.run(
        build_session("kerbside publish"),
        ObjectStore.from_environment(),
        options.input,
        options.output,
        trips_name=options.trips,
        zones_name=options.zones,
        multi_line=options.multi_line,
    )
    show("published", published)


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a data directory or on the CSV inputs."""
    query = discover_queries()[options.name]
    parameters = dict(_parse_query_parameter(query, setting) for setting in options.set)
    if "output" in parameters:
        parameters["output"] = _resolve_output_path(options, parameters["output"])
    spark = _create_spark_session(options, options.name)
    data_dir = _resolve_input_path(options, options.input)
    if options.csv:
        data_dir = new_folder(spark, "tables")
        table_load.load_tables(spark, _build_csv_inputs(options), data_dir)
    result = query(spark, data_dir, **parameters)
    if options.save:
        result.write.parquet(_resolve_output_path(options, options.save))
    else:
        preview(options.name, result, options.rows)


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job that reads from a landing directory."""
    if options.job != "lateness" and not options.zones:
        raise SystemExit(f"kerbside: the {options.job} job needs --zones")
    spark = _create_spark_session(options, f"stream {options.job}")
    landing_dir = _resolve_input_path(options, options.landing)
    output_dir = _resolve_output_path(options, options.output)
    zones = (
        spark.read.parquet(_resolve_input_path(options, options.zones))
        if options.zones
        else None
    )
    if options.job == "ingest":
        for _ in _poll_at_interval(spark, options.interval):
            ingest.ingest_folder(landing_dir, zones, output_dir, options.files)
        return
    schema = TRIP_SCHEMA if options.job in _TRIP_STREAMS else MESSAGE_SCHEMA
    stream_df = read_landing_stream(spark, landing_dir, schema, options.files)
    sink_args = (output_dir, options.interval)
    enrich = partial(
        enrich_trips,
        zones=zones,
        history=spark.read.schema(schema).parquet(landing_dir),
    )
    match options.job:
        case "trips":
            streaming_query = trips.start_trip_table(enrich(stream_df), *sink_args)
        case "totals":
            streaming_query = trips.start_running_totals(enrich(stream_df), *sink_args)
        case "leaderboard":
            streaming_query = trips.start_leaderboard(enrich(stream_df), *sink_args)
        case "waits":
            streaming_query = trips.start_wait_monitor(
                enrich(with_pickup_seconds(stream_df)), *sink_args
            )
        case "corrections":
            streaming_query = feed.start_corrected_totals(stream_df, zones, *sink_args)
        case "lateness":
            streaming_query = feed.start_lateness_monitor(stream_df, *sink_args)
    streaming_query.awaitTermination()


def _poll_at_interval(spark: SparkSession, interval: str | None) -> Iterator[None]:
    """Yield immediately, then again after each ``interval`` if one is set."""
    yield
    while interval:
        time.sleep(
            spark.sql(f"SELECT INTERVAL '{interval}'").first()[0].total_seconds()
        )
        yield


def _create_spark_session(options: argparse.Namespace, job_name: str) -> SparkSession:
    spark = build_session(f"kerbside {job_name}")
    if options.buckets:
        ObjectStore.from_environment().connect(spark)
    return spark


def _resolve_input_path(options: argparse.Namespace, path: str) -> str:
    """Resolve ``path`` against the input bucket if ``--buckets`` is set."""
    return (
        ObjectStore.from_environment().input_location(path) if options.buckets else path
    )


def _resolve_output_path(options: argparse.Namespace, path: str) -> str:
    """Resolve ``path`` against the output bucket if ``--buckets`` is set."""
    return (
        ObjectStore.from_environment().output_location(path)
        if options.buckets
        else path
    )


def _build_csv_inputs(options: argparse.Namespace) -> CsvInputs:
    input_dir = _resolve_input_path(options, options.input)
    return CsvInputs(input_dir, options.trips, options.zones, options.multi_line)


def _parse_query_parameter(query: Query, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` into a keyword argument of the type that the query declares."""
    name, _, raw_value = setting.partition("=")
    query_params = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in query_params:
        valid_names = ", ".join(query_params) or "none"
        raise SystemExit(
            f"kerbside: {query.__name__} has no parameter {name}; it has: {valid_names}"
        )
    return name, _OPTION_PARSERS.get(query_params[name].annotation, str)(raw_value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    reports = add_command("reports", _reports)
    export = add_command("export", _export)
    graph = add_command("graph", _graph)
    load = add_command("load", _load)
    publish = add_command("publish", _publish)
    add_command("list", _list)
    query = add_command("query", _query)
    stream = add_command("stream", _stream)

    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    for subparser in (reports, export, graph, load, publish, query):
        subparser.add_argument("input", help="the folder that holds the inputs")
        subparser.add_argument(
            "--trips", default=CsvInputs.trips_name, help="the trips' CSV name in it"
        )
        subparser.add_argument(
            "--zones", default=CsvInputs.zones_name, help="the zones' CSV name in it"
        )
        subparser.add_argument(
            "--multi-line", action="store_true", help="allow line breaks in fields"
        )
    for subparser in (reports, export, load, publish):
        subparser.add_argument("output", help="the folder to write to")
    for subparser in (reports, export, graph, load, query, stream):
        subparser.add_argument(
            "--buckets",
            action="store_true",
            help="folders lie in the environment's buckets",
        )

    query.add_argument(
        "--csv", action="store_true", help="start from the two CSV inputs"
    )
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    query.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    stream.add_argument("job", choices=["ingest", *_TRIP_STREAMS, *_FEED_STREAMS])
    stream.add_argument(
        "landing", help="where files arrive: CSV for ingest, else Parquet"
    )
    stream.add_argument("output", help="the folder for the job's tables and checkpoint")
    stream.add_argument("--zones", help="the zone lookup, as Parquet")
    stream.add_argument(
        "--interval", help='keep running, with a batch every, say, "1 minute"'
    )
    stream.add_argument(
        "--files", type=int, default=1000, help="the most files in one batch"
    )
    return parser
