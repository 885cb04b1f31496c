"""Test that streaming jobs produce correct results across failures and restarts."""

import os
import time
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.analytics.enrichment import enrich_trips, with_pickup_seconds
from kerbside.plans import streams
from kerbside.plans.catalog import get_reference_sql
from kerbside.schema import DELIVERY_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA
from kerbside.session import SHUFFLE_PARTITIONS, derive_session
from kerbside.sources.store import TableStore
from kerbside.streaming import feed, ingest, trips
from kerbside.streaming.sinks import start_update_sink
from kerbside.streaming.sources import read_landing_stream, replay_table
from tests.support import (
    SECONDS_PER_DAY,
    HEADER,
    NEW_YEAR_2023,
    ZONE_SCHEMA,
    ZONES,
    arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    table,
    make_trip,
)


def backdate(file, days):
    os.utime(file, (time.time() - days * SECONDS_PER_DAY,) * 2)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that adds a Parquet file to the landing directory and returns a stream over it."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def land_rows(schema, *rows, days_old=0):
        file = landing_dir / f"{next(file_counter)}.parquet"
        pq.write_table(arrow_table(rows, schema), file)
        backdate(file, days_old)
        return read_landing_stream(spark, str(landing_dir), schema, files_per_batch=1)

    return land_rows


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_monthly_totals,
        streams.stream_top_routes,
        streams.stream_sliding_wait,
        streams.stream_csv_ingest,
        streams.stream_corrected_totals,
        streams.stream_late_messages,
    ],
)
def test_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, output, monkeypatch, query
):
    original_commit = TableStore.commit
    failure_points = iter([None, "before", "after"])

    def failing_commit(store):
        failure_point = next(failure_points, None)
        if failure_point != "before":
            original_commit(store)
        if failure_point:
            raise OSError("stopped by the test")

    monkeypatch.setattr(TableStore, "commit", failing_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            query(spark, awkward_dir, output)
    assert_matches_sql(
        query(spark, awkward_dir, output), get_reference_sql(query), awkward_dir
    )
    assert TableStore(spark, output).version == 3


def test_trip_table_is_idempotent_on_batch_replay(spark, awkward_dir, tmp_path):
    streams.stream_enriched_trips(spark, awkward_dir, str(tmp_path))
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*2*"):
        commit_file.unlink()
    stored_df = streams.stream_enriched_trips(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(stored_df, streams.STREAM_ENRICHED_TRIPS_SQL, awkward_dir)


def test_leaderboard_updates_after_each_batch(spark, zones, land, output):
    def process_and_get_top_route(*rows):
        stream = enrich_trips(land(TRIP_SCHEMA, *rows), zones)
        trips.start_leaderboard(stream, output).awaitTermination()
        return collect_rows(trips.read_leaderboard(spark, output))[0]

    ferry_trip = make_trip(business="Lyft", dropoff_location=3)
    assert process_and_get_top_route(make_trip(), make_trip(), ferry_trip) == (
        "Docks to Heights",
        2,
        0,
        2,
    )
    assert process_and_get_top_route(ferry_trip, ferry_trip) == (
        "Docks to Ferry",
        0,
        3,
        3,
    )


def test_small_aggregates_limit_state_partitions_without_changing_session(
    spark, awkward_dir, tmp_path
):
    caller_session = derive_session(spark, {SHUFFLE_PARTITIONS: "2000"})
    caller_session.conf.set = lambda *setting: pytest.fail(
        f"the caller's session was given {setting}"
    )
    streams.stream_monthly_totals(caller_session, awkward_dir, str(tmp_path))
    assert 0 < len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) <= 32
    assert caller_session.conf.get(SHUFFLE_PARTITIONS) == "2000"


def test_very_late_trip_updates_past_windows(spark, zones, land, output):
    land(TRIP_SCHEMA, make_trip(date=899, request_to_pickup=10))
    land(TRIP_SCHEMA, make_trip(date=4102444800), make_trip(date="never"))
    stream = land(TRIP_SCHEMA, make_trip(date=900, request_to_pickup=30))
    enriched_df = enrich_trips(with_pickup_seconds(stream), zones)
    trips.start_wait_monitor(enriched_df, output).awaitTermination()
    assert_rows_equal(
        trips.read_wait_windows(spark, output)
        .filter("window_start < 10000")
        .drop("pickup_borough"),
        [
            (-2700, 1, 10.0),
            (-1800, 2, 20.0),
            (-900, 2, 20.0),
            (0, 2, 20.0),
            (900, 1, 30.0),
        ],
    )


def test_correction_regroups_trip_and_retracts_infinite_pay(spark, zones, land, output):
    def process_and_get_totals(*messages):
        rows = [
            (message_id, key, datetime(2024, 1, 1), *rest)
            for message_id, key, *rest in messages
        ]
        feed.start_corrected_totals(
            land(MESSAGE_SCHEMA, *rows), zones, output
        ).awaitTermination()
        return feed.read_corrected_totals(spark, output)

    day = date(2023, 1, 1)
    assert_rows_equal(
        process_and_get_totals(
            (1, 1, False, *make_trip()),
            (2, 2, False, *make_trip(driver_total_pay="Infinity")),
        ),
        [("Brooklyn", day, 2, float("inf"))],
    )
    assert_rows_equal(
        process_and_get_totals(
            (3, 2, None, *make_trip(pickup_location=3)),
            (4, 2**21, False, *make_trip(date="?")),
        ),
        [
            ("Brooklyn", day, 1, 10.0),
            ("Staten Island", day, 1, 10.0),
            ("Brooklyn", None, 1, 10.0),
        ],
    )
    assert_rows_equal(
        process_and_get_totals((5, 1, True, *make_trip())),
        [("Staten Island", day, 1, 10.0), ("Brooklyn", None, 1, 10.0)],
    )


def test_large_payment_is_retracted_exactly_after_zone_lookup_changes(
    spark, zones, land, output
):
    sent_at = datetime(2024, 1, 1)
    payments = ["0.1", "3e38", "1e-45", "0", None]
    rows = [
        (n, n, sent_at, False, *make_trip(driver_total_pay=pay))
        for n, pay in enumerate(payments)
    ]
    feed.start_corrected_totals(
        land(MESSAGE_SCHEMA, *rows), zones, output
    ).awaitTermination()
    retraction_stream = land(MESSAGE_SCHEMA, (9, 1, sent_at, True, *make_trip()))
    renames = {"Brooklyn": "Kings"}
    feed.start_corrected_totals(
        retraction_stream, zones.replace(renames), output
    ).awaitTermination()
    (total,) = collect_rows(feed.read_corrected_totals(spark, output))
    assert total == ("Brooklyn", date(2023, 1, 1), 4, 0.10000000149011612)


def test_deduplicates_messages_regardless_of_lateness(spark, land, output, monkeypatch):
    monkeypatch.setattr("kerbside.sources.store._MAX_FOLDERS_PER_PARTITION", 1)
    sent_at = datetime(2023, 1, 1, 1)
    on_time = (1, 1, sent_at, False, *make_trip())
    late = (2, 1, sent_at, True, *make_trip(date=NEW_YEAR_2023 - 1))
    land(MESSAGE_SCHEMA, on_time, on_time)
    land(MESSAGE_SCHEMA, (3, 2, datetime(2024, 1, 1), None, *make_trip(date=None)))
    feed.start_lateness_monitor(
        land(MESSAGE_SCHEMA, on_time, late), output
    ).awaitTermination()
    assert_rows_equal(
        feed.read_hourly_lateness(spark, output).drop("business"),
        [
            (NEW_YEAR_2023 + 3600, 2, 1, 0, 3601),
            (NEW_YEAR_2023 + 365 * SECONDS_PER_DAY, 1, 0, 1, None),
        ],
    )


def test_quarantines_entire_malformed_file(spark, zones, land, output):
    # Both files are synthetic test data.
    accepted_csv = "\n".join(
        [HEADER, ",".join(make_trip(pickup_location=7)), "not,a,trip"]
    )
    land(DELIVERY_SCHEMA, (1, "broken.csv", datetime(2024, 1, 1), "a;b\n1;2"))
    stream = land(DELIVERY_SCHEMA, (2, "sound.csv", datetime(2024, 1, 1), accepted_csv))
    ingest.start_ingest(stream, zones, output).awaitTermination()
    assert_rows_equal(
        ingest.read_load_log(spark, output),
        [(1, False, 0, 0, None), (2, True, 2, 2, 20.0)],
    )
    assert_rows_equal(
        ingest.read_delivered_trips(spark, output).select("delivery_id"), [(2,), (2,)]
    )
    quarantined_df = ingest.read_quarantined_files(spark, output).select(
        "content", "status"
    )
    assert_rows_equal(quarantined_df, [("a;b\n1;2", "missing_columns")])


def test_each_csv_delivery_is_logged_exactly_once(spark, zones, tmp_path, output):
    landing_dir = tmp_path / "csv files"
    landing_dir.mkdir()

    def deliver(name, row_count, days_old=0):
        (landing_dir / name).write_text(
            "\n".join([HEADER, *[",".join(make_trip())] * row_count])
        )
        backdate(landing_dir / name, days_old)

    deliver("x.csv", 1)
    ingest.ingest_folder(str(landing_dir), zones, output)
    deliver("x.csv", 5)
    deliver("_u.csv", 3)
    deliver("old [1] 100%.csv", 2, days_old=60)
    (landing_dir / "empty.csv").touch()
    (landing_dir / "_SUCCESS").touch()
    for _ in range(2):
        ingest.ingest_folder(str(landing_dir), zones, output, files_per_batch=3)
    load_log_df = ingest.read_load_log(spark, output).select("accepted", "rows_stored")
    assert_rows_equal(
        load_log_df, [(True, 1), (True, 5), (True, 3), (True, 2), (False, 0)]
    )
    quarantined_df = ingest.read_quarantined_files(spark, output).select(
        "file_name", "status"
    )
    assert_rows_equal(quarantined_df, [("empty.csv", "empty")])


def test_update_sink_fails_when_checkpoint_is_lost(spark, land, output):
    store = TableStore(spark, output)
    store.notes["last_batch"] = 7
    store.commit()
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        start_update_sink(
            land(TRIP_SCHEMA, make_trip()), output, print
        ).awaitTermination()


def test_reads_file_with_old_modification_time(spark, zones, land, output):
    for days_old in (0, 0, 60):
        stream = enrich_trips(land(TRIP_SCHEMA, make_trip(), days_old=days_old), zones)
        trips.start_running_totals(stream, output).awaitTermination()
    assert trips.read_running_totals(spark, output).first().trip_count == 3


@pytest.mark.parametrize("files", [1, 2, 6])
def test_resumed_replay_processes_only_new_files(spark, land, output, tmp_path, files):
    def replay_and_get_batch_sizes():
        stream = replay_table(spark, str(tmp_path / "landing"), TRIP_SCHEMA, output)
        sizes = []
        start_update_sink(
            stream, output, lambda _, batch_df: sizes.append(batch_df.count())
        ).awaitTermination()
        return sizes

    for _ in range(files):
        land(TRIP_SCHEMA, *[make_trip()] * (6 // files))
    first_run_sizes = replay_and_get_batch_sizes()
    assert sum(first_run_sizes) == 6 and len(first_run_sizes) > 1
    for days_old in (0, 0, 0, 60):
        land(TRIP_SCHEMA, make_trip(), days_old=days_old)
    assert sum(replay_and_get_batch_sizes()) == 4
    assert replay_and_get_batch_sizes() == []


def test_skewed_location_is_split_across_partitions_without_broadcast_join(
    spark_at_scale, land, tmp_path, output
):
    for _ in range(12):
        land(TRIP_SCHEMA, *[make_trip()] * 10)
    spark = derive_session(spark_at_scale, {"spark.sql.files.minPartitionNum": "12"})
    landing_dir = str(tmp_path / "landing")
    stream = read_landing_stream(spark, landing_dir, TRIP_SCHEMA)
    zones = table(spark, ZONES, ZONE_SCHEMA)
    enriched_df = enrich_trips(stream, zones, history=spark.read.parquet(landing_dir))
    with_partition_id_df = enriched_df.selectExpr(
        "pickup_zone", "dropoff_zone", "spark_partition_id() AS task"
    )
    trips.start_trip_table(with_partition_id_df, output).awaitTermination()
    stored_df = trips.read_trip_table(spark, output)
    assert_rows_equal(stored_df.drop("task"), [("Docks", "Heights")] * 120)
    assert (
        max(
            row_count
            for _, row_count in collect_rows(stored_df.groupBy("task").count())
        )
        <= 80
    )
