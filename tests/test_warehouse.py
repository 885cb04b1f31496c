import random
from datetime import datetime

import pytest

from kerbside.analytics.enrichment import enrich_trips
from kerbside.plans.warehouse import (
    INCREMENTAL_MONTHLY_TOTALS_SQL,
    TRIP_CORRECTIONS_MERGE_SQL,
    TRIP_VERSION_HISTORY_SQL,
)
from kerbside.schema import DELIVERY_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table
from kerbside.warehouse.cube import read_cube, store_cube, read_totals_by
from kerbside.warehouse.current_trips import current_trips, merge_messages
from kerbside.warehouse.enriched_table import load_months, read_months
from kerbside.warehouse.message_table import choose_layout
from kerbside.warehouse.monthly_totals import (
    apply_deliveries,
    read_delivery_ledger,
    read_monthly_totals,
)
from kerbside.warehouse.quarantine import (
    read_quarantined_trips,
    read_valid_trips,
    validate_trips,
)
from kerbside.warehouse.trip_history import (
    record_versions,
    trip_versions,
    read_trips_as_of,
)
from tests.awkward_tables import (
    make_edge_case_deliveries,
    make_edge_case_messages,
    make_edge_case_trips,
)
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    table,
    make_trip,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs an operation as a separate job would, then reopens the store."""

    def run_once(operation, *args, skip_commit=False):
        store = TableStore(spark, str(tmp_path))
        operation(store, *args)
        if not skip_commit:
            store.commit()
        return TableStore(spark, str(tmp_path))

    return run_once


def split_overlapping_batches(rows):
    shuffled = random.Random(5).sample(rows, len(rows))
    third = len(rows) // 3
    return shuffled[: 2 * third], shuffled[third:]


def test_backfill_overwrites_target_month_only_on_commit(spark, zones, run):
    trips_df = enrich_trips(
        table(spark, make_edge_case_trips(100), TRIP_SCHEMA).coalesce(1), zones
    )
    revised_df = enrich_trips(
        table(spark, [make_trip(), make_trip(), make_trip(date=0)], TRIP_SCHEMA), zones
    )
    other_months = ["2023-02", "1970-01", None]
    files_before = set(
        read_months(run(load_months, trips_df), other_months).inputFiles()
    )

    store = run(load_months, revised_df, ["2023-01"], skip_commit=True)
    assert_rows_equal(read_months(store).drop("year_month"), trips_df)

    store = run(load_months, revised_df, ["2023-01", "2023-03"])
    assert [
        read_months(store, [month]).count() for month in ("2023-01", "2023-03")
    ] == [2, 0]
    assert set(read_months(store, other_months).inputFiles()) == files_before

    store = run(load_months, trips_df, ["2023-01", "2023-03"])
    assert_rows_equal(read_months(store).drop("year_month"), trips_df)


def test_every_trip_is_either_valid_or_quarantined(spark, zones, run):
    valid_rows = [
        make_trip(),
        make_trip(),
        make_trip(pickup_location=7, trip_length=0, driver_total_pay=-1),
    ]
    errors_by_row = {
        make_trip(trip_length="NaN", business=None): "business,trip_length",
        make_trip(dropoff_location="02", date="1e9"): "date,dropoff_location",
    }
    store = run(
        validate_trips, table(spark, [*valid_rows, *errors_by_row], TRIP_SCHEMA), zones
    )
    assert_rows_equal(read_valid_trips(store), valid_rows)
    assert_rows_equal(
        read_quarantined_trips(store),
        [(*row, errors) for row, errors in errors_by_row.items()],
    )


def test_redelivered_file_replaces_its_previous_totals(spark, zones, run):
    def apply_delivery(delivery_id, file_name, day, *trips, header=HEADER):
        content = "\n".join([header, *map(",".join, trips)])
        delivery_df = table(
            spark,
            [(delivery_id, file_name, datetime(2024, 1, day), content)],
            DELIVERY_SCHEMA,
        )
        return run(apply_deliveries, delivery_df, zones)

    apply_delivery(1, "a", 1, make_trip())
    apply_delivery(
        2,
        "b",
        2,
        make_trip(driver_total_pay="Infinity", rideshare_profit="NaN"),
        make_trip(date=0),
    )
    apply_delivery(3, "b", 5, make_trip(driver_total_pay=5))
    apply_delivery(4, "b", 3, make_trip(driver_total_pay=1000))
    store = apply_delivery(5, "b", 6, make_trip(), header="business")
    assert_rows_equal(read_monthly_totals(store), [("Uber", "2023-01", 2, 2.0, 15.0)])

    store = apply_delivery(6, "b", 5)
    assert_rows_equal(read_monthly_totals(store), [("Uber", "2023-01", 1, 1.0, 10.0)])
    statuses = dict(
        collect_rows(read_delivery_ledger(store).select("delivery_id", "status"))
    )
    assert statuses == dict.fromkeys([1, 2, 3, 4, 6], "ok") | {5: "missing_columns"}


def test_totals_are_unaffected_by_order_duplicates_and_uncommitted_runs(
    spark, awkward_dir, run
):
    zones = read_table(spark, awkward_dir, "zones")
    batches = split_overlapping_batches(make_edge_case_deliveries())
    first_df, second_df = (table(spark, batch, DELIVERY_SCHEMA) for batch in batches)
    run(apply_deliveries, first_df, zones)
    run(apply_deliveries, second_df, zones, skip_commit=True)
    store = run(apply_deliveries, second_df, zones)
    assert_matches_sql(
        read_monthly_totals(store), INCREMENTAL_MONTHLY_TOTALS_SQL, awkward_dir
    )
    assert read_delivery_ledger(store).count() == len(make_edge_case_deliveries())


def test_only_newer_message_restores_voided_trip(spark, run):
    def merge_and_get_trips(message_id, hour, voided, **fields):
        message = (
            message_id,
            1,
            datetime(2024, 1, 1, hour),
            voided,
            *make_trip(**fields),
        )
        return collect_rows(
            current_trips(run(merge_messages, table(spark, [message], MESSAGE_SCHEMA)))
        )

    assert merge_and_get_trips(9, 1, False) == [(1, 9, *make_trip())]
    assert merge_and_get_trips(5, 3, True) == []
    assert merge_and_get_trips(8, 2, False) == []
    assert merge_and_get_trips(6, 3, None, business=None) == [
        (1, 6, *make_trip(business=None))
    ]


@pytest.mark.parametrize(
    "apply, read, sql",
    [
        (merge_messages, current_trips, TRIP_CORRECTIONS_MERGE_SQL),
        (record_versions, trip_versions, TRIP_VERSION_HISTORY_SQL),
    ],
    ids=["current", "history"],
)
def test_messages_apply_in_any_order_and_duplicates_write_nothing(
    spark, awkward_dir, run, apply, read, sql
):
    run(choose_layout, 2, 40)
    for batch in split_overlapping_batches(make_edge_case_messages()):
        store = run(apply, table(spark, batch, MESSAGE_SCHEMA))
    files_before = set(read(store).inputFiles())

    store = run(apply, table(spark, make_edge_case_messages(), MESSAGE_SCHEMA))
    assert_matches_sql(read(store), sql, awkward_dir)
    assert len(files_before) > 10 and set(read(store).inputFiles()) == files_before


def test_one_correction_writes_two_rows_under_default_layout(spark, data_dir, run):
    store = run(merge_messages, read_table(spark, data_dir, "trip_feed"))
    before_df = current_trips(store)
    old_row = before_df.first()
    correction = (-1, old_row.trip_id, datetime(2030, 1, 1), False, *make_trip())
    after_df = current_trips(
        run(merge_messages, table(spark, [correction], MESSAGE_SCHEMA))
    )
    assert_rows_equal(before_df.subtract(after_df), [tuple(old_row)])
    assert_rows_equal(
        after_df.subtract(before_df), [(old_row.trip_id, -1, *make_trip())]
    )
    assert (
        spark.read.parquet(
            *set(after_df.inputFiles()) - set(before_df.inputFiles())
        ).count()
        == 2
    )


def test_late_message_is_inserted_into_version_history_in_order(spark, run):
    for message_id, second, voided in [
        (7, 10, None),
        (8, 30, True),
        (9, 20, False),
        (1, 20, False),
    ]:
        message = (
            message_id,
            1,
            datetime(1970, 1, 1, 0, 0, second),
            voided,
            *make_trip(),
        )
        store = run(record_versions, table(spark, [message], MESSAGE_SCHEMA))
    versions_df = trip_versions(store).select(
        "version", "message_id", "valid_from", "valid_to"
    )
    assert_rows_equal(
        versions_df, [(1, 7, 10, 20), (2, 1, 20, 20), (3, 9, 20, 30), (4, 8, 30, None)]
    )
    snapshots = [
        collect_rows(read_trips_as_of(store, ts).select("message_id"))
        for ts in (9, 10, 19, 20, 30)
    ]
    assert snapshots == [[], [(7,)], [(7,)], [(9,)], []]


def test_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_routes(
    spark, zones, run
):
    trips = [
        make_trip(),
        make_trip(business=None, request_to_pickup=0),
        make_trip(dropoff_location=3),
    ]
    store = run(store_cube, enrich_trips(table(spark, trips, TRIP_SCHEMA), zones))
    assert_rows_equal(read_totals_by(store), [(3, 2, 3.0, 30.0, 40.0)])
    expected_by_business = [
        ("Uber", 2, 2, 2.0, 20.0, 60.0),
        (None, 1, 1, 1.0, 10.0, 0.0),
    ]
    assert_rows_equal(read_totals_by(store, "business"), expected_by_business)
    totals_df = read_cube(store).groupBy("grouped_by").sum("trip_count")
    assert [total for _, total in collect_rows(totals_df)] == [3] * 32
