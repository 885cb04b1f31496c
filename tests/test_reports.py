"""Test enrichment and the standard reports on a small dataset with hand-computed results."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from kerbside.analytics import reports
from kerbside.analytics.enrichment import enrich_trips
from kerbside.analytics.tallies import aggregate_trips
from kerbside.plans import reports as plans
from kerbside.schema import TRIP_SCHEMA, MissingColumnsError
from tests.awkward_tables import make_edge_case_trips
from tests.support import (
    SECONDS_PER_DAY,
    NEW_YEAR_2023,
    ZONE_SCHEMA,
    ZONES,
    assert_rows_equal,
    physical_plan,
    collect_rows,
    table,
    make_trip,
)

FEBRUARY = NEW_YEAR_2023 + 31 * SECONDS_PER_DAY
TRIPS = [
    make_trip(
        trip_length=10, driver_total_pay=30, rideshare_profit=5, request_to_pickup=120
    ),
    make_trip(
        date=NEW_YEAR_2023 + 365 * SECONDS_PER_DAY,
        rideshare_profit=-1,
        request_to_pickup=240,
    ),
    make_trip(
        business="Lyft", dropoff_location=3, time_of_day="evening", date=FEBRUARY - 1
    ),
    make_trip(
        business="Lyft", dropoff_location=4, time_of_day="evening", date=FEBRUARY
    ),
    make_trip(
        date=NEW_YEAR_2023 + 280 * SECONDS_PER_DAY,
        time_of_day="night",
        trip_length=0,
        rideshare_profit="x",
    ),
    make_trip(business=None, pickup_location=5, time_of_day=None, date="soon"),
    make_trip(
        pickup_location=3, dropoff_location=1, date=FEBRUARY, driver_total_pay=None
    ),
    make_trip(dropoff_location="02"),
]


@pytest.fixture(scope="module")
def trips(spark, zones):
    return enrich_trips(table(spark, TRIPS, TRIP_SCHEMA), zones)


def test_enrichment_casts_types_and_preserves_extra_columns(spark, zones):
    raw_df = table(
        spark,
        [(*make_trip(pickup_location=7), "note")],
        f"{TRIP_SCHEMA}, remark string",
    )
    typed_values = (
        "Uber",
        "7",
        "2",
        2.0,
        60.0,
        "morning",
        date(2023, 1, 1),
        10.0,
        1.0,
        "note",
    )
    assert_rows_equal(
        enrich_trips(
            raw_df, zones.toDF("LocationID", "Borough", "Zone", "service_zone")
        ),
        [
            (
                *typed_values,
                "Uplands",
                "Twin A",
                "Core",
                "Brooklyn",
                "Heights",
                "Outer",
                1,
            ),
            (
                *typed_values,
                "Uplands",
                "Twin B",
                "Outer",
                "Brooklyn",
                "Heights",
                "Outer",
                1,
            ),
        ],
    )


@pytest.mark.parametrize(
    "time",
    [
        "1672531200.5D",
        "timestamp(1672531200)",
        "TIMESTAMP_NTZ '2023-01-01'",
        "DATE '2023-01-01'",
    ],
)
def test_enrichment_accepts_typed_input_and_other_measure_types(spark, zones, time):
    raw_df = table(spark, [make_trip(driver_total_pay=0.1)], TRIP_SCHEMA)
    typed_df = raw_df.withColumns({"date": expr(time), "pickup_location": lit(1)})
    enriched_df = enrich_trips(typed_df, zones, measure_type="double")
    assert collect_rows(enriched_df.select("date", "driver_total_pay")) == [
        (date(2023, 1, 1), 0.1)
    ]


def test_enrichment_reports_missing_columns(spark, zones):
    raw_df = table(spark, [], TRIP_SCHEMA)
    with pytest.raises(MissingColumnsError, match="trips lacks .* date"):
        enrich_trips(raw_df.drop("date"), zones)
    with pytest.raises(MissingColumnsError, match="zones lacks .* borough"):
        enrich_trips(raw_df, zones.drop("borough"))


def test_enrichment_is_independent_of_row_order_and_join_strategy(
    spark, spark_at_scale, zones
):
    rows = make_edge_case_trips(200)
    shuffled_df = table(
        spark_at_scale, random.Random(0).sample(rows, len(rows)), TRIP_SCHEMA
    )
    assert_rows_equal(
        enrich_trips(shuffled_df, table(spark_at_scale, ZONES, ZONE_SCHEMA)),
        enrich_trips(table(spark, rows, TRIP_SCHEMA), zones),
    )


def test_rollup_matches_direct_aggregation(trips):
    assert_rows_equal(
        aggregate_trips(aggregate_trips(trips, "business", "date"), "business"),
        aggregate_trips(trips, "business"),
    )


def test_monthly_reports_merge_years_and_sort_labels_lexicographically(trips):
    labels = ["", "Lyft-1", "Lyft-2", "Uber-1", "Uber-10", "Uber-2"]
    assert collect_rows(reports.monthly_trip_counts(trips)) == list(
        zip(labels, [1, 1, 1, 2, 1, 1])
    )
    assert collect_rows(reports.monthly_profit(trips)) == list(
        zip(labels, [1, 1, 1, 4, None, 1])
    )


def test_top_boroughs_sort_by_month_descending_and_break_ties_by_name(trips):
    assert collect_rows(reports.top_pickup_boroughs(trips, n=1)) == [
        ("Brooklyn", 10, 1),
        ("Brooklyn", 2, 1),
        ("Brooklyn", 1, 3),
        (None, None, 1),
    ]


def test_borough_routes_omit_null_names_from_labels_and_sort_null_totals_last(trips):
    assert collect_rows(reports.top_borough_routes(trips)) == [
        ("Brooklyn to Brooklyn", 50),
        ("Brooklyn to Staten Island", 20),
        ("Brooklyn", 10),
        ("Staten Island to Brooklyn", None),
    ]
    by_profit = reports.top_borough_routes(trips, k=1, total="profit_sum")
    assert collect_rows(by_profit) == [("Brooklyn to Brooklyn", 4)]


def test_earning_per_mile_is_a_ratio_of_means(trips):
    earnings = dict(collect_rows(reports.earning_per_mile(trips)))
    assert earnings == {
        "morning": pytest.approx(20 / (14 / 3)),
        "evening": 5,
        "night": None,
    }


def test_daily_waits_span_years_and_sort_by_wait_descending(trips):
    assert collect_rows(reports.daily_wait_time(trips)) == [
        (date(2024, 1, 1), 240),
        (date(2023, 1, 1), 120),
        (date(2023, 1, 31), 60),
    ]


def test_low_volume_limit_is_inclusive(trips):
    assert [reports.low_volume_pickups(trips, limit).count() for limit in (1, 2)] == [
        3,
        5,
    ]


def test_corridor_filter_is_directional(trips):
    assert (
        collect_rows(reports.corridor_trips(trips))
        == [("Brooklyn", "Staten Island", "Docks")] * 2
    )
    assert collect_rows(
        reports.corridor_trip_count(trips, ("Staten Island", "Brooklyn"))
    ) == [(1,)]


def test_routes_keep_null_names_and_unlisted_businesses(trips):
    assert collect_rows(reports.top_routes_by_business(trips)) == [
        ("Docks to Heights", 3, 0, 3),
        ("Docks to Ferry", 0, 1, 1),
        ("Ferry to Docks", 1, 0, 1),
        (None, 0, 1, 1),
        ("NA to Heights", 0, 0, 0),
    ]


def test_business_column_names_are_sanitised_and_must_be_distinct(trips):
    assert reports.routes_by_business(trips, ["A. B"]).columns[1] == "a__b_count"
    with pytest.raises(ValueError, match="distinct"):
        reports.routes_by_business(trips, ["Uber", "UBER"])


@pytest.mark.parametrize(
    "query, columns",
    [
        (plans.top_routes_by_business, 3),
        (plans.top_borough_routes, 3),
        (plans.earning_per_mile, 5),
        (plans.evening_pickups, 3),
    ],
)
def test_report_uses_one_column_pruned_scan_and_one_shuffle(
    spark, awkward_dir, query, columns
):
    plan = physical_plan(query(spark, awkward_dir))
    scans = [line.split("]")[0] for line in plan.splitlines() if "FileScan" in line]
    (trips_scan,) = [scan for scan in scans if "pickup_location" in scan]
    assert trips_scan.count("#") == columns
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("+- Exchange") == 1


def test_filters_are_pushed_down_to_scan(spark, awkward_dir):
    plan = physical_plan(plans.evening_pickups(spark, awkward_dir))
    assert "EqualTo(time_of_day,evening)" in plan
    assert "EqualTo(borough,Brooklyn)" in physical_plan(
        plans.corridor_trips(spark, awkward_dir)
    )
