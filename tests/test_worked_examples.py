"""Check queries on a five-trip dataset against hand-computed results rather than reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.plans.catalog import discover_queries
from tests.awkward_tables import write_tables
from tests.support import (
    SECONDS_PER_DAY,
    NEW_YEAR_2023,
    ZONES,
    assert_rows_equal,
    collect_rows,
    make_trip,
)

JANUARY, FEBRUARY = "2023-01-01", "2023-02-01"
BROOKLYN, ISLAND = "Brooklyn", "Staten Island"

OUTBOUND_TRIP = make_trip()
RETURN_TRIP = ("Lyft", "2", "1", "4", "120", "night", str(NEW_YEAR_2023), "6", "-3")
FERRY_TRIP = (
    "Uber",
    "1",
    "4",
    "0",
    "x",
    "evening",
    str(NEW_YEAR_2023 + 31 * SECONDS_PER_DAY),
    "7",
    None,
)
UNMATCHED_TRIP = make_trip(dropoff_location="02", date="soon")
TRIPS = [OUTBOUND_TRIP, OUTBOUND_TRIP, RETURN_TRIP, FERRY_TRIP, UNMATCHED_TRIP]

TYPED_OUTBOUND_TRIP = ("Uber", "1", "2", 2.0, 60.0, "morning", JANUARY, 10.0, 1.0)
TYPED_RETURN_TRIP = ("Lyft", "2", "1", 4.0, 120.0, "night", JANUARY, 6.0, -3.0)


def build_per_trip_rows(out, *other_rows):
    """Return one expected row per trip, repeating the first for the duplicate outbound trip."""
    return [out, out, *other_rows]


EXPECTED = {
    "daily_net_inflow": [("1", JANUARY, 2, 1, -1), ("2", JANUARY, 1, 2, 1)],
    "daily_pay_by_period": [
        ("1", JANUARY, 20.0, None, None, None),
        ("2", JANUARY, None, None, None, 6.0),
        ("1", FEBRUARY, None, None, 7.0, None),
    ],
    "daily_count_rollup": [
        ("2023-01", "Uber", "1", 2, 1),
        ("2023-01", "Lyft", "2", 1, 1),
        ("2023-02", "Uber", "1", 1, 1),
    ],
    "zone_match_audit": [("dropoff", "02", 0, 1)],
    "duplicate_trips": [(*OUTBOUND_TRIP, 2)],
    "route_summary": [
        ("1", "2", 2, 2.0, 60.0, 10.0, 2.0, 5.0),
        ("2", "1", 1, 4.0, 120.0, 6.0, -3.0, 1.5),
        ("1", "4", 1, 0.0, None, 7.0, None, None),
    ],
    "zone_links": [
        ("1", "Docks", "2", "Heights", 2),
        ("2", "Heights", "1", "Docks", 1),
        ("1", "Docks", "4", None, 1),
    ],
    "trip_payments": build_per_trip_rows(
        ("Uber", JANUARY, 10), ("Lyft", JANUARY, 6), ("Uber", FEBRUARY, 7)
    ),
    "trips_with_units": TRIPS,
    "trips_without_money": [row[:7] for row in TRIPS],
    "trips_with_pickup_zone": [
        (*row, BROOKLYN, "Heights" if row is RETURN_TRIP else "Docks", "Outer")
        for row in TRIPS
    ],
    "trip_measures": [("Uber", 2, 60, 10, 1)] * 3
    + [("Lyft", 4, 120, 6, -3), ("Uber", 0, None, 7, None)],
    "trip_days": build_per_trip_rows(
        ("1", "2", JANUARY),
        ("2", "1", JANUARY),
        ("1", "4", FEBRUARY),
        ("1", "02", None),
    ),
    "trips_of_month": build_per_trip_rows(TYPED_OUTBOUND_TRIP, TYPED_RETURN_TRIP),
    "losses_in_period": [TYPED_RETURN_TRIP],
    "borough_crossings": build_per_trip_rows(
        ("Uber", BROOKLYN, BROOKLYN, 2, False),
        ("Lyft", BROOKLYN, BROOKLYN, 4, False),
        ("Uber", BROOKLYN, ISLAND, 0, True),
    ),
    "trip_report_labels": build_per_trip_rows(
        ("Uber-1", "Brooklyn to Brooklyn", 10),
        ("Lyft-1", "Brooklyn to Brooklyn", 6),
        ("Uber-2", "Brooklyn to Staten Island", 7),
    ),
    "trip_route_names": build_per_trip_rows(
        ("Uber", "1", "2", "Docks to Heights"),
        ("Lyft", "2", "1", "Heights to Docks"),
        ("Uber", "1", "4", None),
    ),
    "trip_pay_per_mile": [("Uber", 2, 10, 5)] * 3
    + [("Lyft", 4, 6, 1.5), ("Uber", 0, 7, None)],
    "raw_trip_count": [(5,)],
    "seasonal_volume": [(1, 3), (2, 1), (None, 1)],
    "service_class_flows": [("Outer", "Outer", 3), ("Outer", "Core", 1)],
    "profit_by_location": [("Uber", "1", 2), ("Lyft", "2", -3)],
    "takings_by_location": [("1", 27, 2, 29), ("2", 6, -3, 3)],
    "wait_by_borough": [("Uber", BROOKLYN, 60), ("Lyft", BROOKLYN, 120)],
    "routes_served": [("Uber", "1", "2"), ("Lyft", "2", "1"), ("Uber", "1", "4")],
    "rare_routes": [("1", "2", 2), ("2", "1", 1), ("1", "4", 1)],
    "zones_by_name": [("Docks", 3), ("Heights", 1)],
    "zones_by_pickups": [("Docks", 3), ("Heights", 1)],
}


@pytest.fixture(scope="module")
def five_trips(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("five"), trips=TRIPS, zones=ZONES)


@pytest.fixture(scope="module")
def answers(spark, five_trips):
    """Return a future per query, run concurrently because one small query leaves most cores idle."""

    def run_query(name):
        return collect_rows(discover_queries()[name](spark, five_trips))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(answers, name):
    assert_rows_equal(answers[name].result(), EXPECTED[name])


def test_pagerank_is_computed_independently_per_month(spark, five_trips):
    """February has one trip. All six zones start at 0.17, and the dropoff zone gains 0.83 * 0.17."""
    ranks_df = discover_queries()["pagerank_by_month"](spark, five_trips).filter(
        "year_month = '2023-02'"
    )
    expected = dict.fromkeys("12357", 6 / 6.83) | {"4": 6 * 1.83 / 6.83}
    assert_rows_equal(ranks_df.select("id", "pagerank"), expected.items())


def test_like_for_like_weights_shared_strata_by_combined_trip_count(spark, tmp_path):
    payments = [
        ("Uber", 2, 10),
        ("Uber", 2, 20),
        ("Lyft", 2, 12),
        ("Uber", 3, 40),
        ("Lyft", 3, 50),
    ]
    payments += [("Uber", 4, 999), ("Lyft", 4, "NaN"), ("uber", 2, 999)]
    trips = [
        make_trip(business=business, dropoff_location=dropoff, driver_total_pay=pay)
        for business, dropoff, pay in payments
    ]
    data_dir = write_tables(tmp_path, trips=trips, zones=ZONES)
    comparison_df = discover_queries()["business_like_for_like"](spark, data_dir)
    weighted_means = (3 * 15 + 2 * 40) / 5, (3 * 12 + 2 * 50) / 5
    expected = (BROOKLYN, "driver_total_pay", 2, 5, 5 / 6, *weighted_means)
    assert_rows_equal(comparison_df.filter("measure = 'driver_total_pay'"), [expected])
