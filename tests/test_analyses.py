"""Edge-case tests for each analysis, using a few trips with hand-computed expected results."""

from datetime import date, datetime

import pytest

from kerbside.analytics import demand, earnings, quality, routes, waits
from kerbside.analytics.enrichment import enrich_trips, with_pickup_seconds
from kerbside.analytics.revisions import revisions_by_business
from kerbside.schema import MESSAGE_SCHEMA, TRIP_SCHEMA
from tests.support import (
    SECONDS_PER_DAY,
    NEW_YEAR_2023,
    assert_rows_equal,
    table,
    make_trip,
)


@pytest.fixture
def enriched(spark, zones):
    return lambda rows: enrich_trips(
        with_pickup_seconds(table(spark, rows, TRIP_SCHEMA)), zones
    )


def make_trip_on_day(day_offset, **overrides):
    return make_trip(date=NEW_YEAR_2023 + day_offset * SECONDS_PER_DAY, **overrides)


def test_monthly_trend_spans_year_boundary_but_not_missing_months(enriched):
    trips_df = enriched(
        [make_trip_on_day(day, business=None) for day in (-1, 0, 0, 0, 70)]
    )
    trend_df = demand.monthly_business_trend(trips_df).select(
        "year_month", "trips_vs_previous"
    )
    assert_rows_equal(
        trend_df, [("2022-12", None), ("2023-01", 3.0), ("2023-03", None)]
    )


def test_tied_businesses_have_same_rank(enriched):
    shares_df = demand.zone_market_share(
        enriched([make_trip(business=name) for name in [*"AABB", None]])
    )
    expected = [("A", 0.4, 1), ("B", 0.4, 1), (None, 0.2, 3)]
    assert_rows_equal(shares_df.select("business", "trip_share", "standing"), expected)


def test_demand_profile_includes_every_hour_of_week(enriched):
    sunday_night = NEW_YEAR_2023 + SECONDS_PER_DAY - 1
    profile_df = demand.hourly_demand_profile(
        enriched([make_trip(date=sunday_night), make_trip_on_day(1)])
    )
    assert profile_df.count() == 168
    assert_rows_equal(
        profile_df.filter("trip_count > 0"),
        [("1", 7, 23, 1, 60.0), ("1", 1, 0, 1, 60.0)],
    )


def test_rolling_mean_is_trip_weighted_over_calendar_days(enriched):
    days_and_waits = [(0, 10), (0, 10), (0, 10), (6, 50), (7, 20), (7, "NaN")]
    trips_df = enriched(
        [make_trip_on_day(day, request_to_pickup=wait) for day, wait in days_and_waits]
    )
    means_df = waits.rolling_wait_time(trips_df).select("day_wait", "week_wait")
    assert_rows_equal(means_df, [(10.0, 10.0), (50.0, 20.0), (20.0, 35.0)])


def test_disrupted_days_flags_slow_day_but_not_single_slow_trip(enriched):
    baseline = [
        make_trip_on_day(day, request_to_pickup=wait)
        for day in range(5)
        for wait in (50, 200) * 20
    ]
    outliers = [
        make_trip_on_day(4, request_to_pickup=5000),
        make_trip_on_day(7, request_to_pickup=400),
    ]
    slow_day = [make_trip_on_day(2, pickup_location=3, request_to_pickup=400)] * 30
    previous_day = [
        make_trip_on_day(1, pickup_location=3, request_to_pickup=w)
        for w in (50, 200) * 20
    ]
    flagged_df = waits.disrupted_days(
        enriched(baseline + outliers + slow_day + previous_day)
    )
    assert_rows_equal(
        flagged_df, [("Staten Island", date(2023, 1, 3), 30, 400.0, 100.0)]
    )


def test_pay_at_exactly_twice_or_half_median_is_not_an_outlier(enriched):
    high_volume = [
        make_trip(driver_total_pay=pay) for pay in (4, 5, 9, 11, 20, 21, "Infinity")
    ]
    low_volume = [
        make_trip(dropoff_location=3, driver_total_pay=pay) for pay in (1, 100)
    ]
    outliers_df = routes.route_pay_outliers(enriched(high_volume + low_volume))
    assert_rows_equal(
        outliers_df.select("driver_total_pay", "route_median"),
        [(4.0, 10.0), (21.0, 10.0)],
    )


def test_route_imbalance_ignores_same_location_trips(enriched):
    endpoints = [(1, 2), (2, 1), (2, 1), (2, 1), (1, 1)]
    trips_df = enriched(
        [
            make_trip(pickup_location=start, dropoff_location=end)
            for start, end in endpoints
        ]
    )
    assert_rows_equal(
        routes.route_imbalance(trips_df), [("1", "2", "morning", 1, 3, -0.5)]
    )


def test_distance_band_lower_bound_is_inclusive(enriched):
    trips = [
        make_trip(trip_length=miles, rideshare_profit=miles - 4)
        for miles in (0, 2, 4, 5)
    ]
    bands_df = earnings.earning_by_distance_band(enriched(trips))
    assert_rows_equal(bands_df, [("Uber", 2, 2, 10 / 3, 0.5), ("Uber", 5, 1, 2.0, 0.0)])


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    # The misspelt labels are synthetic test data.
    canonical = "Z\N{LATIN SMALL LETTER E WITH ACUTE}"
    variants = [" ZE\N{COMBINING ACUTE ACCENT}\xa0"]
    rows = [
        make_trip(business=name)
        for name in [canonical, canonical, "Ze", None, *variants]
    ]
    rows += [
        make_trip(pickup_location=location) for location in ("01", "1.0", "10", "1.5")
    ]
    expected = [("business", variants[0], 1, canonical)]
    expected += [("pickup_location", location, 1, "1") for location in ("01", "1.0")]
    assert_rows_equal(
        quality.spelling_variants(table(spark, rows, TRIP_SCHEMA)), expected
    )


def test_revisions_compare_only_first_and_latest_messages(spark):
    histories = {
        1: [
            (False, make_trip()),
            (True, make_trip(driver_total_pay=99)),
            (None, make_trip()),
        ],
        2: [
            (False, make_trip(business="Lyft")),
            (False, make_trip(driver_total_pay=12.5)),
        ],
        3: [(False, make_trip()), (False, make_trip(driver_total_pay=None))],
        4: [(False, make_trip()), (True, make_trip(driver_total_pay=0))],
    }
    messages = [
        (10 * key + version, key, datetime(2024, 1, 1), voided, *fields)
        for key, history in histories.items()
        for version, (voided, fields) in enumerate(history)
    ]
    revisions_df = revisions_by_business(table(spark, messages * 2, MESSAGE_SCHEMA))
    assert_rows_equal(revisions_df, [("Uber", 4, 2, 1, 2.5)])
