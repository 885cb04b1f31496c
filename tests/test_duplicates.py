from collections import Counter

from kerbside.analytics.quality import duplicate_trips
from kerbside.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tests.support import assert_rows_equal, physical_plan, table, make_trip


def test_shuffles_once_before_any_aggregation(spark):
    trips_df = table(
        spark, [make_trip(), make_trip(), make_trip(trip_length="2.0")], TRIP_SCHEMA
    )
    duplicates_df = duplicate_trips(trips_df)
    plan = physical_plan(duplicates_df)
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.partition("Exchange")[2]
    assert_rows_equal(duplicates_df, [(*make_trip(), 2)])


def test_counts_duplicates_across_partitions(any_spark):
    rows = [make_trip()] * 9 + [make_trip(**dict.fromkeys(TRIP_COLUMNS))] * 2
    rows += [make_trip(business=name) for name in ("uber", "Uber ", "", None, None)]
    trips_df = table(any_spark, rows, TRIP_SCHEMA).repartition(len(rows))
    expected = [(*row, count) for row, count in Counter(rows).items() if count > 1]
    assert_rows_equal(duplicate_trips(trips_df), expected)
