"""Test trip repair using synthetic misspelt and malformed values."""

from kerbside.analytics.repair import repair_trips
from kerbside.plans.quality import trip_repair_job
from kerbside.plans.reports import monthly_driver_pay
from kerbside.schema import TRIP_SCHEMA
from kerbside.sources.store import TableStore
from kerbside.warehouse.quarantine import read_unrepairable_trips
from tests.awkward_tables import write_tables
from tests.support import (
    NEW_YEAR_2023,
    ZONES,
    assert_rows_equal,
    collect_rows,
    table,
    make_trip,
)

REPAIRED_CASES = [
    ("pickup_location", "\u00a0007.0 ", "7"),
    ("dropoff_location", "02", "2"),
    ("business", " UBER", "Uber"),
    ("business", "ze\u0301", "Z\u00e9"),
    ("time_of_day", "Morning\u00a0", "morning"),
    ("trip_length", " 2,50 mi", "2.50"),
    ("request_to_pickup", "90s", "90"),
    ("driver_total_pay", "$9,5", "9.5"),
    ("date", f"{NEW_YEAR_2023}999", str(NEW_YEAR_2023)),
]
UNCHANGED_CASES = [
    ("pickup_location", "099"),
    ("pickup_location", "7.0.0"),
    ("business", "Z\u00e9"),
    ("business", None),
    ("business", "\tUber"),
    ("trip_length", "1,250"),
    ("trip_length", " 4 "),
    ("driver_total_pay", "$NaN"),
    ("driver_total_pay", "$$5"),
    ("date", "0000000086400"),
    ("date", f" {NEW_YEAR_2023}999"),
]


def test_repair_rules_produce_expected_values_and_are_idempotent(spark, zones):
    raw_rows = [
        make_trip(**{column: value})
        for column, value, *_ in REPAIRED_CASES + UNCHANGED_CASES
    ]
    repaired_df = repair_trips(table(spark, raw_rows, TRIP_SCHEMA), zones)
    expected = [
        (*make_trip(**{column: new}), [(column, old)])
        for column, old, new in REPAIRED_CASES
    ]
    expected += [
        (*make_trip(**{column: value}), []) for column, value in UNCHANGED_CASES
    ]
    assert sorted(collect_rows(repaired_df), key=repr) == sorted(expected, key=repr)
    assert repair_trips(repaired_df, zones).filter("size(originals) > 0").isEmpty()


def test_repair_job_writes_report_input_and_quarantines_unrepairable_trips(
    spark, tmp_path
):
    unrepairable_trip = make_trip(pickup_location="01", date="soon")
    raw_rows = [
        make_trip(),
        make_trip(business="uber", pickup_location="01", driver_total_pay="$5"),
        unrepairable_trip,
    ]
    output_dir = str(tmp_path / "repaired")
    trip_repair_job(
        spark, write_tables(tmp_path / "raw", trips=raw_rows, zones=ZONES), output_dir
    )
    assert_rows_equal(monthly_driver_pay(spark, output_dir), [("Uber-1", 15.0)])
    (quarantined_row,) = read_unrepairable_trips(
        TableStore(spark, output_dir)
    ).collect()
    assert (quarantined_row.faults, quarantined_row.originals) == (
        "date",
        {"pickup_location": "01"},
    )
