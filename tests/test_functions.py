from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from kerbside.functions import calendar
from kerbside.functions.arithmetic import floor_div, ceil_div
from kerbside.functions.parsing import is_finite, parse_epoch_seconds, parse_measure
from kerbside.session import derive_session
from tests.support import assert_rows_equal, table

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    return derive_session(spark, {"spark.sql.ansi.enabled": request.param})


def test_parse_measure_returns_float_or_null(either_mode):
    # The malformed values are synthetic test data.
    finite = {
        "2.5": 2.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "3e2": 300.0,
        "0.1": 0.10000000149011612,
    }
    non_finite = {
        "NaN": NAN,
        "Infinity": INFINITY,
        "-Infinity": -INFINITY,
        "1e39": INFINITY,
    }
    invalid = [
        None,
        "",
        " ",
        "$9.5",
        "9,5",
        "５.２",
        "1.2.3",
        "4 mi",
        "(2)",
        "1_0",
        "2\u00a0",
    ]
    expected = [(text, number, True) for text, number in finite.items()]
    expected += [(text, number, False) for text, number in non_finite.items()]
    expected += [(text, None, None) for text in invalid]
    df = table(either_mode, [row[:1] for row in expected], "text string")
    parsed_col = parse_measure("text")
    assert_rows_equal(
        df.select("text", parsed_col.alias("number"), is_finite(parsed_col)), expected
    )


def test_parse_epoch_seconds_returns_whole_seconds_within_years_1_to_9999(either_mode):
    valid = {"0": 0, " 12 ": 12, "+12.99": 12, "-12.99": -12, "0" * 30 + "7": 7}
    valid |= {"253402300799": 253402300799, "-62135596800.9": -62135596800}
    invalid = [
        None,
        "",
        "-",
        ".",
        "1.5e9",
        "1e9",
        "2023-01-01",
        "１２",
        "1 2",
        "1.2.3",
        "9" * 30,
    ]
    invalid += ["253402300800", "-62135596801", "1672531200000"]
    expected = [*valid.items(), *((text, None) for text in invalid)]
    df = table(either_mode, [row[:1] for row in expected], "text string")
    assert_rows_equal(df.select("text", parse_epoch_seconds("text")), expected)


def test_calendar_functions_match_python_datetime_in_utc(spark):
    seconds = [
        0,
        -1,
        1675209599,
        1675209600,
        1709251199,
        -62135596800,
        253402300799,
        -12219292801,
    ]
    timestamps = [datetime.fromtimestamp(second, UTC) for second in seconds]
    seconds_col = col("second")
    date_col = calendar.to_utc_date(seconds_col)
    result_df = table(spark, zip(seconds), "second bigint").select(
        date_col,
        calendar.year_month(date_col),
        calendar.hour_of_week(seconds_col),
        calendar.utc_hour(seconds_col),
    )
    expected = [
        (ts.date(), ts.isoformat()[:7], ts.weekday() * 24 + ts.hour, ts.hour)
        for ts in timestamps
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("kind, zone", [("timestamp_ntz", None), ("timestamp", UTC)])
def test_to_epoch_seconds_uses_utc_during_local_dst_transition(spark, kind, zone):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    df = table(spark, [(ts.replace(tzinfo=zone),) for ts in timestamps], f"at {kind}")
    assert_rows_equal(
        df.select(calendar.to_epoch_seconds(df, "at")), [(1710037800,), (-1,)]
    )


def test_interval_start_rounds_down_before_and_after_epoch(spark):
    df = table(spark, zip([-1, 0, 899, 900]), "second bigint")
    starts_df = df.select(calendar.interval_start(col("second"), 900))
    assert_rows_equal(starts_df, zip([-900, 0, 0, 900]))


def test_format_date_column_pads_year_and_preserves_other_columns(spark):
    day = date(33, 2, 1)
    df = table(spark, [(day, None), (None, day)], "date date, booked_on date")
    assert_rows_equal(
        calendar.format_date_column(df), [("0033-02-01", None), (None, day)]
    )


def test_integer_division_is_exact_beyond_float_precision(spark):
    df = table(spark, zip([0, 2**60 + 1]), "n bigint")
    result_df = df.select(floor_div(col("n"), 2), ceil_div(col("n"), 2))
    assert_rows_equal(result_df, [(0, 0), (2**59, 2**59 + 1)])
