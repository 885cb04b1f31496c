import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.analytics.estimates import approx_distinct_routes
from kerbside.operators import sampling
from kerbside.operators.frequent import find_frequent_keys
from kerbside.operators.sampling import stratified_sample
from kerbside.plans import estimates
from kerbside.plans.extracts import trip_preview
from kerbside.plans.reports import enriched_trips
from kerbside.sources.tables import read_table
from tests.support import assert_rows_equal, collect_rows, table

SCHEMA = "stratum string, value int"


@pytest.mark.parametrize("one_in", [1, 2, 7, 100])
def test_sample_returns_exact_quota_per_stratum(spark, one_in):
    sizes = {"one": 1, "few": 3, None: 100, "more": 101, "many": 1234}
    rows = [(stratum, n // 2) for stratum, size in sizes.items() for n in range(size)]
    sampled_rows = collect_rows(
        stratified_sample(table(spark, rows, SCHEMA), ["stratum"], one_in, buckets=16)
    )
    quotas = {stratum: math.ceil(size / one_in) for stratum, size in sizes.items()}
    assert Counter(row[0] for row in sampled_rows) == quotas
    assert not Counter(row[:2] for row in sampled_rows) - Counter(rows)
    assert all(
        weight == sizes[stratum] / quotas[stratum]
        for stratum, _, weight in sampled_rows
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_plan(spark, spark_at_scale):
    rows = [("a", n % 700) for n in range(1000)]
    shuffled_df = table(
        spark_at_scale, random.Random(0).sample(rows, len(rows)), SCHEMA
    )
    baseline = collect_rows(
        stratified_sample(table(spark, rows, SCHEMA), ["stratum"], 10, seed=1)
    )
    assert_rows_equal(stratified_sample(shuffled_df, ["stratum"], 10, seed=1), baseline)
    assert sorted(
        collect_rows(stratified_sample(shuffled_df, ["stratum"], 10, seed=2))
    ) != sorted(baseline)


def test_rows_are_sampled_with_equal_probability(spark):
    rows = [
        (str(stratum), value) for stratum in range(3000) for value in (0, 1, 2, 2, 2)
    ]
    sample_df = stratified_sample(table(spark, rows, SCHEMA), ["stratum"], 5)
    counts = Counter(value for _, value, _ in collect_rows(sample_df))
    assert counts == pytest.approx({0: 600, 1: 600, 2: 1800}, abs=90)


def test_heavily_duplicated_rows_are_sampled_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 30)
    df = spark.range(90_000).selectExpr(
        "'a' AS stratum", "if(id < 30000, 0, id) AS value"
    )
    sampled_values = [
        value for _, value, _ in collect_rows(stratified_sample(df, ["stratum"], 100))
    ]
    assert len(sampled_values) == 900
    assert sampled_values.count(0) == pytest.approx(300, abs=15)
    assert sum(value >= 60_000 for value in sampled_values) == pytest.approx(
        300, abs=50
    )


def test_trip_sample_covers_all_strata_and_weights_sum_to_population_size(
    spark, folder
):
    sample_df = estimates.stratified_trip_sample(spark, folder)
    unweighted_df = sample_df.drop("weight")
    population = collect_rows(
        enriched_trips(spark, folder).select(*unweighted_df.columns)
    )
    sizes = Counter(row[:2] for row in population)
    sampled_rows = collect_rows(unweighted_df)
    assert Counter(row[:2] for row in sampled_rows) == {
        k: math.ceil(n / 100) for k, n in sizes.items()
    }
    assert not Counter(map(_normalize_row, sampled_rows)) - Counter(
        map(_normalize_row, population)
    )
    assert sample_df.agg(F.sum("weight")).first()[0] == pytest.approx(len(population))


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    waits = {}
    trips_df = enriched_trips(spark, folder).select(
        "pickup_location", "request_to_pickup"
    )
    for location, wait in collect_rows(trips_df):
        if wait is not None and math.isfinite(wait):
            waits.setdefault(location, []).append(wait)
    estimated = collect_rows(estimates.approx_wait_percentiles(spark, folder))
    assert sorted(row[:2] for row in estimated) == sorted(
        (k, len(v)) for k, v in waits.items()
    )
    for location, count, *values in estimated:
        sorted_waits = sorted(waits[location])
        tolerance = 0.002 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(sorted_waits, value) + 1
            max_rank = bisect_right(sorted_waits, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_distinct_routes_is_exact_at_low_cardinality(spark, folder):
    routes_by_period = {}
    for src, dst, _, pickup_at in collect_rows(read_table(spark, folder, "spot_trips")):
        if None not in (src, dst, pickup_at):
            for period in (f"{pickup_at:%Y-%m}", "all"):
                routes_by_period.setdefault(period, []).append((src, dst))
    expected = [
        (period, len(pairs), len(set(pairs)))
        for period, pairs in routes_by_period.items()
    ]
    assert_rows_equal(estimates.approx_distinct_routes(spark, folder), expected)


def test_high_cardinality_route_estimate_ignores_duplicates_and_row_order(spark):
    trips_df = spark.range(200_000).selectExpr(
        "id div 500 AS src",
        "id % 500 AS dst",
        "timestamp_seconds(id * 20) AS pickup_at",
    )
    baseline_df = approx_distinct_routes(trips_df.coalesce(1)).drop("trip_count")
    assert dict(collect_rows(baseline_df))["all"] == pytest.approx(200_000, rel=0.03)
    assert_rows_equal(
        approx_distinct_routes(trips_df.union(trips_df).repartition(7)).drop(
            "trip_count"
        ),
        baseline_df,
    )


def test_frequent_keys_threshold_is_inclusive(spark):
    keys = (
        ["most"] * 300
        + ["just"] * 10
        + [None] * 11
        + ["nearly"] * 9
        + [*map(str, range(670))]
    )
    frequent_df = find_frequent_keys(
        table(spark, zip(keys), "key string"), ["key"], one_in=100
    )
    assert_rows_equal(frequent_df, [("most", 300), ("just", 10), (None, 11)])


def test_preview_returns_twenty_source_rows(spark, folder):
    preview = collect_rows(trip_preview(spark, folder))
    assert len(preview) == 20
    assert not Counter(preview) - Counter(
        collect_rows(read_table(spark, folder, "trips"))
    )


def _normalize_row(row):
    """Return a comparison key for the row in which NaN equals NaN and -0.0 equals 0.0."""
    return repr([value + 0.0 if isinstance(value, float) else value for value in row])
