import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from kerbside.operators.ranking import (
    descending_order,
    add_global_row_number,
    add_group_row_number,
    add_exclusive_prefix_sum,
    top_k,
    top_n_per_group,
)
from kerbside.session import derive_session
from tests.support import assert_rows_equal, physical_plan, collect_rows, table

NAN = float("nan")


def scores(spark):
    rng = random.Random(0)
    values = [None, NAN, float("inf"), -0.0, 0.0, 1.5, -2.0, 7.0]
    rows = [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.choice(values),
            rng.choice("xyz"),
        )
        for _ in range(300)
    ]
    return table(
        spark, rows + [("hot", 1.5, None)] * 200, "key string, score float, tie string"
    )


def rank_with_window(df, *keys):
    window = Window.partitionBy(*keys).orderBy(*descending_order("score", "tie", "key"))
    return df.withColumn("place", row_number().over(window))


def test_group_row_number_matches_window_function(any_spark):
    df = scores(any_spark)
    numbered_df = add_group_row_number(
        df, ["key"], descending_order("score", "tie"), "place"
    )
    assert_rows_equal(numbered_df, rank_with_window(df, "key"))


def test_global_row_number_returns_sorted_rows(any_spark):
    df = scores(any_spark)
    numbered_df = add_global_row_number(
        df, descending_order("score", "tie", "key"), "place"
    )
    assert_rows_equal(numbered_df, rank_with_window(df).orderBy("place"), ordered=True)


def test_global_row_number_spreads_duplicates_across_partitions(any_spark):
    count = 1_000_000
    duplicates_df = any_spark.range(0, count, 1, 10).selectExpr("least(id, 0) AS value")
    numbered_df = add_global_row_number(duplicates_df, [col("value")], "place")
    stats_df = numbered_df.selectExpr(
        "min(place)", "max(place)", "count(DISTINCT place)", "count(*)"
    )
    assert collect_rows(stats_df) == [(1, count, count, count)]
    partition_sizes = dict(
        collect_rows(numbered_df.groupBy(spark_partition_id()).count())
    )
    assert max(partition_sizes.values()) <= 0.4 * count


@pytest.mark.parametrize("threshold", ["1000", "1"], ids=["cut_early", "numbered"])
def test_top_n_keeps_exactly_n_rows_on_ties(spark, threshold):
    session = derive_session(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    )
    df = scores(session)
    expected = rank_with_window(df, "key").filter("place <= 4").drop("place")
    assert_rows_equal(
        top_n_per_group(df, ["key"], descending_order("score", "tie"), 4), expected
    )


def test_group_limit_is_applied_before_shuffle(spark):
    plan = physical_plan(
        top_n_per_group(scores(spark), ["key"], descending_order("score"), 4)
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_nan_ranks_first_and_null_last(spark):
    rows = [(NAN, "z"), (2.0, "B"), (2.0, "a"), (2.0, None), (None, "a")]
    df = table(spark, rows[::-1], "score double, tie string")
    assert_rows_equal(
        top_k(df, descending_order("score", "tie"), 9), rows, ordered=True
    )


def test_prefix_sum_spans_partitions_and_resets_per_group(any_spark):
    group_sizes = {"hot": 200, "cold": 2, None: 3}
    rows = [(key, n, n * n) for key, size in group_sizes.items() for n in range(size)]
    df = table(any_spark, rows, "key string, n int, value bigint")
    expected = [(key, n, value, sum(m * m for m in range(n))) for key, n, value in rows]
    assert_rows_equal(
        add_exclusive_prefix_sum(df, ["key"], ["n"], "value", "before"), expected
    )
