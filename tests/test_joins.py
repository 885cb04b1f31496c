import pytest
from pyspark.sql.functions import lit, spark_partition_id

from kerbside.operators import joins
from kerbside.operators.joins import lookup
from kerbside.operators.sizes import estimated_bytes, fits_broadcast, measured_bytes
from kerbside.operators.skew import HotKeys
from kerbside.session import BROADCAST_BYTES, derive_session
from kerbside.sources.scratch import materialize
from tests.support import assert_rows_equal, physical_plan, collect_rows, table

FACTS = [
    *(("hot", n) for n in range(40)),
    ("cold", 0),
    ("Cold", 1),
    ("twice", 2),
    (None, 3),
]
DIMENSION = [
    ("hot", "h"),
    ("cold", "c"),
    ("twice", "t1"),
    ("twice", "t2"),
    (None, "n"),
    ("x", "x"),
]


def tables(spark):
    return table(spark, FACTS, "key string, n int"), table(
        spark, DIMENSION, "key string, v string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(any_spark, how):
    fact_df, dim_df = tables(any_spark)
    assert_rows_equal(
        lookup(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_match_nulls_enables_null_safe_join(any_spark):
    expected = [
        (key, n, v) for key, n in FACTS for dim_key, v in DIMENSION if key == dim_key
    ]
    assert_rows_equal(lookup(*tables(any_spark), "key", match_nulls=True), expected)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(joins, "_hash_of", lambda key_cols: f"length({key_cols[0]})")
    fact_df, dim_df = tables(spark)
    assert_rows_equal(lookup(fact_df, dim_df, "key"), fact_df.join(dim_df, "key"))


def test_composite_keys_match_across_int_and_bigint(any_spark):
    fact_df = table(
        any_spark, [(1, None)] * 9 + [(None, 1), (1, 1)], "a bigint, b bigint"
    )
    dim_df = table(
        any_spark, [(1, None, "x"), (None, 1, "y")], "a int, b int, v string"
    )
    joined_df = lookup(fact_df, dim_df, ["a", "b"], match_nulls=True)
    assert_rows_equal(joined_df, [(1, None, "x")] * 9 + [(None, 1, "y")])


def test_only_small_dimensions_are_broadcast(spark, spark_at_scale):
    assert "BroadcastHashJoin" in physical_plan(lookup(*tables(spark), "key"))
    assert "Broadcast" not in physical_plan(lookup(*tables(spark_at_scale), "key"))


def test_hot_key_with_identical_rows_is_split_across_partitions(spark_at_scale):
    fact_df = spark_at_scale.range(0, 3000, 1, 30).selectExpr(
        "if(id % 3 = 0, id, 0) AS key"
    )
    joined_df = lookup(fact_df, spark_at_scale.range(3000).toDF("key"), "key")
    partition_sizes = dict(
        collect_rows(joined_df.groupBy(spark_partition_id()).count())
    )
    assert sum(partition_sizes.values()) == 3000
    assert max(partition_sizes.values()) < 1300


def test_partition_assignment_is_deterministic_when_shuffle_is_recomputed(
    spark_at_scale,
):
    """Nondeterministic partitioning would drop or duplicate rows if an executor were lost mid-join."""
    fact_df = spark_at_scale.range(0, 300, 1, 10).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    joined_df = lookup(fact_df, spark_at_scale.range(300).toDF("key"), "key")
    assignments_df = joined_df.withColumn("task", spark_partition_id())
    rows_before = assignments_df.collect()
    spark_env = spark_at_scale.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(assignments_df.collect(), rows_before)


def test_uniformly_distributed_keys_are_not_sharded(spark_at_scale):
    assert not HotKeys.find(spark_at_scale.range(10_000), ["id"], tasks=5)


def test_highly_compressed_large_table_is_not_broadcast(spark):
    session = derive_session(spark, {BROADCAST_BYTES: "1000000"})
    compressible_df = materialize(
        session.range(20_000).select(lit("x" * 100).alias("text"))
    )
    assert estimated_bytes(compressible_df) < 100_000
    assert not fits_broadcast(compressible_df)
    assert fits_broadcast(compressible_df.limit(100))


def test_fits_broadcast_skips_measurement_for_clearly_oversized_table(
    spark, monkeypatch
):
    large_df = materialize(
        derive_session(spark, {BROADCAST_BYTES: "1000"}).range(50_000)
    )
    assert fits_broadcast(large_df.filter("id < 5"))
    monkeypatch.delattr("kerbside.operators.sizes.measured_bytes")
    assert not fits_broadcast(large_df.selectExpr("id AS key"))


def test_measured_bytes_includes_nested_values(spark):
    nested_df = spark.sql(
        "SELECT struct(repeat('x', 1000) AS text) AS record, sequence(1L, 1000L) AS numbers,"
        " array(repeat('y', 1000)) AS texts, string(NULL) AS nothing"
    )
    assert 10_000 <= measured_bytes(nested_df) <= 10_200


def test_lookup_rejects_join_types_that_would_duplicate_dimension_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(*tables(spark), "key", "full")
