from pyspark.sql import SparkSession

from kerbside.session import SHUFFLE_PARTITIONS, derive_session, shuffle_partitions


def test_derived_session_inherits_config_without_modifying_parent(spark):
    # A builder that reuses a running session records even settings that conf.set() would reject.
    builder_options = {
        "spark.executor.memory": "3g",
        "fs.s3a.bucket.shared.endpoint": "storage.example",
    }
    parent = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, builder_options
    )
    derived = derive_session(parent, {SHUFFLE_PARTITIONS: "3"})
    assert {key: derived.conf.get(key) for key in builder_options} == builder_options
    assert (shuffle_partitions(derived), shuffle_partitions(parent)) == (3, 8)
    assert SparkSession.active().conf.get(SHUFFLE_PARTITIONS) == "8"
