import os

import pytest

from kerbside.session import (
    BROADCAST_BYTES,
    MIN_TASK_ROWS,
    build_session,
    derive_session,
)
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import ZONE_SCHEMA, ZONES, table

# Tests run many short queries, which are fastest with the C1 JIT and a small young generation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn700m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone to catch time-zone-dependent results."""
    session = build_session(
        "kerbside-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session that forces large-table code paths: no broadcasts, and hot keys split."""
    return derive_session(
        spark,
        {
            BROADCAST_BYTES: "-1",
            MIN_TASK_ROWS: "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        },
    )


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request):
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def zones(spark):
    return table(spark, ZONES, ZONE_SCHEMA)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    """Parametrize a test over the standard and edge-case data directories."""
    return request.getfixturevalue(request.param)
