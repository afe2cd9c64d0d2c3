import os
from pathlib import Path
from uuid import uuid4

import pytest

from forecourt.operators.joins import BROADCAST_LIMIT
from forecourt.plans.catalog import all_plans
from forecourt.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, so prefer fast JIT compilation over optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn600m"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable size-based broadcasting of lookup tables."""
    spark.conf.set(BROADCAST_LIMIT, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test with both the broadcast and shuffle join strategies."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of a new in-memory Derby database, which needs no server."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def plan(spark, tmp_path):
    """Return a function that runs a named plan on a dataset containing only the given rows."""
    return lambda name, **tables: all_plans()[name](
        spark, write_tables(tmp_path, **tables)
    )
