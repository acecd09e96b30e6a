"""Shared Spark session and dataset fixtures."""

import pytest
from pyspark.sql import SparkSession

from quadrille.plans import limits
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config(limits.TABLE_GRAIN_KEY, "512")
        .config("spark.driver.memory", "6g")
        # Tests run many short queries, so the JVM's optimising JIT compiler is not worth its overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Use a time zone with a half-hour offset and DST, neither of which should affect results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with limits low enough that a few hundred rows trigger the large-data code paths."""
    session = spark.newSession()
    session.conf.set(limits.TASK_ROWS_KEY, 24)
    session.conf.set(limits.BROADCAST_BYTES_KEY, 2000)
    session.conf.set(limits.TILE_LEVELS_KEY, 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize a test over the default and low-limit sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return the directory of a small edge-case dataset with ties, duplicates and invalid rows."""
    return samples.write_dataset(
        samples.make_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )
