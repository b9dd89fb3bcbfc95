import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table, write_tables
from tonnewise import build_session

JVM_OPTIONS = (
    # On tiny tables the optimising JIT compiler costs more time than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    # Executors often run without a locale, and results must not depend on the default character set.
    "-Dfile.encoding=US-ASCII",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            # Results must not depend on the session's time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(sample_data, tmp_path_factory) -> str:
    """Write the smallest sample dataset with handwritten edge-case rows added, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), base=sample_data / "sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a flat schema and row tuples."""
    return lambda schema, rows: spark.createDataFrame(make_arrow_table(schema, rows))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so small shuffles keep eight partitions and groups span several of them."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
