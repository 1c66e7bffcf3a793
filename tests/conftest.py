"""Shared test fixtures: a Spark session and two small data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from moodline.session import build_session
from tests import planted
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session in a UTC-03:30 time zone to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, which do not benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sample tables that include edge-case rows."""
    return write_tables(str(tmp_path_factory.mktemp("tables")), {})


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case rows and synthetic tweets whose sentiment is learnable from a small corpus."""
    return write_tables(str(tmp_path_factory.mktemp("planted")), planted.tables())
