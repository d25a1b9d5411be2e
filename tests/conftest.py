import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallycast.session import get_spark
from tests.dirty_tables import write_dirty_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:MetaspaceSize=1g "
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    session = get_spark(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic cluster execution."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def background(spark):
    """Thread pool for running a module's queries concurrently, as small queries use few cores."""
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(data_dir)
    return str(data_dir)
