import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rowtide.plans.skew import WHOLE_GROUP_ROWS
from rowtide.session import build_session
from tests.odd_data import write_edge_case_inputs
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a non-UTC time zone with daylight saving, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Tiny inputs do not benefit from high parallelism or from the slower, optimising JIT compiler.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd-inputs")
    write_edge_case_inputs(directory)
    return str(directory)


@pytest.fixture
def split_groups(spark) -> Iterator[None]:
    """Lower the skew threshold so that a group of a few dozen rows is treated as a hot key."""
    with settings(spark, {WHOLE_GROUP_ROWS: "1"}):
        yield
