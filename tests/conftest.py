import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feedwright import Warehouse, build_session
from tests.samples import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "feedwright-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler is not worth its overhead on small test data.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "ware house"), prefix=f"t{uuid.uuid4().hex}_"
    )


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    for name, value in LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_CONF:
        spark.conf.unset(name)
