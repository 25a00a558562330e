import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfrank.session import build_session
from tests import shops
from tests.helpers import write_inputs


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone far from UTC that observes DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Block worker imports from the working directory to simulate executors without the package installed.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins use the same strategy as on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **shops.make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        purchases=[(None, 1, "a"), (5, None, "a"), (5, 1, None)],
    )


@pytest.fixture(scope="session")
def boundary_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("boundary"), purchases=shops.BOUNDARY_PURCHASES
    )


@pytest.fixture(scope="session")
def taste_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("tastes"),
        purchases=shops.make_preference_group_purchases(),
    )
