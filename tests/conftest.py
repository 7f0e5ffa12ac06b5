import os
from contextlib import contextmanager

import pytest

from shelfrank import limits
from shelfrank.session import create_session
from shelfrank.sources.parquet import create_local_table
from shelfrank.sources.scratch import CHECKPOINT_SETTING
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        # The tests run thousands of tiny jobs dominated by code compilation, file creation and memory allocation.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn256m -Djdk.lang.Process.launchMechanism=vfork",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def table(spark):
    return lambda rows, ddl: create_local_table(spark, rows, ddl)


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def as_if_large(configured):
    """Lower all size limits so that small inputs exercise the code paths for data too large for a single task."""
    settings = {
        limits.SLICE_ROWS.key: 5,
        limits.LIST_ROWS.key: 6,
        limits.BLOCK_ROWS.key: 64,
        limits.SHARD_BYTES.key: 2_560,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return lambda: configured(settings)


@pytest.fixture(params=["small", "large"])
def either_size(request, as_if_large):
    """Run a test once with the default size limits and once with limits that force the large-data code paths."""
    if request.param == "small":
        yield
    else:
        with as_if_large():
            yield
