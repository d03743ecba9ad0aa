import os
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from ratebook.operators.skew import MIN_HEAVY_ROWS_SETTING
from ratebook.schemas import TABLE_SCHEMAS
from ratebook.session import build_session
from ratebook.sources.store import PriceStore

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ratebook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Thousands of tiny jobs run fastest on a fixed-size heap.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xms2g -Xmn400m -XX:MetaspaceSize=1g"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # As on a cluster, tasks cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame from dictionaries."""
    from tests.support import arrow_table

    return lambda name, *rows: spark.createDataFrame(
        arrow_table(name, rows), TABLE_SCHEMAS[name]
    )


@pytest.fixture
def prices(table):
    return lambda *rows: table("retail_prices", *rows)


@pytest.fixture
def store(spark, tmp_path) -> PriceStore:
    return PriceStore(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def another_run():
    """Return a context manager that patches the run ID to simulate writes by another process."""
    return lambda: patch("ratebook.sources.folders.THIS_RUN", "another")


@pytest.fixture
def split_heavy_keys(settings):
    """Lower the skew threshold so that even a small table's most frequent keys count as skewed."""
    with settings({MIN_HEAVY_ROWS_SETTING: "0"}):
        yield
