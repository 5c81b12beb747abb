import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fraudmart.operators.skew import HOT_KEY_ROWS_SETTING
from fraudmart.session import build_session
from fraudmart.storage.folders import Folder
from fraudmart.warehouse import Warehouse
from tests.messy_bank import DirtyDataGenerator
from tests.support import write_tables

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose unintended conversions through the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # The tests run thousands of tiny queries; these settings reduce per-query startup overhead.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("fraudmart tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def bank() -> str:
    """Return the directory containing the sample bank's source tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[dict]]:
    return DirtyDataGenerator(seed=2).tables()


@pytest.fixture(scope="session")
def messy_bank(messy_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy_bank"), **messy_tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_hot_keys(configure) -> None:
    """Treat keys with more than eight rows as hot, so small inputs exercise both the skewed and regular paths."""
    configure({HOT_KEY_ROWS_SETTING: 8})


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable[..., None]:
    """Inject a one-time failure into a table write, after its files are written but before the commit marker."""

    def inject_failure(table: str, after_writes: int = 0) -> None:
        original_touch = Folder.touch
        countdown = iter(range(after_writes, -1, -1))

        def failing_touch(folder: Folder, name: str) -> None:
            if folder.url.endswith(f"/{table}") and next(countdown, None) == 0:
                raise InterruptedError(f"stopped while writing {table}")
            original_touch(folder, name)

        monkeypatch.setattr(Folder, "touch", failing_touch)

    return inject_failure
