"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder with the sample tables at three scale factors."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from roadpulse.operators.skew import BROADCAST_ROWS_SETTING, CHUNK_ROWS_SETTING
from roadpulse.operators.tiling import TILE_SITES_SETTING
from roadpulse.plans import learning
from roadpulse.session import build_session
from tests.builders import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("roadpulse-tests", "local[*]", conf)


def _sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dirty copy of the sample tables with hot keys and many more nulls, NaNs and duplicates."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def severity_model_path(spark: SparkSession, data_dir: str) -> str:
    return learning.saved_severity_model(spark, data_dir)


@pytest.fixture(scope="session")
def behaviour_model_path(spark: SparkSession, data_dir: str) -> str:
    return learning.saved_behaviour_model(spark, data_dir)


@pytest.fixture
def shared_models(
    monkeypatch: pytest.MonkeyPatch, severity_model_path: str, behaviour_model_path: str
) -> None:
    """Make queries reuse the two session-scoped models instead of training their own."""
    monkeypatch.setattr(
        learning, "saved_severity_model", lambda *_: severity_model_path
    )
    monkeypatch.setattr(
        learning, "saved_behaviour_model", lambda *_: behaviour_model_path
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config values, and restore them after the test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_pieces(configure: Callable[[str, object], None]) -> None:
    """Lower the size thresholds so that small tables exercise the code paths for hot keys and large fleets."""
    configure(CHUNK_ROWS_SETTING, 60)
    configure(TILE_SITES_SETTING, 50)
    configure(BROADCAST_ROWS_SETTING, 5)
