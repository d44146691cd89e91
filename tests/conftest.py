import os
from pathlib import Path

import pytest

from swaymeter.learning.data import TrainingData
from swaymeter.session import build_local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import make_synthetic_features


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    session = build_local_session(
        cores=4, memory="4g", settings={"spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def planted(spark) -> TrainingData:
    """Return synthetic windows whose label depends only on features "a" and "b"."""
    return TrainingData(make_synthetic_features(spark))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
