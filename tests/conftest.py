import os

import pytest

from burstlens.session import build_session
from tests import odd_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset and daylight saving time expose code that assumes a UTC session.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        odd_tables.generate_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    previous_values = []

    def apply_overrides(overrides):
        for key, value in overrides.items():
            previous_values.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
