import contextlib
import os

import pytest

from loadloom.session import build_session
from loadloom.sources.layout import Layout

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="the folder below TEST_DATA_DIR that the query tests read; default: sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Oslo",
    }
    # Start Spark outside the repository so that Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("loadloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(pytestconfig):
    return os.path.join(
        os.environ["TEST_DATA_DIR"],
        pytestconfig.getoption("--tables", None) or "sf0.01",
    )


@pytest.fixture
def layout(tmp_path):
    return Layout.under(str(tmp_path / "project"))


@pytest.fixture(params=["sql", "arrow"])
def either_scorer(request, monkeypatch):
    """Run a test with both the SQL scorer and the Arrow scorer used for the largest models."""
    if request.param == "arrow":
        monkeypatch.setattr("loadloom.models.model.MAX_COMPILED_NODES", -1)
        monkeypatch.setattr("loadloom.models.model.MAX_SQL_NODES", -1)
