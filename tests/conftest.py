import os
from pathlib import Path

import pytest

from rollbook import build_session
from tests.odd_records import EdgeCaseGenerator
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list]:
    return EdgeCaseGenerator(seed=7).tables()


@pytest.fixture(scope="session")
def odd(odd_tables, tmp_path_factory) -> str:
    """Return a directory of edge-case exports with nulls, duplicates, skewed keys, cycles and boundary values."""
    return write_exports(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture
def exports(tmp_path):
    """Return a factory that writes the given tables to an export directory and returns its path."""
    return lambda **tables: write_exports(tmp_path / "exports", **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
