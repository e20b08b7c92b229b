import os
from pathlib import Path

import pytest

from shelfcast.session import build_local_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The suite runs thousands of tiny jobs, which finish faster without the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows():
    return made_up.generate_dirty_tables(seed=7)


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def tidy_rows():
    return made_up.generate_clean_tables(seed=3)


@pytest.fixture(scope="session")
def tidy(tidy_rows, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("tidy"), tidy_rows)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
