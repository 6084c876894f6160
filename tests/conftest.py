import os
from pathlib import Path

import pytest

from statpanel.session import build_session
from statpanel.sources.tables import SCHEMAS, WIDE_TABLE_IDS
from statpanel.storage.workspace import temporary_workspace
from tests.awkward import write_edge_case_source
from tests.building import append_source_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many short queries, which do not benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with temporary_workspace(session):
        yield session


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the path to the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_edge_case_source(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_source", "awkward_source"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return append_source_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS | WIDE_TABLE_IDS, [])
    )


@pytest.fixture
def source(tmp_path) -> Path:
    """Return a per-test path for source tables."""
    return tmp_path / "source"


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"
