import os
from pathlib import Path

import pytest

from playtally import schemas
from playtally.session import build_session
from tests.awkward_tables import awkward_tables
from tests.support import Workspace, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose any dependence on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("playtally tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataFolders(dict):
    """Maps dataset names to directories, resolving the sample directory lazily."""

    def __missing__(self, name):
        if name != "sample":
            raise KeyError(name)
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the sample, edge-case and empty datasets, keyed by name."""
    return DataFolders(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables()),
        empty=write_tables(
            tmp_path_factory.mktemp("empty"),
            dict.fromkeys(schemas.SCHEMAS_BY_TABLE, ()),
        ),
    )


@pytest.fixture
def at(tmp_path):
    return Workspace(tmp_path)
