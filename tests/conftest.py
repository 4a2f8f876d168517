import os
import tempfile
from pathlib import Path

import pytest

from tabulary.session import build_session


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR, no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabulary-tests-", dir="/tmp")
    session = build_session("local[4]", "tabulary-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")
