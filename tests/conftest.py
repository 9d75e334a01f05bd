import os
import tempfile

import pytest

from ledgerlens.session import build_session
from ledgerlens.sources.schemas import SCHEMAS


def data_dir(name: str) -> str:
    """A data drop under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = build_session(
        "ledgerlens-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints,
              "spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_tables(tmp_path, spark):
    """Write small tables with the declared schemas; returns (folder, writer)."""
    root = str(tmp_path / "tables")

    def write(name: str, rows: list[tuple]):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")

    return root, write
