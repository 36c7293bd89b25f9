import os

import pytest

from gustline.session import build_session
from gustline.sources.store import Output
from tests.odd_tables import write_edge_case_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "50",
            # A large UTC offset and a DST transition in March expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(folder)
    return folder.path


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))
