import os

import pytest

from spindlewatch.model.ensemble import Node, TreeEnsemble
from spindlewatch.operators.ordered import SLICING_THRESHOLD_SETTING
from spindlewatch.session import build_session
from spindlewatch.sources.models import load_model
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import SMALL_MODEL, setting, write_fleet_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use an unusual offset to verify that results are in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_fleet_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stored_model(spark, small_data):
    return load_model(spark, f"{small_data}/model_nodes.parquet")


@pytest.fixture(scope="session")
def small_model():
    return TreeEnsemble(Node(*row) for row in SMALL_MODEL)


@pytest.fixture
def thin_slices(spark):
    """Lower the slicing threshold so ordered operators use their large-input code path on small data."""
    with setting(spark, SLICING_THRESHOLD_SETTING, "3"):
        yield
