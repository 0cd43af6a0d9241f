import pytest

from stormlane.scratch import BROADCAST_BYTES_SETTING, CHECKPOINT_DIR_SETTING
from stormlane.session import build_session, overridden
from stormlane.sources.schemas import RAW_TABLES
from tests.odd_rows import make_edge_case_tables
from tests.support import SESSION_TIME_ZONE, data_dir, read_raw_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Allow one retry per task, since failed tasks are retried on a cluster too.
    session = build_session("stormlane-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """Write the smallest dataset plus the edge-case rows and return the directory."""
    edge_cases = make_edge_case_tables()
    rows_by_table = {
        name: read_raw_rows(data_dir("sf0.001"), name) + edge_cases.get(name, [])
        for name in RAW_TABLES
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)


@pytest.fixture(scope="session")
def live_tables(tmp_path_factory) -> str:
    """Write a dataset whose message tables contain only edge cases and return the directory.

    The messages are so close in time that every restart falls between matching messages.
    The historical tables are large enough to train flood models.
    """
    rows_by_table = {
        name: (
            []
            if name.endswith("_messages")
            else read_raw_rows(data_dir("sf0.01"), name)
        )
        for name in RAW_TABLES
    }
    for name, edge_case_rows in make_edge_case_tables().items():
        rows_by_table[name] += edge_case_rows
    return write_tables(tmp_path_factory.mktemp("live-tables"), **rows_by_table)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable broadcasts and partition coalescing so that small inputs exercise the large-input code paths."""
    conf = {
        BROADCAST_BYTES_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_on_a_cluster")
