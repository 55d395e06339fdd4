import os

import pyarrow.dataset as ds
import pytest

from runledger.session import BLOCK_ROWS, build_session, scoped_conf
from runledger.sources.store import Snapshot
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "runledger-tests",
        master="local[*,2]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-tables")
    write_edge_case_tables(data_dir, seed=0, runs=0)
    return str(data_dir)


@pytest.fixture
def split_everything(spark):
    """Force the large-dataset code paths and use a session time zone far from UTC."""
    settings = {
        BLOCK_ROWS: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with scoped_conf(spark, settings):
        yield


@pytest.fixture
def rows_opened(monkeypatch):
    """Return a function that counts the rows in store directories scanned since its last call."""
    scanned_paths = set()
    original_scan = Snapshot._scan

    def scan_spy(snapshot, table, paths):
        scanned_paths.update(paths)
        return original_scan(snapshot, table, paths)

    def count_scanned_rows():
        return sum(
            ds.dataset(scanned_paths.pop()).count_rows()
            for _ in range(len(scanned_paths))
        )

    monkeypatch.setattr(Snapshot, "_scan", scan_spy)
    return count_scanned_rows


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
