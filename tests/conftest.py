import os
from pathlib import Path

import pytest

from trendweave.runtime import build_session
from trendweave.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="where to compare queries with their SQL: folders under TEST_DATA_DIR, 'awkward' or 'empty', with commas",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("trendweave-tests", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def days_read(monkeypatch):
    """Record the partition date of every part the warehouse scans."""
    scanned_days = set()
    original_scan = Warehouse._scan

    def record_scan(warehouse, table, parts):
        scanned_days.update(part.day for part in parts)
        return original_scan(warehouse, table, parts)

    monkeypatch.setattr(Warehouse, "_scan", record_scan)
    return scanned_days
