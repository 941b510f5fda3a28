from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse import Warehouse, build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8"}, memory="6g"
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_dir, pytestconfig) -> str:
    return str(data_dir / pytestconfig.getoption("tables", "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test, then restore them."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing, so small inputs get the same plans as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def ahead(request):
    """Run `func(name)` in a thread pool for the module's selected tests, since one small query leaves most cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    names = list(dict.fromkeys(item.callspec.params["name"] for item in selected_tests))
    pool = ThreadPoolExecutor(5)
    yield lambda func: {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)
