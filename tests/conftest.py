import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from orderloom import build_session
from orderloom.scaling.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests.awkward import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")

# Query planning dominates test time, so the JVM's optimizing compiler would not pay off.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_OUTCOME = pytest.StashKey()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-table code paths and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "20")
    session.conf.set(BROADCAST_BYTES_SETTING, "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Return a temporary directory containing the tables from `make_edge_case_tables`."""
    return write_tables(tmp_path_factory.mktemp("hostile"), **make_edge_case_tables())


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's `side_by_side` tests concurrently, since small Spark jobs mostly wait.

    The first marked test submits them all to a thread pool. Each then reports its own outcome.
    These tests may use parametrization, `tmp_path`, and module- or session-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        with ThreadPoolExecutor(max_workers=6) as pool:
            for item in pyfuncitem.session.items:
                if item.module is pyfuncitem.module and item.get_closest_marker(
                    "side_by_side"
                ):
                    arguments = _resolve_arguments(item, pyfuncitem._request)
                    item.stash[_OUTCOME] = pool.submit(item.function, **arguments)
    pyfuncitem.stash[_OUTCOME].result()
    return True


def _resolve_arguments(item, request):
    params = dict(item.callspec.params) if hasattr(item, "callspec") else {}
    params["tmp_path"] = request.getfixturevalue("tmp_path_factory").mktemp("case")
    return {
        name: params[name] if name in params else request.getfixturevalue(name)
        for name in inspect.signature(item.function).parameters
    }
