"""Shared fixtures.

Query planning dominates the runtime of small queries. The catalog queries needed by the selected
tests therefore run on a background thread pool in a separate session, and those tests run last.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tests.support import collect_dicts, write_inputs
from vigilake.frames import create_local_df
from vigilake.operators.classify import CueClassifier
from vigilake.queries.catalog import QUERIES
from vigilake.session import create_session
from vigilake.sources import schemas
from vigilake.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, so favor fast JIT compilation and small buffers
        # over peak throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -Xmn1g -XX:+UseTransparentHugePages -XX:+IgnoreUnrecognizedVMOptions"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case, sample and empty input directories."""
    return request.getfixturevalue(request.param)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "query_rows" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request):
    cases = [
        i.callspec.params
        for i in request.session.items
        if "query_rows" in i.fixturenames
    ]
    session = request.getfixturevalue("spark").newSession() if cases else None

    def run_query(query: str, data_dir: str) -> list[dict]:
        return collect_dicts(QUERIES[query](session, data_dir))

    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        (query, dir_fixture): pool.submit(
            run_query, query, request.getfixturevalue(dir_fixture)
        )
        for query, dir_fixture in dict.fromkeys(
            (case["query"], case["data_dir"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_rows(request, running_queries, query, data_dir):
    """Return a callable that waits for ``query`` to finish on ``data_dir`` and returns its rows."""
    return running_queries[query, request.node.callspec.params["data_dir"]].result


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def classifier(spark) -> CueClassifier:
    cue = {
        "cue": "dropped",
        "taxonomy": "failure_mode",
        "label_name": "Use Error",
        "weight": 1,
    }
    return CueClassifier(create_local_df(spark, [cue], schemas.LABEL_CUES))


@pytest.fixture
def sql_settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
