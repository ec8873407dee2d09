"""Shared Spark session and dataset fixtures.

On tiny tables, query planning dominates and leaves cores idle, so each module's tests run
concurrently. Tests that patch the library or change session settings run serially afterwards.
"""

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shop
from tillworks.session import build_session, scoped_settings
from tillworks.sources.file_stream import TASKS_CONF_KEY

_MAX_CONCURRENT_TESTS = 6
_EXCLUSIVE_FIXTURES = {"monkeypatch", "capsys", "settings"}
_FUTURE_KEY = pytest.StashKey[Future]()


def _requires_serial_run(item: pytest.Function) -> bool:
    return not _EXCLUSIVE_FIXTURES.isdisjoint(item.fixturenames)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda item: (item.path, _requires_serial_run(item)))


@pytest.fixture(scope="module", autouse=True)
def side_by_side(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    """Submit the module's selected non-serial tests to a thread pool, each with its own temp directory."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_TESTS) as pool:
        for item in request.session.items:
            if item.module is request.module and not _requires_serial_run(item):
                tmp_dir = tmp_path_factory.mktemp(item.originalname)
                overrides = {"tmp_path": tmp_dir, "output": str(tmp_dir / "output")}
                overrides |= item.callspec.params if hasattr(item, "callspec") else {}
                params = inspect.signature(item.function).parameters
                kwargs = {
                    arg: (
                        overrides[arg]
                        if arg in overrides
                        else request.getfixturevalue(arg)
                    )
                    for arg in params
                }
                item.stash[_FUTURE_KEY] = pool.submit(item.function, **kwargs)
        yield
        pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for the result of a test already submitted to the thread pool instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        TASKS_CONF_KEY: "2",
        "spark.driver.memory": "4g",
        "spark.log.level": "FATAL",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
        ),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillworks tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark SQL settings until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(scoped_settings(spark, overrides))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample shop dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_shop(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shop.write_tables(
        tmp_path_factory.mktemp("odd_shop"), **shop.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shop.write_tables(
        tmp_path_factory.mktemp("empty_shop"), **dict.fromkeys(shop.TABLES, [])
    )


@pytest.fixture(scope="session")
def shops(
    small_shop: str, large_shop: str, odd_shop: str, empty_shop: str
) -> dict[str, str]:
    return {
        "small": small_shop,
        "large": large_shop,
        "odd": odd_shop,
        "empty": empty_shop,
    }


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
