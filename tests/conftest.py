import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from shelfstream.session import build_session
from tests.support import FORCE_SKEW_HANDLING_CONFIG, setting
from tests.unruly import write_dirty_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "2",
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample warehouses sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    return write_dirty_warehouse(tmp_path_factory.mktemp("unruly"))


@pytest.fixture
def split_hot_keys(spark):
    with ExitStack() as stack:
        for key, value in FORCE_SKEW_HANDLING_CONFIG.items():
            stack.enter_context(setting(spark, key, value))
        yield


@pytest.fixture(params=["whole", "split"])
def either_layout(request):
    """Run a test both without and with hot key splitting."""
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")
