import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from jamcast.session import build_session

    root = tempfile.mkdtemp(prefix="jamcast-tests-")
    session = build_session("local[8]", shuffle_partitions=8, app_name="jamcast-tests", checkpoint_dir=root)
    session.conf.set("spark.sql.files.openCostInBytes", str(256 * 1024))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
