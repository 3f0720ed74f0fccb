import os
import tempfile

import pytest

from clickpulse.session import build_session, configured_checkpoint_dir

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "8g"}
    if not configured_checkpoint_dir():
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="clickpulse-test-")
    session = build_session("local[4]", **conf)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh local folder for one test's outputs."""
    return str(tmp_path)
