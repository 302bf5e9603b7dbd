import os
import tempfile

import pytest

from meterflow.session import OUTPUT_DIR_CONF, build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="meterflow-ckpt-"))
    session.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="meterflow-out-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"
