import os
import tempfile
import uuid

import pytest

from tracemetrics.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Each test session keeps its stream checkpoints and tables in a fresh
    # subfolder of the configured checkpoint folder (or of a temporary one when
    # none is configured), so runs never resume each other's state.
    probe = local_session(cores=8, shuffle_partitions=8)
    root = probe.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="tracemetrics-test-ckpt-")
    probe.stop()
    session = local_session(cores=8, shuffle_partitions=8,
                            checkpoint_dir=os.path.join(root, f"test-{uuid.uuid4().hex[:12]}"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tracemetrics-test-")
