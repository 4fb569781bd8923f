import os
import tempfile

import pytest

from shareledger.session import build_session


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shareledger-ck-")
    s = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=checkpoints)
    yield s
    s.stop()
