import os
import tempfile

import pytest

from oohreach.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="oohreach-ckpt-")
    s = local_session(8, shuffle_partitions=8, checkpoint_dir=ckpt)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-rows table folder next to the scale folders")
    return d
