import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session():
    from patronage.session import local_session
    return local_session("patronage-tests", cores=4, shuffle_partitions=4)


@pytest.fixture(scope="session")
def spark():
    return _session()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
