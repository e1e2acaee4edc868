import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from mercato.session import build_session, ship_package

    s = build_session(master="local[4]", shuffle_partitions=8, app="mercato-tests")
    ship_package()
    yield s
    s.stop()
