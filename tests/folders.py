"""Where the tests find their tables."""

import os

import pytest


def data_dir(name: str) -> str:
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables under {path}")
    return path
