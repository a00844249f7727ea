import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_DIR = os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(DATA_DIR)


@pytest.fixture(scope="session")
def spark():
    from tests.support import make_spark

    session = make_spark()
    yield session
    session.stop()
