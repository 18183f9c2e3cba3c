import os

import pytest

from tidemark import session as tm_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    return tm_session.build_session("local[4]", "tidemark-tests", 4,
                                    {"spark.checkpoint.dir": str(shared)})
