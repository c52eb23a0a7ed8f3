from __future__ import annotations

import os
import tempfile

import pytest

from aerofold.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="aerofold-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerofold-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(root: str, name: str) -> str:
    return os.path.join(root, name)


@pytest.fixture(params=["odd", "sf0.01"], scope="session")
def data_dir(request, data_root) -> str:
    path = folder(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="aerofold-test-")
