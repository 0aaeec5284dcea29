import os
import tempfile

import pytest

from panelspark.session import get_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelspark-test-")
    session = get_session(
        "local[8]",
        "panelspark-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "panelspark.result.dir": f"{scratch}/results",
        },
    )
    session.conf.set("panelspark.result.dir", f"{scratch}/results")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="panelspark-case-")
