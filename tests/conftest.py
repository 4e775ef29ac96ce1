import os
import tempfile

import pytest

from roadflow.session import build_session
from sample import READ_SCHEMA, SECTION_SCHEMA, read_rows, section_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="roadflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sample_reads(spark):
    return spark.createDataFrame(read_rows(), READ_SCHEMA)


@pytest.fixture(scope="session")
def sample_sections(spark):
    return spark.createDataFrame(section_rows(), SECTION_SCHEMA)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="roadflow-test-")
