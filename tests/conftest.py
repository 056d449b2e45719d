import os

import pytest

from formcast.operators.ordered import MIN_SLICE_SETTING
from formcast.session import get_session
from formcast.sources.folder import Folder
from tests import messy
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset: one division of four teams."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Path to a sample dataset with several divisions."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(sample_dir, tmp_path_factory) -> str:
    """Path to the smallest sample with added nulls, malformed text, duplicates and player skew."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables(sample_dir))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def small_slices(spark):
    """Lower the minimum slice size so that large groups are split even in tiny tables."""
    with settings(spark, {MIN_SLICE_SETTING: "1"}):
        yield
