import os
from functools import cache
from pathlib import Path

import pytest

from airloom.plans import panel
from airloom.plans.linear_forecasts import TrainTestFeatures
from airloom.session import create_local_session
from tests.support import write_perturbed_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(cores=8)
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    # Use a time zone far from UTC and small Arrow batches to expose code that depends on either setting.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def shared_stages():
    """Cache the materialized stages that many jobs share, so they are built once per data directory."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(panel, "load_attributes", cache(panel.load_attributes))
        patch.setattr(TrainTestFeatures, "load", cache(TrainTestFeatures.load))
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Return a directory of reordered copies of the test tables, with extra nulls and duplicate rows."""
    return write_perturbed_copy(data_dir, tmp_path_factory.mktemp("rough"))
