from __future__ import annotations

import os

import pytest

from segmentry import create_session
from segmentry.operators import skew
from tests.support import made_up
from tests.support.brute_force import Tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample export for the scale factor in TEST_SCALE (default: sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Path to a synthetic export with edge-case rows. Set TEST_SEED to generate different data."""
    tables = made_up.make_messy_tables(int(os.environ.get("TEST_SEED", "1")))
    return made_up.write_export(spark, tmp_path_factory.mktemp("messy"), tables)


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def tables(data_dir) -> Tables:
    return Tables(data_dir)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing, and treat keys with a few dozen rows as skewed."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 25)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    """Run a test with both broadcast joins (the default) and salted joins (via ``nothing_is_small``)."""
    if request.param == "salted":
        request.getfixturevalue("nothing_is_small")
