import os
import shutil
from pathlib import Path

import pytest

from tests.extracts import write_extract
from tests.messy_hospital import generate_messy_hospital
from wardlake.functions.dates import NOW_ENV_VAR
from wardlake.plans.load import load_valid_rows
from wardlake.session import build_session, session_settings
from wardlake.sources import Database


@pytest.fixture(scope="session", autouse=True)
def fixed_present():
    """Freeze the current time at the snapshot time of the test extracts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(NOW_ENV_VAR, "2025-07-01 12:00")
        yield


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "wardlake-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so keep buffers and UI history small.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            # DST and a half-hour offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic extract of about 10,000 appointments."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Path to a small extract with many nulls, ties, duplicates and constraint violations."""
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_messy_hospital(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir(sample_dir) -> str:
    """Path to a realistic extract of about 1,000 appointments."""
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def loaded_dir(spark, small_dir, tmp_path_factory) -> str:
    """Path to a shared database of the small extract's valid rows. Tests must not modify it."""
    return load_valid_rows(
        spark, small_dir, str(tmp_path_factory.mktemp("loaded"))
    ).folder


@pytest.fixture
def loaded(spark, loaded_dir, tmp_path) -> Database:
    """A writable per-test copy of the ``loaded_dir`` database."""
    return Database(spark, shutil.copytree(loaded_dir, tmp_path / "loaded"))


@pytest.fixture
def extract(tmp_path_factory):
    """Factory that writes rows as an extract and returns its path; omitted files are empty."""
    return lambda **files: write_extract(tmp_path_factory.mktemp("extract"), **files)


@pytest.fixture
def out(tmp_path) -> str:
    """Path to a job output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Make a few rows take the paths that large inputs take: sliced groups, shuffled joins."""
    monkeypatch.setattr("wardlake.operators.ordered.SMALL_INPUT_ROWS", 0)
    monkeypatch.setattr("wardlake.operators.graph.MAX_BROADCAST_SCORES", 0)
    monkeypatch.setattr("wardlake.sources.extract.MAX_BROADCAST_CATALOG_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def with_bitmaps(spark, monkeypatch):
    """Force bitmap key sets regardless of table size, and allow only explicit broadcast joins."""
    monkeypatch.setattr("wardlake.operators.key_sets.SMALL_INPUT_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
