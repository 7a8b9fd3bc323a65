"""Shared Spark session and study fixtures for comparing jobs with reference implementations."""

from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from glycotrace.operators.lookups import BROADCAST_SETTING
from glycotrace.session import STARTUP_SETTINGS
from tests.made_up_study import write_study
from tests.support import StudyData, sample_folder, session_setting

SYNTHETIC = "made-up"
SAMPLE = "sf0.01"
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--study",
        action="append",
        help=f"a folder in TEST_DATA_DIR, or '{SYNTHETIC}' (the default); may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "study" in metafunc.fixturenames:
        study_names = metafunc.config.getoption("study") or [SYNTHETIC]
        metafunc.parametrize("study", study_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SETTINGS)
        # Tests run many short queries, so the JVM's optimising JIT is not worth its overhead.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        # A time zone with daylight saving exposes unintended conversions of wall-clock times.
        .config("spark.sql.session.timeZone", "America/New_York")
        # Keep the working directory off the workers' path, so UDFs must be serialised by value.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def unmerged_tasks(spark):
    """Disable AQE partition coalescing, which puts small inputs in one task regardless of key."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def no_broadcasts(spark, unmerged_tasks):
    with (
        session_setting(spark, BROADCAST_SETTING, "0"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(scope="session")
def made_up_study(tmp_path_factory) -> StudyData:
    return StudyData(write_study(tmp_path_factory.mktemp("study")))


@cache
def _load_sample_study(name: str) -> StudyData:
    return StudyData(sample_folder(name))


@pytest.fixture(scope="session")
def sample_study() -> StudyData:
    return _load_sample_study(SAMPLE)


@pytest.fixture(scope="session")
def study(request) -> StudyData:
    if request.param == SYNTHETIC:
        return request.getfixturevalue("made_up_study")
    return _load_sample_study(request.param)


@pytest.fixture(scope="session")
def shared_output(study, tmp_path_factory) -> Path:
    """Create one output folder per study so that model jobs can reuse each other's stages."""
    return tmp_path_factory.mktemp("output")
