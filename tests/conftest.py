import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortwatch import get_session, limits
from cohortwatch.sources.store import Store
from tests.inventing import EdgeCaseTrialGenerator, write_tables

# These settings make a few dozen rows exercise the code paths meant for very large data.
TIGHT_LIMITS = {
    limits.MAX_GROUP_ROWS.setting: "10",
    limits.MAX_BROADCAST_BYTES.setting: "-1",
    limits.MAX_COHORT_COLUMNS.setting: "2",
    limits.MAX_TILE_MEMBERS.setting: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tight_limits(configure) -> None:
    configure(TIGHT_LIMITS)


@pytest.fixture(params=["usual limits", "tight limits"])
def either_route(request, configure) -> None:
    configure(TIGHT_LIMITS if request.param == "tight limits" else {})


@pytest.fixture
def rows_read(spark):
    """Return a function that reports the input record count of each stage run since its previous call."""
    sc = spark.sparkContext._jsc.sc()
    next_stage_id = sc.dagScheduler().nextStageId()

    def get_input_counts() -> list[int]:
        nonlocal next_stage_id
        sc.listenerBus().waitUntilEmpty()
        first_stage_id, next_stage_id = next_stage_id, sc.dagScheduler().nextStageId()
        stage_ids = (
            i
            for i in range(first_stage_id, next_stage_id)
            if sc.statusTracker().getStageInfo(i).isDefined()
        )
        return [
            sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        ]

    return get_input_counts


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseTrialGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
