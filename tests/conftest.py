import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spotrisk.models.classifier import SpikeModel
from spotrisk.models.feature_sets import LIVE
from spotrisk.models.store import ModelStore
from spotrisk.models.training import Trainer
from spotrisk.plans.features import feature_view
from spotrisk.session import build_session, staged
from tests import awkward_tables
from tests.plans import LARGE_DATA_SETTINGS
from tests.scores import SMALL_LEARNER
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Australia/Melbourne",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    for key, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def trainer(spark: SparkSession, medium_dir: str) -> Trainer:
    return Trainer(
        staged(feature_view(spark, medium_dir)),
        ModelStore.under(spark, None),
        SMALL_LEARNER,
    )


@pytest.fixture(scope="session")
def live_model(trainer: Trainer) -> SpikeModel:
    return trainer.model(LIVE)
