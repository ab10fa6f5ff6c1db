import os

import pytest

from barsieve.runtime import get_session, create_small_df
from tests.made_up_market import MarketGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a DST time zone; results must not depend on the zone."""
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market(tmp_path_factory):
    """Generate the synthetic market tables and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("market"))
    MarketGenerator(seed=1).write(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
