from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import get_test_data_dir

# Each example runs a Spark job over many values, so a few deterministic examples are enough.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[*HealthCheck],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "shelfcast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    tables_dir: Path = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", params=["given", "odd"])
def input_dir(request, odd_dir) -> str:
    """Return the directory of the smallest provided dataset or the generated edge-case tables."""
    return odd_dir if request.param == "odd" else get_test_data_dir("sf0.001")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-table code paths on small tables: no broadcast joins, multiple partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    monkeypatch.setattr("shelfcast.operators.lookups.MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr("shelfcast.operators.medians.MAX_SORTED_GROUP_ROWS", 3)
    monkeypatch.setattr("shelfcast.operators.grid.FEW_SHOPS", 2)
    monkeypatch.setattr("shelfcast.models.tasks.FAN_IN", 2)
