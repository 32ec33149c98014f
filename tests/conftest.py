import pytest

from polyloom.session import build_session, session_settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_dir, write_all_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, so codegen and building plan descriptions dominate the runtime.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_all_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_all_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return data_dir("sf0.01") if request.param == "sample" else odd_dir


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table query plans: disable broadcast joins and partition coalescing, and lower skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with session_settings(spark, settings):
        yield
