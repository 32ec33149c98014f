import pytest

from polyloom.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Force multiple shuffle partitions, even for tiny tables, to exercise logic that spans partition boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
