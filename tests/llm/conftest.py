"""Spark configuration for the text operator tests."""

import pytest

from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    """Yield the shared session with few shuffle partitions and no auto-broadcast, which only small tables would get."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield spark
