from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quayload import Table
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def table(tmp_path) -> Table:
    """Return a table that has not been created yet."""
    return Table(str(tmp_path / "table"))


@pytest.fixture
def odd_zone(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone with a half-hour UTC offset and a DST transition in March."""
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")
