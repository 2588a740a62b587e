"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tripmart.files import generate_unique_name
from tripmart.runtime import create_spark_session
from tripmart.sources.lake import DataLake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests run many small plans once each, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_spark_session("local[*]", spark_conf)
    yield session
    session.stop()


class DeliveryFolders(dict):
    """Map delivery names to folders. Tests that request sample data are skipped if ``TEST_DATA_DIR`` is unset."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(
                "TEST_DATA_DIR does not name the folder of the sample deliveries."
            )
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"small": "sf0.001", "medium": "sf0.01"}[name],
            )
        )


@pytest.fixture(scope="session")
def deliveries(tmp_path_factory: pytest.TempPathFactory) -> DeliveryFolders:
    """Return the delivery folders: ``small`` and ``medium`` (sample data), ``odd`` (edge cases) and ``empty``."""
    return DeliveryFolders(
        odd=made_up.write_delivery(
            tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
        ),
        empty=made_up.write_delivery(tmp_path_factory.mktemp("empty"), taxi_zones=[]),
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> DataLake:
    """Return an empty data lake."""
    return DataLake(spark, str(tmp_path / "lake"), generate_unique_name())
