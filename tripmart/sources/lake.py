"""The data lake directory layout shared by all jobs."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripmart import files
from tripmart.runtime import get_checkpoint_dir
from tripmart.services import Service
from tripmart.sources.fingerprints import compute_path_fingerprint
from tripmart.sources.monthly import MonthlyStore
from tripmart.sources.warehouse import Warehouse

ZONE_DATASET = "taxi_zone"
MERGED_ZONES = "zones_merged"


@dataclass(frozen=True)
class DataLake:
    """A data lake with three layers under one root: ``raw`` (as delivered), ``conformed`` (unified schema) and ``tables``."""

    spark: SparkSession
    root: str
    database: str = "tripmart"

    @classmethod
    def scratch(cls, spark: SparkSession) -> DataLake:
        """Create an empty lake with its own database in the checkpoint directory. It lasts until the application ends."""
        root = files.create_session_temp_folder(spark, get_checkpoint_dir(spark))
        return cls(spark, root, posixpath.basename(root))

    def raw(self, service: Service) -> MonthlyStore:
        """Return a service's raw monthly store, which preserves source values and types."""
        return MonthlyStore(self.spark, f"{self.root}/raw/{service.dataset}")

    def conformed(self, service: Service) -> MonthlyStore:
        """Return a service's conformed monthly store."""
        return MonthlyStore(self.spark, f"{self.root}/conformed/{service.dataset}")

    @property
    def raw_zones(self) -> str:
        """The directory containing the zone lookup CSV."""
        return f"{self.root}/raw/{ZONE_DATASET}"

    @property
    def zone_editions(self) -> str:
        """The directory containing dated editions of the zone lookup."""
        return f"{self.root}/raw/{ZONE_DATASET}_editions"

    @property
    def conformed_zones(self) -> str:
        """The directory containing the conformed zone lookup."""
        return f"{self.root}/conformed/{ZONE_DATASET}"

    @property
    def warehouse(self) -> Warehouse:
        """The production warehouse."""
        return Warehouse(self.spark, f"{self.root}/tables", self.database)

    def tables_of(self, target: str) -> Warehouse:
        """Return the ``prod`` or ``dev`` warehouse. Each has its own directory and database."""
        dev_warehouse = Warehouse(
            self.spark, f"{self.root}/tables_dev", f"{self.database}_dev"
        )
        return {"prod": self.warehouse, "dev": dev_warehouse}[target]

    def lookup_note(self) -> dict[str, str]:
        """Return the conformed lookup's fingerprint as lineage metadata for the merged zones table."""
        return {
            ZONE_DATASET: compute_path_fingerprint(self.spark, self.conformed_zones)
        }

    def zones_in_use(self) -> str:
        """Return the zone path all jobs read: the merged table if up to date, otherwise the conformed lookup."""
        merged_state = self.warehouse.state(MERGED_ZONES)
        is_current = merged_state and merged_state.built_from == self.lookup_note()
        return (
            self.warehouse.location(MERGED_ZONES)
            if is_current
            else self.conformed_zones
        )
