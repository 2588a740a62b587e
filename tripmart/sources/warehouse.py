"""Versioned Parquet tables with crash-safe writes."""

from __future__ import annotations

import dataclasses
import json
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.functions.columns import is_any_of, quoted
from tripmart.operators.combine import semi_join_null_safe, without_key_in
from tripmart.sources.partitions import (
    Partition,
    create_zstd_writer,
    overwrite_partitions,
    collect_partitions,
)

# Maximum number of keys a merge broadcasts, which amounts to a few tens of MB.
_MAX_BROADCAST_KEYS = 250_000
# Coalesce merged output to about this many rows per task to avoid small files.
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class TableState:
    """Table metadata committed after each write.

    ``version`` is the current data directory, and ``pending`` is a staging directory of merged partitions
    not yet swapped in. Both are relative to the table directory, so the lake can be moved or copied.
    ``built_from`` is the input lineage supplied by the writer, which lets a restarted job skip completed work.
    """

    version: str
    schema: str
    partition_by: Sequence[str]
    built_from: Mapping[str, str] | None = None
    pending: str | None = None


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root`` and registered in the catalog under ``database``. Assumes one writer per table.

    ``saveAsTable`` in overwrite mode drops the old data before computing the new data. Instead, each
    version is written to its own directory, and the table is repointed once the write completes. The state
    stored alongside the data is the source of truth, and is used to repair missing or stale catalog entries.

    Rows are rebalanced into evenly sized files per partition, unless the caller sets ``arranged``.
    """

    spark: SparkSession
    root: str
    database: str

    def names(self) -> list[str]:
        """List the tables with at least one committed write."""
        return sorted(
            {
                path.partition("/")[0]
                for path in files.find(self.spark, self.root, "*/_state/*.json")
            }
        )

    def state(self, name: str) -> TableState | None:
        """Return a table's latest state, or None if it has no committed write."""
        state_files = self._records(name)
        if not state_files:
            return None
        return TableState(
            **json.loads(files.read_text(self.spark, self._path(name, state_files[-1])))
        )

    def built_from(self, name: str) -> Mapping[str, str]:
        """Return the lineage recorded by the last write, or an empty mapping if the table or lineage is missing."""
        state = self.state(name)
        return (state and state.built_from) or {}

    def is_built_from(self, name: str, inputs: Mapping[str, str]) -> bool:
        """Return whether the table exists and its last write recorded exactly these inputs."""
        state = self.state(name)
        return state is not None and state.built_from == inputs

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table, preserving the column order it was written with."""
        state = self._existing(name)
        return self._scan(self._path(name, state.version), state.schema)

    def location(self, name: str) -> str:
        """Return the path of a table's current version."""
        return self._path(name, self._existing(name).version)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        built_from: Mapping[str, str] | None = None,
        *,
        arranged: bool = False,
    ) -> DataFrame:
        """Create or replace a table and return its stored rows. Earlier versions stay on disk."""
        state = TableState(
            files.generate_unique_name(),
            rows.schema.toNullable().toDDL(),
            partition_by,
            built_from,
        )
        path = self._path(name, state.version)
        rows = rows if arranged else _rebalance_for_write(rows, partition_by)
        create_zstd_writer(rows).partitionBy(*partition_by).parquet(path)
        self._record(name, state)
        self.register(name, path, state.schema, partition_by)
        return self._scan(path, state.schema)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        expected: Iterable[Partition] = (),
        built_from: Mapping[str, str] | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the remaining ``expected`` partitions.

        Creates the table if it does not exist.
        """
        state = self.state(name)
        if state is None:
            self.replace(name, rows, partition_by, built_from, arranged=arranged)
            return
        if list(state.partition_by) != list(partition_by):
            raise ValueError(
                f"{name} is partitioned by {list(state.partition_by)}, not by {list(partition_by)}."
            )
        rows = rows if arranged else _rebalance_for_write(rows, partition_by)
        overwrite_partitions(
            rows, self._path(name, state.version), partition_by, expected
        )
        self.refresh(name)
        self._record(
            name, dataclasses.replace(state, built_from=built_from, pending=None)
        )

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
        agg_exprs: Sequence[Column] = (),
        built_from: Mapping[str, str] | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Upsert ``rows`` by ``key``, rewriting only the affected partitions.

        Incoming rows replace existing rows with the same key, or are aggregated with them if ``agg_exprs``
        is given. The key must determine the partition. All merged partitions are staged before any is
        swapped in, so the next merge can complete an interrupted one. A merge with the same
        ``built_from`` as the last write is treated as a replay and skipped.
        """
        state = self.state(name)
        if state is None:
            self.replace(name, rows, partition_by, built_from, arranged=arranged)
            return
        self._swap_in_pending(name, state)
        if built_from and built_from == state.built_from:
            return

        with files.work_folder(self.spark, f"{self.root}/{name}") as staging_dir:
            create_zstd_writer(rows).parquet(f"{staging_dir}/changes")
            changes_df = self._scan(f"{staging_dir}/changes", state.schema)
            if agg_exprs:
                affected_df = self.read(name).filter(
                    is_any_of(
                        partition_by, collect_partitions(changes_df, partition_by)
                    )
                )
                merged_df = _rebalance_for_write(
                    affected_df.unionByName(changes_df).groupBy(*key).agg(*agg_exprs),
                    partition_by,
                )
            else:
                merged_df = _upsert_affected_partitions(
                    self.read(name), changes_df, key, partition_by
                )
            create_zstd_writer(merged_df.sortWithinPartitions(*partition_by)).parquet(
                f"{staging_dir}/merged"
            )
            pending = f"{posixpath.basename(staging_dir)}/merged"
            state = dataclasses.replace(state, pending=pending, built_from=built_from)
            self._record(name, state)
            self._swap_in_pending(name, state)

    def register(
        self, name: str, path: str, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a Parquet directory as an external table. No data is copied or removed.

        An existing catalog entry is replaced only after partition discovery completes for the new location.
        """
        table = self.qualified(name)
        self._create_at(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}", self.root
        )
        object_type = self._replaceable_kind(table)
        if not object_type:
            self._create_external(table, path, schema, partition_by)
            return
        staging_table = self.qualified(files.generate_unique_name())
        self._create_external(staging_table, path, schema, partition_by)
        self.spark.sql(f"DROP {object_type} {table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")

    def register_view(self, name: str, query: str) -> None:
        """Create or replace a view over registered tables."""
        if self._replaceable_kind(self.qualified(name)) == "TABLE":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def register_all(self) -> None:
        """Register every stored table whose catalog entry is missing or stale, e.g. after an interrupted job."""
        for name in self.names():
            if not self._is_registered(name, self._existing(name)):
                self.refresh(name)

    def refresh(self, name: str) -> None:
        """Sync the catalog with a stored table's current version and partitions."""
        state = self._existing(name)
        if not self._is_registered(name, state):
            self.register(
                name, self._path(name, state.version), state.schema, state.partition_by
            )
        elif state.partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table through the catalog, as SQL users see it."""
        return self.spark.table(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def _swap_in_pending(self, name: str, state: TableState) -> None:
        if state.pending:
            pending_df = self._scan(self._path(name, state.pending), state.schema)
            pending_df = pending_df.coalesce(
                pending_df.count() // _MIN_ROWS_PER_TASK + 1
            )
            self.replace_partitions(
                name,
                pending_df,
                state.partition_by,
                built_from=state.built_from,
                arranged=True,
            )

    def _is_registered(self, name: str, state: TableState) -> bool:
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return False
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        ).first()
        return (
            posixpath.basename(json.loads(description).get("location", ""))
            == state.version
        )

    def _replaceable_kind(self, table: str) -> str | None:
        """Return ``TABLE`` or ``VIEW``, or None if the object does not exist. Raise for non-external tables."""
        if not self.spark.catalog.tableExists(table):
            return None
        table_type = self.spark.catalog.getTable(table).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{table} is not an external table, so replacing it could destroy data."
            )
        return "VIEW" if table_type == "VIEW" else "TABLE"

    def _create_external(
        self, table: str, path: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self._create_at(
            f"CREATE TABLE {table} ({schema}) USING parquet {partition_clause}", path
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def _create_at(self, statement: str, folder: str) -> None:
        # Qualify the path, because the catalog resolves relative paths against its own directory.
        self.spark.sql(
            f"{statement} LOCATION :folder",
            {"folder": files.qualify_path(self.spark, folder)},
        )

    def _existing(self, name: str) -> TableState:
        state = self.state(name)
        if state is None:
            raise FileNotFoundError(f"There is no table {name} under {self.root}.")
        return state

    def _path(self, name: str, relative_path: str) -> str:
        return f"{self.root}/{name}/{relative_path}"

    def _scan(self, path: str, schema: str) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return (
            self.spark.read.schema(schema).parquet(path).select(*map(quoted, columns))
        )

    def _record(self, name: str, state: TableState) -> None:
        state_files = self._records(name)
        commit_id = (
            int(state_files[-1].removeprefix("_state/").removesuffix(".json")) + 1
            if state_files
            else 1
        )
        path = self._path(name, f"_state/{commit_id:010d}.json")
        files.write_text_atomically(
            self.spark, path, json.dumps(dataclasses.asdict(state))
        )

    def _records(self, name: str) -> list[str]:
        return files.find(self.spark, f"{self.root}/{name}", "_state/*.json")


def _upsert_affected_partitions(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Return the full post-upsert contents of the partitions that ``changes_df`` may modify.

    Deliveries are skewed: most rows land in a few partitions and the rest are spread over many. Keys for the
    partitions with the fewest changes are broadcast to avoid shuffling those partitions, which are
    skipped entirely if their incoming rows are identical to the existing ones.
    """

    def filter_partitions(
        rows: DataFrame, partitions: Iterable[Partition]
    ) -> DataFrame:
        return rows.filter(is_any_of(partition_by, partitions))

    change_counts = sorted(
        changes_df.groupBy(*partition_by).count().collect(), key=lambda row: row[-1]
    )
    num_broadcast = sum(
        total <= _MAX_BROADCAST_KEYS
        for total in accumulate(row[-1] for row in change_counts)
    )
    broadcast_partitions = [row[:-1] for row in change_counts[:num_broadcast]]
    shuffled_partitions = [row[:-1] for row in change_counts[num_broadcast:]]
    broadcast_changes_df = filter_partitions(changes_df, broadcast_partitions)
    broadcast_keys_df = F.broadcast(broadcast_changes_df.select(*key))
    changed_partitions = collect_partitions(
        _symmetric_difference(
            semi_join_null_safe(
                filter_partitions(target_df, broadcast_partitions),
                broadcast_keys_df,
                key,
            ),
            broadcast_changes_df,
        ),
        partition_by,
    )

    upserts_df = changes_df.filter(
        ~is_any_of(partition_by, set(broadcast_partitions) - set(changed_partitions))
    )
    shuffled_df = without_key_in(
        filter_partitions(target_df, shuffled_partitions), changes_df, key
    ).unionByName(upserts_df)
    return without_key_in(
        filter_partitions(target_df, changed_partitions), broadcast_keys_df, key
    ).unionByName(_rebalance_for_write(shuffled_df, partition_by))


def _symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between ``old`` and ``new``."""
    row_string = F.struct(*map(quoted, old.columns)).cast(
        "string"
    )  # The string form distinguishes -0.0 from 0.0.
    combined_df = old.withColumn("_side", F.lit(-1)).unionByName(
        new.withColumn("_side", F.lit(1))
    )
    return (
        combined_df.groupBy(*map(quoted, old.columns), row_string)
        .agg(F.sum("_side").alias("_surplus"))
        .filter("_surplus != 0")
    )


def _rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions are written as one file each and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows
