"""A versioned Parquet table that supports upserts by key using immutable files.

Plain Parquet has no merge operation, and overwriting a directory loses data if the job fails midway. Each write
therefore goes to a new directory and is committed by an empty marker file of the same name in `_published`. A directory
holds either a snapshot of some or all partitions or, to keep small updates cheap, a delta of changed rows. Partitions
are compacted independently once they have enough deltas, so updates to one never force a rewrite of another.

Concurrent writers are not supported. Files are never deleted: data not referenced by `layout` is no longer read and
can be expired by the storage owner.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.joins import Merge, join_lookup, replace_by_key
from terroir.operators.ordering import first_per_group
from terroir.sources import folders
from terroir.sources.schemas import conform_to_schema, empty_table
from terroir.workspace import materialize_with_metrics, scratch_scope

_SNAPSHOT, _CHANGES = "snapshot", "changes"

# Maps each partition, such as `idx=a`, to its snapshot directory followed by its delta directories.
Layout = dict[str, list[str]]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored under `root`. Reads use `seed` until the first commit; `seed` is never modified.

    `partition_by` must be a subset of `keys`, so rows never move between partitions. If `job` is set, it is appended
    to the name of each version written by this instance.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    seed: DataFrame | None = None
    changes_per_snapshot: int = 16
    job: str = ""

    def __post_init__(self) -> None:
        if not set(self.partition_by) <= set(self.keys):
            raise ValueError(
                f"the partition columns {self.partition_by} must be among the keys {self.keys}"
            )

    def versions(self) -> list[str]:
        """Return the published version names, oldest first."""
        return folders.list_folder(self.spark, f"{self.root}/_published")

    def layout(self) -> Layout:
        """Return the current data directories by partition. An unpartitioned table has one entry with an empty key."""
        versions = self.versions()
        return (
            json.loads(
                folders.read_text(self.spark, f"{self.root}/_layouts/{versions[-1]}")
            )
            if versions
            else {}
        )

    def read(self) -> DataFrame:
        """Read the current version. The result remains valid after later versions are published."""
        if self.seed is not None and not self.versions():
            return conform_to_schema(self.seed, self.schema)
        return self._rows(self.layout())

    def publish(self, df: DataFrame, receipts: DataFrame | None = None) -> None:
        """Replace the table contents with `df`, committing `receipts` atomically with the data."""
        version, snapshot_layout = self._write(df, _SNAPSHOT)
        self._commit(version, snapshot_layout, receipts)

    def upsert(self, df: DataFrame, receipts: DataFrame | None = None) -> None:
        """Insert or replace entire rows by key. Keys must be unique in `df`. This operation is idempotent."""
        if not self.versions():
            self.publish(replace_by_key(self.read(), df, self.keys), receipts)
            return
        (version, delta_layout), layout = self._write(df, _CHANGES), self.layout()
        layout |= {
            partition: [*layout.get(partition, ()), version]
            for partition in delta_layout
        }
        if to_compact := _get_partitions_over_delta_limit(
            self.changes_per_snapshot, layout
        ):
            version, compacted_layout = self._write(self._rows(to_compact), _SNAPSHOT)
            layout |= compacted_layout
        self._commit(version, layout, receipts)

    @scratch_scope()
    def patch(self, updates: DataFrame, merge: Merge) -> None:
        """Apply partial row updates using `merge`, either `update_columns` or `upsert_columns`.

        Only the affected partitions are read.
        """
        if not self.versions():
            self.publish(merge(self.read(), updates, self.keys))
            return
        existing = self.read()
        if self.partition_by:
            partition_col = F.col(self.partition_by[0])
            updates, metrics = materialize_with_metrics(
                updates,
                touched=F.collect_set(partition_col),
                nulls=F.count_if(partition_col.isNull()),
            )
            existing = existing.filter(
                partition_col.isin(*metrics["touched"])
                | (partition_col.isNull() & F.lit(metrics["nulls"] > 0))
            )
        self.upsert(
            merge(
                join_lookup(existing, updates, self.keys, "left_semi"),
                updates,
                self.keys,
            )
        )

    def compact(self) -> list[str]:
        """Compact all deltas into snapshots, e.g. before a read-heavy workload. Return the rewritten partitions."""
        layout = self.layout()
        if to_compact := _get_partitions_over_delta_limit(0, layout):
            version, compacted_layout = self._write(self._rows(to_compact), _SNAPSHOT)
            self._commit(version, layout | compacted_layout)
        return sorted(to_compact)

    def receipts(self, schema: str) -> DataFrame:
        """Read the receipts of all published versions, which jobs use to track processed input.

        Receipts are partitioned like the table if they include its partition columns.
        """
        published = {f"version={version}" for version in self.versions()}
        base_path = f"{self.root}/_receipts"
        paths = [
            f"{base_path}/{name}"
            for name in folders.list_folder(self.spark, base_path)
            if name in published
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .drop("version")
        )

    def _rows(self, layout: Layout) -> DataFrame:
        """Read the rows in `layout`. Only partitions with deltas are joined, so the rest avoid a shuffle."""
        with_deltas = _get_partitions_over_delta_limit(0, layout)
        dfs = self._scans(
            {
                partition: dirs
                for partition, dirs in layout.items()
                if partition not in with_deltas
            }
        )
        if with_deltas:
            dfs.append(self._merged(with_deltas))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_table(self.spark, self.schema)
        )

    def _merged(self, layout: Layout) -> DataFrame:
        snapshot = reduce(
            DataFrame.union,
            self._scans({partition: dirs[:1] for partition, dirs in layout.items()}),
        )
        deltas = self._scans(
            {partition: dirs[1:] for partition, dirs in layout.items()}
        )
        history = reduce(
            DataFrame.union,
            (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(deltas)),
        )
        latest = first_per_group(history, self.keys, ["_age"]).drop("_age")
        return replace_by_key(snapshot, latest, self.keys).select(*snapshot.columns)

    def _scans(self, layout: Layout) -> list[DataFrame]:
        """Return one DataFrame per version directory, oldest first, limited to the partitions in `layout`."""

        def read_version(version: str) -> DataFrame:
            base_path = f"{self.root}/{version}"
            paths = [
                f"{base_path}/{partition}"
                for partition, dirs in layout.items()
                if version in dirs
            ]
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            # Spark writes empty partition values as null. String partition columns are never null, so restore them.
            return conform_to_schema(
                df.fillna("", list(self.partition_by)), self.schema
            )

        return [
            read_version(version) for version in sorted(set().union(*layout.values()))
        ]

    def _write(self, df: DataFrame, kind: str) -> tuple[str, Layout]:
        """Write `df` to a new, uncommitted version directory and return its name and layout."""
        version = f"{len(self.versions()) + 1:09d}-{kind}-{uuid.uuid4().hex[:8]}-{self.job}".rstrip(
            "-"
        )
        path = f"{self.root}/{version}"
        conform_to_schema(df, self.schema).write.partitionBy(
            *self.partition_by
        ).parquet(path)
        if not self.partition_by:
            return version, {"": [version]}
        return version, {
            entry: [version]
            for entry in folders.list_folder(self.spark, path)
            if "=" in entry
        }

    def _commit(
        self, version: str, layout: Layout, receipts: DataFrame | None = None
    ) -> None:
        if receipts is not None:
            partition_cols = [
                column for column in self.partition_by if column in receipts.columns
            ]
            receipts.write.partitionBy(*partition_cols).parquet(
                f"{self.root}/_receipts/version={version}"
            )
        folders.write_text(
            self.spark, f"{self.root}/_layouts/{version}", json.dumps(layout)
        )
        folders.create_marker(self.spark, f"{self.root}/_published/{version}")


def _get_partitions_over_delta_limit(limit: int, layout: Layout) -> Layout:
    return {
        partition: dirs for partition, dirs in layout.items() if len(dirs) - 1 > limit
    }
