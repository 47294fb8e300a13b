"""A sorted, range-partitioned Parquet table with a small catalogue for partition pruning.

Partitioning by a column creates a directory for every value, however rare, and just one for a value that makes up a
third of the table. Here, each partition (`shelf`) is instead an equal-sized range of the sorted rows, so rare values
share a partition and frequent values span several. The catalogue holds the partition metadata that readers filter on.

Each publish writes a new version directory, committed by a marker file. Readers of earlier versions are unaffected.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.sources import folders
from terroir.sources.schemas import get_schema_ddl, empty_table

_MIN_PARTITIONS = 16


@dataclass(frozen=True)
class ShelvedTable:
    """A versioned, range-partitioned Parquet table stored under `root`."""

    spark: SparkSession
    root: str
    rows_per_shelf: int = 2_000_000

    def publish(
        self,
        df: DataFrame,
        sort_cols: Sequence[str],
        build_catalogue: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Publish `df` as a new table version. `build_catalogue` receives the written rows with their `shelf` column."""
        version = f"{len(self._editions()) + 1:09d}-{uuid.uuid4().hex[:8]}"
        num_partitions = max(_MIN_PARTITIONS, -(-df.count() // self.rows_per_shelf))
        # Salt with the input partition ID so that even identical rows can span several output partitions.
        salted_df = df.withColumn("shelf", F.spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(
            num_partitions, *sort_cols, F.xxhash64(*df.columns, "shelf")
        )
        sorted_df = partitioned_df.withColumn(
            "shelf", F.spark_partition_id()
        ).sortWithinPartitions("shelf", *sort_cols)
        sorted_df.write.partitionBy("shelf").parquet(f"{self.root}/{version}/rows")
        folders.write_text(
            self.spark, f"{self.root}/{version}/schema", get_schema_ddl(sorted_df)
        )
        build_catalogue(self._scan(version, [""])).write.parquet(
            f"{self.root}/{version}/catalogue"
        )
        folders.create_marker(self.spark, f"{self.root}/_published/{version}")

    def catalogue(self) -> DataFrame:
        """Read the partition catalogue of the latest version."""
        return self._catalogue(self._latest())

    def rows(self) -> DataFrame:
        """Read all rows with their `shelf` column. Joining to a filtered catalogue enables partition pruning."""
        return self._scan(self._latest(), [""])

    def shelves_where(self, predicate: Column) -> DataFrame:
        """Read the partitions with a catalogue entry matching `predicate`, without listing any other directories."""
        version = self._latest()
        matching_partitions = (
            self._catalogue(version)
            .filter(predicate)
            .select("shelf")
            .distinct()
            .collect()
        )
        return self._scan(
            version, [f"shelf={row.shelf}" for row in matching_partitions]
        ).drop("shelf")

    def _editions(self) -> list[str]:
        return folders.list_folder(self.spark, f"{self.root}/_published")

    def _latest(self) -> str:
        if not (versions := self._editions()):
            raise FileNotFoundError(f"nothing is published under {self.root}")
        return versions[-1]

    def _catalogue(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{version}/catalogue")

    def _scan(self, version: str, subdirs: list[str]) -> DataFrame:
        schema = folders.read_text(self.spark, f"{self.root}/{version}/schema")
        base = f"{self.root}/{version}/rows"
        if not subdirs:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*(f"{base}/{name}" for name in subdirs))
        )
