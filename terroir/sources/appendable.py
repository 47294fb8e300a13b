"""Append-only Parquet and database tables, with idempotent loading."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.joins import filter_new_rows
from terroir.sources import folders
from terroir.sources.schemas import conform_to_schema, get_schema_ddl, empty_table
from terroir.sources.splits import SplitPlanner, can_split_by
from terroir.workspace import materialize, observe_metrics, scratch_scope

# Maximum number of keys for a point lookup. Above this, scanning the stored keys is cheaper.
MAX_LOOKUP_KEYS = 1000

# Spark pushes longer IN lists down to Parquet only as a min/max range.
_KEYS_PER_IN_LIST = 10
# A file is skipped only if its Bloom filter rules out every lookup key, so the false positive rate must be very low.
_BLOOM_FALSE_POSITIVES = 1e-7
_BLOOM_MOST_BYTES = 32 * 2**20
# The ranges are evaluated for every scanned row. This limit allows one range per French department.
_MOST_RANGES, _LONGEST_START = 128, 5
# Each partition costs a planning query. A few per connection are enough to balance the load.
_PARTITIONS_PER_CONNECTION = 4


class AppendableTable(Protocol):
    """Interface for an append-only target table."""

    def read(self) -> DataFrame:
        """Read all rows in the table."""

    def look_up(self, key: str, values: Sequence) -> DataFrame:
        """Return the rows whose `key` is in a small list of `values`."""

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the number written."""


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with an explicit schema. Reads return no rows until the first write.

    Each load is range-partitioned and sorted by `cluster_by`, so a filter on the leading column skips most files.
    List keys that are spread across all files, such as hashes, in `bloom_filters` instead: each file then gets a
    Bloom filter that can rule out values it does not contain.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
    rows_per_file: int = 1_000_000

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        if not folders.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def look_up(self, key: str, values: Sequence) -> DataFrame:
        """Return the rows whose `key` is in a small list of `values`, skipping row groups that cannot match."""
        # The full IN list is the fast row-level check; the short lists are pushed down to the Bloom filters.
        pushdown_filters = [
            F.col(key).isin(*batch) for batch in batched(values, _KEYS_PER_IN_LIST)
        ]
        return self.read().filter(F.col(key).isin(*values) & _any_of(pushdown_filters))

    def append(self, rows: DataFrame) -> int:
        """Append rows cast to the table schema, with nulls for missing columns, and return the number written.

        Clustering counts and samples `rows` before writing, so materialize them first if they are expensive to compute.
        """
        rows = conform_to_schema(rows, self.schema)
        expected_ndv = self.rows_per_file
        if self.cluster_by:
            sort_cols = [*self.partition_by, *self.cluster_by]
            expected_ndv = min(expected_ndv, rows.count() + 1)
            rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        rows, observation = observe_metrics(rows, count=F.count("*"))
        writer = rows.write.options(
            maxRecordsPerFile=self.rows_per_file, **self._bloom_options(expected_ndv)
        )
        writer.mode("append").partitionBy(*self.partition_by).parquet(self.path)
        return observation.get["count"]

    def _bloom_options(self, keys_per_file: int) -> dict[str, object]:
        col_options = {
            "parquet.bloom.filter.enabled": True,
            "parquet.bloom.filter.expected.ndv": keys_per_file,
            "parquet.bloom.filter.fpp": _BLOOM_FALSE_POSITIVES,
            "parquet.enable.dictionary": False,
        }
        options = {
            f"{name}#{column}": value
            for column in self.bloom_filters
            for name, value in col_options.items()
        }
        return {**options, "parquet.bloom.filter.max.bytes": _BLOOM_MOST_BYTES}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed over JDBC. For reads, `table` may be an aliased subquery.

    `options` are passed unchanged to Spark's JDBC source. Unless they set `partitionColumn` or `splits` provides
    partition predicates, reads are evenly range-partitioned by `split_by`, which defaults to all supported columns.
    Later columns are only used to split skewed values. The split columns should be indexed, and the database must
    support standard `OFFSET ... FETCH`. At most `connections` tasks read or write concurrently. The target partition
    size is `rows_per_task`, increased if there would be more than four partitions per connection.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    splits: Sequence[str] = ()
    split_by: Sequence[str] = ()
    rows_per_task: int = 250_000
    connections: int = 32

    def read(self) -> DataFrame:
        """Read the table with predicate pushdown and column pruning."""
        if "partitioncolumn" in map(str.lower, self.options):
            return self._scan(self.table)
        return self._scan(self.table, self.splits or self.planned_splits()).coalesce(
            self.connections
        )

    def planned_splits(self) -> list[str]:
        """Return predicates that partition the rows evenly, regardless of key distribution."""
        schema = self._scan(self.table).schema
        keys = [schema[name] for name in self.split_by] or list(
            filter(can_split_by, schema)
        )
        if self.rows_per_task < 1 or not all(map(can_split_by, keys)):
            raise ValueError(
                "a task reads a row or more, by columns of whole numbers, decimals, text or dates"
            )
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        row_count = int(
            self._ask(f"SELECT COUNT(*) AS stored_rows FROM {self.table}").collect()[0][
                0
            ]
        )
        rows_per_partition = max(
            self.rows_per_task,
            -(-row_count // (_PARTITIONS_PER_CONNECTION * self.connections)),
        )
        planner = SplitPlanner(
            self.table, rows_per_partition, self._ask, dialect.compileValue
        )
        return list(
            planner.conditions([dialect.quoteIdentifier(key.name) for key in keys])
        )

    def look_up(self, key: str, values: Sequence) -> DataFrame:
        """Return the rows whose `key` is in a small list of `values`, letting the database use its index."""
        return self._scan(self.table).filter(F.col(key).isin(*values))

    def append(self, rows: DataFrame) -> int:
        """Insert rows in one transaction per task and return the number written."""
        rows, observation = observe_metrics(
            rows.coalesce(self.connections), count=F.count("*")
        )
        rows.write.jdbc(
            self.url, self.table, mode="append", properties=dict(self.options)
        )
        return observation.get["count"]

    def _ask(self, query: str) -> DataFrame:
        return self._scan(f"({query}) probe")

    def _scan(self, relation: str, predicates: Sequence[str] = ()) -> DataFrame:
        # Without a fetch size, some JDBC drivers buffer a task's entire result set in memory.
        properties = {"fetchsize": "10000", **self.options}
        return self.spark.read.jdbc(
            self.url,
            relation,
            predicates=list(predicates) or None,
            properties=properties,
        )


def read_with_key_pushdown(
    table: AppendableTable, rows: DataFrame, key: str
) -> DataFrame:
    """Read `table` filtered to the `key` values in `rows`, or in full if there are more than `MAX_LOOKUP_KEYS` rows."""
    values = [row[0] for row in rows.select(key).take(MAX_LOOKUP_KEYS + 1)]
    return (
        table.read()
        if len(values) > MAX_LOOKUP_KEYS
        else table.look_up(key, sorted(set(values) - {None}))
    )


def build_range_predicate(
    rows: DataFrame, column: str, max_ranges: int = _MOST_RANGES
) -> Column:
    """Build a predicate covering all codes in a string column: up to `max_ranges` ranges, plus a null check if needed.

    Each range covers the values that share a prefix, using the longest prefix length that fits the limit. Hierarchical
    area codes therefore yield one range per commune for a small load, or one per department for a wider one.
    """
    values = materialize(rows.select(F.col(column).alias("value")).distinct())
    with_lengths = values.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(_LONGEST_START)))
    )
    ranges = with_lengths.groupBy("length", F.left("value", "length")).agg(
        F.min("value"), F.max("value")
    )
    ranges = ranges.toDF("length", "start", "low", "high")
    valid_lengths = (
        ranges.groupBy("length")
        .agg(F.count("low").alias("ranges"))
        .filter(F.col("ranges") <= max_ranges)
    )
    bounds = (
        ranges.filter(F.col("length") == valid_lengths.agg(F.max("length")).scalar())
        .select("low", "high")
        .collect()
    )
    return _any_of(
        [
            F.isnull(column) if low is None else F.col(column).between(low, high)
            for low, high in bounds
        ]
    )


@scratch_scope()
def append_missing(
    table: AppendableTable,
    rows: DataFrame,
    keys: Sequence[str],
    within: str | None = None,
) -> int:
    """Append the rows whose keys are not already in the table and return the number written.

    Existing keys are never updated, so a partially completed load is safe to retry. `rows` are evaluated several
    times, so materialize them first if they are expensive to compute.

    `within` optionally names a column that is functionally dependent on `keys`. If the table is clustered or indexed
    by that column, a load of any size scans only the ranges that contain its values.
    """
    existing_df = read_with_key_pushdown(table, rows, keys[0])
    if within:
        existing_df = existing_df.filter(build_range_predicate(rows, within))
    return table.append(materialize(filter_new_rows(existing_df, rows, keys)))


def set_aside(rows: DataFrame, quarantine_path: str, keys: Sequence[str]) -> int:
    """Append rejected rows to a Parquet quarantine directory, skipping existing keys so reruns are idempotent."""
    table = ParquetTable(rows.sparkSession, quarantine_path, get_schema_ddl(rows))
    return table.append(filter_new_rows(table.read(), rows, keys))


def _any_of(predicates: list[Column]) -> Column:
    """Combine predicates with OR, using a balanced tree to limit expression depth."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    return _any_of(predicates[::2]) | _any_of(predicates[1::2])
