"""An LSM-style index of line hashes, persisted on shared storage as levels of sorted runs.

A run is a Parquet table, bucketed and sorted by `line_hash`, so sort-merge joins never shuffle it. Each batch adds
a run to level 0. When a level has `fan_in` runs they are compacted into one run at the next level, which keeps the
number of runs logarithmic in the number of batches. Run names include the id of the write attempt, and runs become
visible only once that attempt has a commit marker.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.sources import folders
from terroir.sources.schemas import empty_table
from terroir.workspace import materialize

_ENTRY_SCHEMA = "line_hash binary, documents bigint, owner bigint"
_RUN_NAME = re.compile(
    r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-(?P<attempt>\w+)"
)


@dataclass(frozen=True)
class IndexRun:
    """Metadata for a sorted run covering batches `first` through `last`."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:06}-{self.last:06}-level-{self.level}-buckets-{self.buckets}"


class LineIndex:
    """Maps each line hash to its document count (`documents`) and the document that retains the line (`owner`).

    The owner is the largest id containing the line in the first batch where it occurs. Later jobs can reopen the
    index, but concurrent writers are not supported. Uncommitted runs are ignored, as are runs superseded by
    compaction, which stay in the folder until you remove them. For a new index, `buckets` defaults to the number of
    shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._folder = folders.qualify_path(spark, folder)
        self._fan_in = fan_in
        self._paths = self._live_runs()
        existing_buckets = next((run.buckets for run in self.runs), None)
        self._buckets = (
            existing_buckets
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    @property
    def runs(self) -> list[IndexRun]:
        """The live runs, oldest first."""
        return list(self._paths)

    def add(self, *batches: DataFrame, delivery: str = "") -> None:
        """Atomically add batches of (`line_hash`, `doc_id`) rows.

        All rows of a document must be in the same batch. A named `delivery` that is already committed is skipped.
        """
        if delivery and delivery in self._published().values():
            return
        attempt_id = uuid.uuid4().hex
        try:
            for occurrences in batches:
                self._add_run(occurrences, attempt_id)
                self._compact(attempt_id)
            folders.create_marker(
                self._spark,
                f"{self._folder}/_published/{attempt_id}-{quote(delivery, safe='')}",
            )
        finally:
            self._paths = self._live_runs()

    def entries(self, lines: DataFrame | None = None) -> DataFrame:
        """Return `line_hash`, `documents` and `owner` for each indexed line, optionally limited to those in `lines`.

        `lines` is semi-joined with each bucketed run first, so only matching entries are shuffled.
        """
        if not self.runs:
            return empty_table(self._spark, _ENTRY_SCHEMA)
        if lines is None:
            return self._merged(self._files(self.runs))
        lookup_keys = (
            lines.select("line_hash")
            .distinct()
            .repartition(self._buckets, "line_hash")
            .hint("merge")
        )
        filtered_runs = (
            self._read(run).join(lookup_keys, "line_hash", "left_semi")
            for run in self.runs
        )
        return self._merged(materialize(reduce(DataFrame.union, filtered_runs)))

    def _add_run(self, occurrences: DataFrame, attempt_id: str) -> None:
        line_docs = occurrences.select(
            "line_hash", F.col("doc_id").cast("long")
        ).distinct()
        line_stats = line_docs.groupBy("line_hash").agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("owner")
        )
        line_stats = new_lines = line_stats.repartition(self._buckets, "line_hash")
        for run in self.runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        # Only new lines are assigned an owner. Lines already in the index just add to their document count.
        entries = line_stats.drop("owner").join(
            new_lines.drop("documents").hint("merge"), "line_hash", "left"
        )
        batch_id = self.runs[-1].last + 1 if self.runs else 0
        self._write(
            entries if self.runs else line_stats,
            IndexRun(batch_id, batch_id, 0, self._buckets),
            attempt_id,
        )

    def _compact(self, attempt_id: str) -> None:
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self._fan_in
        ):
            compacted_run = IndexRun(
                level_runs[0].first,
                level_runs[-1].last,
                level_runs[0].level + 1,
                self._buckets,
            )
            self._write(
                self._merged(self._files(level_runs)), compacted_run, attempt_id
            )
            for run in level_runs:
                del self._paths[run]

    def _files(self, runs: list[IndexRun]) -> DataFrame:
        """Read runs as plain Parquet files.

        Spark 4.1 treats a union of bucketed tables as bucketed even when it does not use bucketed scans.
        """
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(self._paths[run] for run in runs)
        )

    def _merged(self, entries: DataFrame) -> DataFrame:
        entries = entries.repartition(self._buckets, "line_hash")
        return entries.groupBy("line_hash").agg(
            F.sum("documents").alias("documents"), F.max("owner").alias("owner")
        )

    def _write(self, entries: DataFrame, run: IndexRun, attempt_id: str) -> None:
        table = _generate_table_name()
        path = f"{self._folder}/{run.name}-{attempt_id}"
        writer = (
            entries.write.format("parquet")
            .bucketBy(run.buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.option("path", path).saveAsTable(table)
        self._spark.sql(f"DROP TABLE {table}")
        self._paths[run] = path

    def _read(self, run: IndexRun) -> DataFrame:
        """Read a run as a bucketed table.

        Spark gets bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        table = _generate_table_name()
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        path = self._paths[run].replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet {bucket_spec} LOCATION '{path}'"
        )
        entries = self._spark.table(table).select("line_hash", "documents", "owner")
        self._spark.sql(f"DROP TABLE {table}")
        return entries

    def _published(self) -> dict[str, str]:
        """Map each committed attempt id to its delivery name."""
        markers = (
            name.split("-", 1)
            for name in folders.list_folder(self._spark, f"{self._folder}/_published")
        )
        return {attempt_id: unquote(delivery) for attempt_id, delivery in markers}

    def _live_runs(self) -> dict[IndexRun, str]:
        committed_attempts = self._published()
        committed_runs = {
            IndexRun(*map(int, match.groups()[:-1])): f"{self._folder}/{name}"
            for name in folders.list_folder(self._spark, self._folder)
            if (match := _RUN_NAME.fullmatch(name))
            and match["attempt"] in committed_attempts
        }
        live_runs, last_batch_id = {}, -1
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if run.first > last_batch_id:
                live_runs[run], last_batch_id = committed_runs[run], run.last
        return live_runs


def _generate_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
