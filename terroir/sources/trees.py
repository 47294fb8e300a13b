"""Read a directory tree as a DataFrame of objects.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and hold the entire listing on
the driver. This module distributes the listing across tasks, one job per level, and reads the files in separate tasks.

Listing a single directory cannot be parallelized. A flat bucket with many millions of objects is therefore never
listed; it is read from an inventory, the table of keys that object stores and crawlers maintain.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.evaluation import ALREADY_REPARTITIONED
from terroir.sources import folders
from terroir.workspace import materialize_with_metrics

INVENTORY_SCHEMA = "object_key string, bytes bigint, saved_at timestamp"

_ENTRY_SCHEMA = "path string, is_folder boolean, bytes bigint, saved_at timestamp"
_ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "bytes": pa.int64(),
        "saved_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRIES_PER_BATCH, _FILES_PER_BATCH = 10_000, 64
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 128 * 2**20


def read_tree(
    spark: SparkSession, root: str, suffix: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Read every file under `root` as (`object_key`, `body`, `saved_at`), keyed by its relative path.

    Only files whose name ends in `suffix` are opened, once per evaluation of the result. Other files and unreadable
    files get a null body. The job fails if a directory cannot be listed.

    If an `inventory` with `INVENTORY_SCHEMA` is given, it supplies the file list. Keys are deduplicated, keeping the
    latest timestamp, and null keys are dropped. Sizes are used only to balance tasks and may be null. Raises
    ValueError if a key points outside `root`.
    """
    root = folders.qualify_path(spark, root)
    files, num_tasks = (
        _list_tree_files(spark, root)
        if inventory is None
        else _list_inventory_files(inventory)
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = folders.resolve_arrow_path(root)
        for batch in batches:
            for chunk in (
                batch.slice(offset, _FILES_PER_BATCH)
                for offset in range(0, len(batch), _FILES_PER_BATCH)
            ):
                keys = chunk["object_key"].to_pylist()
                bodies = [
                    (
                        _content(filesystem, f"{root_path}/{key}")
                        if key.endswith(suffix)
                        else None
                    )
                    for key in keys
                ]
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    repartitioned = files.select(
        F.col("path").alias("object_key"), "saved_at"
    ).repartition(num_tasks, "object_key")
    objects = repartitioned.mapInArrow(
        read_files, "object_key string, saved_at timestamp, body binary"
    )
    return objects.withMetadata("saved_at", ALREADY_REPARTITIONED)


def _list_inventory_files(inventory: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated files in an inventory and the number of tasks to read them with."""
    grouped = inventory.filter("object_key IS NOT NULL").groupBy(
        F.col("object_key").alias("path")
    )
    files = grouped.agg(
        F.zeroifnull(F.max("bytes")).alias("bytes"), F.max("saved_at").alias("saved_at")
    )
    path_traversal_key = F.min(
        F.when(F.array_contains(F.split("path", "/"), ".."), F.col("path"))
    )
    files, metrics = materialize_with_metrics(
        files, tasks=_estimate_task_count(), outside=path_traversal_key
    )
    if metrics["outside"]:
        raise ValueError(f"the key {metrics['outside']} leads out of the folder")
    return files, max(
        inventory.sparkSession.sparkContext.defaultParallelism, int(metrics["tasks"])
    )


def _estimate_task_count() -> Column:
    return F.zeroifnull(F.sum(F.col("bytes") / _BYTES_PER_TASK + 1 / _FILES_PER_TASK))


def _list_tree_files(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """List `root` breadth-first and return its files and the number of tasks to read them with."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = folders.resolve_arrow_path(root)
        root_path = root_path.rstrip("/") + "/"
        parents = (
            fs.FileSelector(root_path + path)
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        entries = (
            _to_listing_entry(info, root_path)
            for parent in parents
            for info in filesystem.get_file_info(parent)
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))

    parallelism = spark.sparkContext.defaultParallelism
    pending_dirs = spark.range(1).select(F.lit("").alias("path"))
    num_dirs = 1
    files_by_level = []
    num_tasks = 0
    while num_dirs:
        entries = pending_dirs.repartition(
            min(num_dirs, parallelism), "path"
        ).mapInArrow(list_children, _ENTRY_SCHEMA)
        entries, metrics = materialize_with_metrics(
            entries, folders=F.count_if("is_folder"), tasks=_estimate_task_count()
        )
        files_by_level.append(entries.filter("NOT is_folder"))
        pending_dirs = entries.filter("is_folder").select("path")
        num_dirs = metrics["folders"]
        num_tasks = num_tasks + metrics["tasks"]
    return reduce(DataFrame.union, files_by_level), max(parallelism, int(num_tasks))


def _to_listing_entry(info: fs.FileInfo, top: str) -> tuple:
    try:
        path = info.path
    except UnicodeDecodeError as error:
        # A file whose path is not valid UTF-8 is still listed, but will be unreadable.
        path = error.object.decode(errors="replace")
    return (
        path.removeprefix(top),
        info.type == fs.FileType.Directory,
        info.size or 0,
        info.mtime,
    )


def _content(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as file:
            return file.read()
    except OSError:
        return None
