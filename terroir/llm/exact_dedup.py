"""Sort-based exact deduplication using only DataFrame functions.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort orders each range so that duplicates
are adjacent, with the row to keep first, and each row's full content is compared with the previous row's. Hashes are
used only for partitioning, never to test equality.

A boundary can fall inside a duplicate group, so a very large group is sorted by many tasks. Only the first and last run
of a range can continue in another range; these runs are merged by comparing the full content of their first rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    null_as_empty,
    keep_group_representatives,
)
from terroir.operators.evaluation import with_column_once, get_shuffle_partitions
from terroir.operators.ordering import with_bucket_index
from terroir.workspace import materialize

_RANGES_PER_TASK = 8
# Length of the content prefix stored in a range boundary. A hash distributes texts that share the whole prefix.
_SPLITTER_BYTES = 48


def group_exact_duplicates(
    docs: DataFrame, ignored_chars: str = ASCII_WHITESPACE, prefer_longest: bool = False
) -> DataFrame:
    """Group texts that are identical after removing every character in `ignored_chars`.

    Each group keeps the row with the smallest id; with `prefer_longest`, the longest original text takes priority.
    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` of the normalised text.

    Null texts are treated as empty and null ids sort last. Fully identical rows are ordinary duplicates, so exactly
    one row per group is `kept`. Texts are compared in full regardless of length. Other columns are ignored, and empty
    input returns no rows.
    """
    runs = materialize(
        _number_duplicate_runs(
            _assign_ranges(docs.select("doc_id", "text"), ignored_chars, prefer_longest)
        )
    )
    content_window = Window.partitionBy("content")
    first_run = F.min(F.struct("leader", "range")).over(content_window)
    group_summary = F.struct(
        first_run.alias("first"), F.sum("size").over(content_window).alias("size")
    )
    # At most two runs per range are split by a boundary, which bounds the broadcast size.
    merged_runs = runs.filter(F.isnotnull("content")).select(
        "range", "run", group_summary.alias("whole")
    )
    return (
        runs.drop("content")
        .join(F.broadcast(merged_runs), ["range", "run"], "left")
        .select(
            "doc_id",
            F.coalesce("whole.first.leader", "leader")["doc_id"].alias("keep_id"),
            F.coalesce("whole.size", "size").alias("group_size"),
            (
                F.col("leads")
                & (F.coalesce("whole.first.range", "range") == F.col("range"))
            ).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = ASCII_WHITESPACE, prefer_longest: bool = False
) -> DataFrame:
    """Keep exactly one row, with all columns, per `group_exact_duplicates` group, even with null or duplicate ids."""
    key = F.struct(F.isnull("doc_id").alias("nameless"), document_key())
    groups = group_exact_duplicates(
        docs.select(key.alias("doc_id"), "text"), ignored_chars, prefer_longest
    )
    return keep_group_representatives(
        docs,
        groups.select(
            "doc_id.document", (F.col("doc_id") == F.col("keep_id")).alias("leads")
        ),
    )


def _with_sort_key(
    docs: DataFrame, ignored_chars: str, prefer_longest: bool
) -> DataFrame:
    """Compute each row's normalised `content` and `place`, the sort key used for range partitioning."""
    text = null_as_empty("text")
    content = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), ignored_chars, text
    ).cast("binary")
    length_key = -F.length(text) if prefer_longest else F.lit(0)
    rank = F.struct(
        length_key.alias("shortness"), F.isnull("doc_id").alias("nameless"), "doc_id"
    )
    content_key = F.struct(
        F.substring("content", 1, _SPLITTER_BYTES).alias("start"),
        F.xxhash64("content").alias("hash"),
    )
    # The input partition id is a tiebreaker that lets a boundary fall between otherwise identical rows.
    normalised = docs.select(
        content.alias("content"),
        rank.alias("rank"),
        F.spark_partition_id().alias("origin"),
    )
    return with_column_once(
        normalised, "place", F.struct(content_key.alias("stem"), "rank", "origin")
    )


def _assign_ranges(
    docs: DataFrame, ignored_chars: str, prefer_longest: bool
) -> DataFrame:
    """Assign each row to a `range`, and set `cut` if a boundary may have split its duplicate group."""
    target_ranges = _RANGES_PER_TASK * get_shuffle_partitions(docs)
    sampled_docs = docs.sample(
        fraction=target_ranges / max(target_ranges, docs.count()), seed=0
    )
    sampled_keys = (
        _with_sort_key(sampled_docs, ignored_chars, prefer_longest)
        .select("place")
        .distinct()
    )
    boundaries = (
        sampled_keys.orderBy(F.xxhash64("place"))
        .limit(2 * target_ranges)
        .agg(F.sort_array(F.collect_list("place")))
    )
    keyed_docs = _with_sort_key(docs, ignored_chars, prefer_longest).withColumn(
        "splitters", boundaries.scalar()
    )
    on_boundary = F.expr(
        "place.stem IN (get(splitters, range - 1).stem, get(splitters, range).stem)"
    )
    bucketed_docs = with_bucket_index(
        keyed_docs, "place", "splitters", 2 * target_ranges, "range"
    )
    return bucketed_docs.select("range", "content", "rank", on_boundary.alias("cut"))


def _number_duplicate_runs(bucketed_docs: DataFrame) -> DataFrame:
    """Sort each range and number its runs of duplicates. Only the first row of a `cut` run retains its content."""
    range_window = Window.partitionBy("range").orderBy("content", "rank")
    flagged_docs = bucketed_docs.withColumn(
        "leads", ~F.col("content").eqNullSafe(F.lag("content").over(range_window))
    )
    runs = flagged_docs.select(
        "range",
        "rank",
        "leads",
        F.count_if("leads")
        .over(range_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("run"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("leads") & F.col("cut"), F.col("content")).alias("content"),
    )
    run_window = Window.partitionBy("range", "run")
    output_columns = {
        "doc_id": F.col("rank.doc_id"),
        "leader": F.min("rank").over(run_window),
        "size": F.count("*").over(run_window),
    }
    return runs.withColumns(output_columns).drop("rank")
