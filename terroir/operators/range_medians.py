"""Exact medians over many overlapping ranges within a group, without a row-level range join.

Each group is sorted by value and split into blocks of bounded size. Two binary searches count a range's rows in each
block. These counts identify the block that contains the range's median, and only that block is scanned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.operators.evaluation import with_column_once, get_shuffle_partitions
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import with_bucket_index, with_row_number
from terroir.workspace import materialize


def compute_range_medians(
    ranges: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    id_col: str,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the row count (`size`) and `median` for each distinct, non-empty range (`keys`, `low`, `high`).

    A range covers the rows in its group whose integer `position_col` is between `low` and `high` inclusive.
    `value_col` must not contain nulls, and `id_col` breaks ties between equal values.
    """
    ranked = with_row_number(
        materialize(df.select(*keys, position_col, value_col, id_col)),
        keys,
        [value_col, id_col],
        "_number",
    )
    by_block = ranked.groupBy(
        *keys, F.expr(f"(_number - 1) DIV {block_rows}").alias("_block")
    )
    entry = F.struct(
        F.col(value_col).alias("value"), F.col(position_col).alias("place")
    )
    blocks = materialize(
        by_block.agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    )

    range_keys = [*keys, "low", "high"]
    block_keys = [*keys, "_block"]
    last_blocks = blocks.groupBy(*keys).agg(F.max("_block").alias("_last"))
    # Both steps are compute-heavy relative to their input size, so set the partition count explicitly.
    distinct_ranges = join_lookup(
        ranges.select(*range_keys).distinct(), last_blocks, keys
    ).repartition(get_shuffle_partitions(df), *range_keys)
    probes = distinct_ranges.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), "_last"))
    )
    block_positions = blocks.select(
        *block_keys, F.sort_array("_entries.place").alias("_places")
    )
    joined = probes.repartition(get_shuffle_partitions(df), *block_keys).join(
        block_positions, block_keys
    )
    for bound, output_col in [("low - 1", "_from"), ("high", "_to")]:
        joined = with_bucket_index(joined, bound, "_places", block_rows, output_col)
    counts = with_column_once(joined, "_own", F.col("_to") - F.col("_from")).filter(
        "_own > 0"
    )
    counts = counts.select(*range_keys, "_block", "_own")

    window = Window.partitionBy(*range_keys)
    totals = {
        "size": F.sum("_own").over(window),
        "_before": F.sum("_own").over(window.orderBy("_block")) - F.col("_own"),
    }
    first = F.expr("greatest((size - 1) DIV 2 - _before, 0)")
    last = F.expr("least(size DIV 2 - _before, _own - 1)")
    median_indices = (
        counts.withColumns(totals)
        .filter(first <= last)
        .withColumn("_index", F.explode(F.sequence(first, last)))
    )
    middle_value = F.expr(
        "get(filter(_entries, entry -> entry.place BETWEEN low AND high), int(_index)).value"
    )
    return (
        join_lookup(median_indices, blocks, [*keys, "_block"])
        .groupBy(*range_keys, "size")
        .agg(F.avg(middle_value).alias("median"))
    )
