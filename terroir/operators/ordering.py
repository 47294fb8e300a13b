"""Skew-resistant window operations: ranking, running totals and lag.

A standard window sends each group to a single task. Here rows are range-partitioned into slices by group and
sort order, using sampled boundaries. The window runs on each segment (one group's rows within one slice), and
the carry-over between segments is computed from one summary row per segment. Only the first and last groups
in a slice can cross its boundaries, so each slice has at most two carry-over values regardless of skew.

The result is a single lazy plan. The input is evaluated for the sample, the summaries and the output, so it
must be deterministic and should be materialized if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName, column
from terroir.operators.evaluation import (
    with_column_once,
    get_shuffle_partitions,
    estimate_input_bytes,
)

Order = Sequence[ColumnOrName]

_SLICES_PER_TASK = 8
_MIN_SLICES = 128
_BYTES_PER_OFFER = 4096
_MOST_ROWS_PER_OFFER = 100_000
_COPIES_PER_CHUNK = 10_000
_TEMP_COLUMNS = ["_place", "_slice", "_is_cut", "_piece", "_carry"]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark applies the limit map-side, so a skewed group is truncated before the shuffle.
    """
    # Sorting is fastest with a high-cardinality leading column, so lead with a hash rather than a level or label.
    window = Window.partitionBy("_group", *keys).orderBy(*order_by)
    ranked = df.withColumn("_group", F.xxhash64(*keys)).withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked.filter(F.col(rank_col) <= k).drop("_group")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def nulls_last(*cols: ColumnOrName) -> list[Column]:
    """Build ascending, nulls-last sort keys for the operators below, which otherwise sort nulls first."""
    return [
        sort_key for col in cols for sort_key in (column(col).isNull(), column(col))
    ]


def top_rows(df: DataFrame, order_by: Order, k: int, output_col: str) -> DataFrame:
    """Return the first `k` rows in ascending order, numbered from 1. Each task emits at most `k` rows."""
    entry = F.struct(*order_by, F.struct(*df.columns).alias("row"))
    top_k = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry))["row"].alias("rows"))
    )
    return top_k.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias(output_col), "col.*"
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, or globally if `keys` is empty. `order_by` must be ascending with no ties."""
    sliced = _with_slice_totals(df, keys, order_by, F.lit(1))
    row_number = F.row_number().over(_piece(keys).orderBy(*order_by)) + F.zeroifnull(
        "_carry.before"
    )
    return sliced.withColumn(output_col, row_number).drop(*_TEMP_COLUMNS)


def with_row_number_for_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Like `with_row_number`, but for heavily duplicated rows.

    A slice boundary cannot separate identical rows, so they are collapsed into one row with a count, then
    repartitioned in chunks and expanded in parallel.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    with_offsets = with_preceding_sum(
        row_counts, keys, [*order_by, "_copies"], "_copies", "_before"
    )
    first = F.col("_before") + 1
    last = F.col("_before") + F.col("_copies")
    return repeated(with_offsets, keys, first, last, output_col).select(
        *df.columns, output_col
    )


def repeated(
    df: DataFrame, keys: Sequence[str], first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive. Requires `last >= first`.

    Ranges are chunked and repartitioned by `keys` and chunk, so no single task builds or explodes a long range.
    """
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(first, last, F.lit(_COPIES_PER_CHUNK)))
    )
    chunk_range = F.sequence(
        "_first", F.least(last, F.col("_first") + (_COPIES_PER_CHUNK - 1))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *keys, "_first")
    return repartitioned.withColumn(output_col, F.explode(chunk_range)).drop("_first")


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of `weight_col` within each group, excluding the current row."""
    preceding_window = (
        _piece(keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.zeroifnull(F.sum(weight_col).over(preceding_window)) + F.zeroifnull(
        "_carry.before"
    )
    return (
        _with_slice_totals(df, keys, order_by, weight_col)
        .withColumn(output_col, total)
        .drop(*_TEMP_COLUMNS)
    )


def select_rows_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    positions_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Select each group's rows at `positions_fn(group_size)`, adding `position` and `size` columns.

    Segments of a large group that contain none of these positions are pruned before sorting.
    """
    offset = F.col("_carry.before")
    segment_size = F.col("_carry.own")
    in_segment = [
        pos.between(offset + 1, offset + segment_size)
        for pos in positions_fn(F.col("_carry.total"))
    ]
    keep_segment = reduce(or_, in_segment, F.isnull("_carry"))
    position_cols = {
        "position": F.row_number().over(_piece(keys).orderBy(*order_by))
        + F.zeroifnull(offset),
        "size": F.coalesce("_carry.total", F.count("*").over(_piece(keys))),
    }
    ranked = (
        _with_slice_totals(df, keys, order_by, F.lit(1))
        .filter(keep_segment)
        .withColumns(position_cols)
    )
    return ranked.filter(F.col("position").isin(positions_fn(F.col("size")))).drop(
        *_TEMP_COLUMNS
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Order, fields: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `fields` from the group's preceding row, or null for the first row."""
    sliced = _assign_slices(df, keys, order_by)
    values = F.struct(*fields)
    segments = _group_by_slice(sliced, keys).agg(
        F.max_by(values, "_place").alias("last")
    )
    carries = segments.withColumn("_carry", F.lag("last").over(_slice_window(keys)))
    previous = F.coalesce(F.lag(values).over(_piece(keys).orderBy(*order_by)), "_carry")
    return (
        _join_carries(sliced, carries, keys)
        .withColumn("previous", previous)
        .drop(*_TEMP_COLUMNS)
    )


def with_bucket_index(
    df: DataFrame, value_expr: str, bounds_col: str, max_bounds: int, output_col: str
) -> DataFrame:
    """Add the number of elements in `bounds_col` that are <= `value_expr`, using binary search.

    `bounds_col` must be a sorted array of at most `max_bounds` elements.
    """
    df = df.withColumn(output_col, F.lit(0))
    for step in (2**bit for bit in reversed(range(max_bounds.bit_length()))):
        df = df.withColumn(
            output_col,
            F.expr(
                f"{output_col} + IF(get({bounds_col}, {output_col} + {step - 1}) <= {value_expr}, {step}, 0)"
            ),
        )
    return df


def _piece(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_piece", *keys)


def _group_by_slice(sliced: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by segment, only for groups containing a slice boundary. Others have one segment and no carry-over."""
    return sliced.filter("_is_cut").groupBy(
        "_piece", F.col("_place.group").alias("_group"), "_slice", *keys
    )


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_group", *keys).orderBy("_slice")


def _sorted_sample(df: DataFrame, value: Column, sample_size: int) -> Column:
    """Sample up to `sample_size` values into a sorted array, taking the smallest hashes to be stable across retries."""
    hashed = df.select(F.xxhash64(value).alias("hash"), value.alias("value"))
    # Every task sends its smallest hashes to a single task. On large inputs, prefilter those unlikely to be selected.
    downsample_factor = min(
        estimate_input_bytes(df) // (sample_size * _BYTES_PER_OFFER),
        _MOST_ROWS_PER_OFFER,
    )
    if downsample_factor > 1:
        hashed = hashed.filter(F.col("hash") < -(2**63) + 2**64 // downsample_factor)
    return (
        hashed.orderBy("hash", "value")
        .limit(sample_size)
        .agg(F.sort_array(F.collect_list("value")))
        .scalar()
    )


def _assign_slices(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's global sort key (`_place`), slice index (`_slice`) and segment key (`_piece`)."""
    depth = (
        max(_MIN_SLICES, _SLICES_PER_TASK * get_shuffle_partitions(df)) - 1
    ).bit_length()
    sort_cols = [column(col).alias(f"by_{i}") for i, col in enumerate(order_by)]
    sort_key = F.struct(
        F.xxhash64(F.lit(0), *keys, *map(F.isnull, keys)).alias("group"), *sort_cols
    )
    bounds = _sorted_sample(df, sort_key, 2**depth - 1)

    # Isolate the binary search from the caller's expressions so it always uses codegen, where all rows
    # share the boundary array instead of each getting a copy.
    with_bounds = with_column_once(df, "_place", sort_key).withColumn("_cuts", bounds)
    sliced = with_bucket_index(with_bounds, "_place", "_cuts", 2**depth - 1, "_slice")
    is_boundary_group = F.expr(
        "_place.group IN (get(_cuts, _slice - 1).group, get(_cuts, _slice).group)"
    )
    segment_key = F.expr("_place.group ^ _slice")
    return (
        with_column_once(sliced, "_is_cut", is_boundary_group)
        .drop("_cuts")
        .withColumn("_piece", segment_key)
    )


def _with_slice_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight_col: ColumnOrName
) -> DataFrame:
    """Assign slices and add a `_carry` struct for groups that contain a slice boundary.

    It sums `weight_col` over preceding segments (`before`), the current segment (`own`) and the group (`total`).
    """
    sliced = _assign_slices(df, keys, order_by)
    window = _slice_window(keys)
    total = F.sum("own").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    carry = F.struct(
        (F.sum("own").over(window) - F.col("own")).alias("before"),
        "own",
        total.alias("total"),
    )
    segments = _group_by_slice(sliced, keys).agg(F.sum(weight_col).alias("own"))
    return _join_carries(sliced, segments.withColumn("_carry", carry), keys)


def _join_carries(
    sliced: DataFrame, carries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the carry-over values, which is safe because there are at most two per slice."""
    join_key = F.struct("_piece", *keys)
    carry_lookup = F.broadcast(carries.select(join_key.alias("_whose"), "_carry"))
    return (
        sliced.withColumn("_whose", F.when(F.col("_is_cut"), join_key))
        .join(carry_lookup, "_whose", "left")
        .drop("_whose")
    )
