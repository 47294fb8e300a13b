"""Hilbert curve sharding using only DataFrame functions.

Each metadata dimension is quantised into equal-frequency cells. The curve visits every cell of the resulting
grid, always moving to an adjacent one, so a contiguous segment spans a narrow range in every dimension.
Rows are sorted by Hilbert index and split into contiguous ranges, so a reader that filters on any dimension
can skip most files using their min/max statistics.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.corpus import row_hash
from terroir.operators.ordering import (
    with_bucket_index,
    with_row_number,
    with_preceding_sum,
)
from terroir.workspace import materialize

# With more dimensions, a curve segment is too wide in each of them for file skipping to work.
MAX_DIMENSIONS = 6


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: str | None = None,
    bits: int = 8,
    group: str | None = None,
) -> DataFrame:
    """Add or replace the columns `curve_index`, `shard` (from 0) and `slot` (consecutive from 0 in each shard).

    Shard row counts differ by at most one. If `weight` names an integer column, such as a size in bytes, each shard's
    total instead differs from an equal share by at most the largest weight; null and negative weights count as 0.
    A dimension may have any sortable type and is split into 2 ** `bits` cells, with nulls in the first.

    Rows within a cell are ordered by the `group` column, if given, and then by row hash. A shard boundary may fall
    within a cell, so a hot source spans several shards. Duplicate rows each get a slot and are numbered in parallel.
    Empty input returns no rows. The input is scanned several times, so materialize it first if it is expensive.
    """
    if (
        shards < 1
        or len(dimensions) > MAX_DIMENSIONS
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            f"expected a shard or more, at most {MAX_DIMENSIONS} dimensions and 1 to 63 bits in all"
        )
    row_weight = F.greatest(F.col(weight), F.lit(0)) if weight else F.lit(1)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    axis_values = [
        F.struct(F.col(name).alias("value")).alias(axis)
        for name, axis in zip(dimensions, axes)
    ]
    packed = rows.select(
        F.struct("*").alias("row"),
        row_weight.cast("long").alias("weight"),
        *axis_values,
    )
    row_count, total_weight = (
        max(1, value or 0)
        for value in packed.agg(F.count("*"), F.sum("weight")).first()
    )

    cells = packed
    for axis in axes:
        cells = _quantise_axis(
            cells, axis, _quantile_boundaries(packed, axis, row_count, bits), bits
        )
    indexed = with_hilbert_index(cells, axes, bits).select(
        "row", "weight", "curve_index"
    )
    # `copy` lets identical rows be split across shards. It is materialized so that task retries see the same values.
    indexed = materialize(
        indexed.withColumns(
            {"tie": row_hash(), "copy": F.monotonically_increasing_id()}
        )
    )
    order = ["curve_index", *([F.col("row")[group]] if group else []), "tie", "copy"]
    sharded = (_shard_by_weight if weight else _shard_by_count)(
        indexed, order, shards, total_weight
    )

    row = F.col("row")
    for name, data_type in {
        "curve_index": "long",
        "shard": "int",
        "slot": "long",
    }.items():
        row = row.withField(name, F.col(name).cast(data_type))
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by `shard`, one contiguous curve segment per file."""
    file_number = F.floor(F.col("slot") / rows_per_file)
    partitioned = sharded.repartition("shard", file_number).sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(output_dir)


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the integer columns `axes`, each below 2 ** `bits`, with their `curve_index`.

    At each level, from coarsest to finest, the cell lies in one corner of the current cube. The curve's orientation
    determines that corner's visit order, which gives the next bits of the index, and the next level's orientation.
    """
    n_corners = 2 ** len(axes)
    state_table = F.from_json(F.lit(str(_hilbert_state_table(len(axes)))), "array<int>")
    cells = cells.withColumns(
        {"steps": state_table, "step": F.lit(0), "curve_index": F.lit(0).cast("long")}
    )
    for level in reversed(range(bits)):
        corner_sql = " + ".join(
            f"bit_get({axis}, {level}) * {2**i}" for i, axis in enumerate(axes)
        )
        cells = cells.withColumn(
            "step", F.expr(f"get(steps, (step & {-n_corners}) + {corner_sql})")
        )
        cells = cells.withColumn(
            "curve_index", F.expr(f"curve_index * {n_corners} + step % {n_corners}")
        )
    return cells.drop("steps", "step", *axes)


def _hilbert_state_table(n_dims: int) -> list[int]:
    """Build the table mapping `orientation * n_corners + corner` to `next_orientation * n_corners + rank`.

    `rank` is the corner's visit order. An orientation is the axis along which the curve crosses a cube plus its entry
    corner. State transitions follow Hamilton, "Compact Hilbert indices" (2006).
    """
    n_corners = 2**n_dims

    def rotated_gray_code(value: int, shift: int) -> int:
        code = value ^ (value >> 1)
        return (code << shift | code >> (n_dims - shift)) % n_corners

    transitions = [0] * (n_dims * n_corners * n_corners)
    for axis, entry, rank in product(range(n_dims), range(n_corners), range(n_corners)):
        corner = entry ^ rotated_gray_code(rank, axis + 1)
        prev_even_rank = max(rank - 1, 0) // 2 * 2
        next_entry = entry ^ rotated_gray_code(prev_even_rank, axis + 1)
        flipped_bit = (
            ((prev_even_rank + 1) ^ (prev_even_rank + 2)).bit_length() - 1
            if rank
            else 0
        )
        next_axis = (axis + flipped_bit + 1) % n_dims
        transitions[(axis * n_corners + entry) * n_corners + corner] = (
            next_axis * n_corners + next_entry
        ) * n_corners + rank
    return transitions


def _quantile_boundaries(
    rows: DataFrame, axis: str, row_count: int, bits: int
) -> Column:
    """Return the sorted lower bounds of the non-empty cells. Each value is assigned a cell by its exact midrank."""
    histogram = materialize(rows.groupBy(axis).agg(F.count("*").alias("rows")))
    cell = F.expr(f"int((2 * before + rows) * {2**bits} DIV {2 * row_count})")
    ranked = with_preceding_sum(histogram, [], [axis], "rows", "before")
    boundaries = ranked.groupBy(cell.alias("cell")).agg(F.min(axis).alias("start"))
    return materialize(
        boundaries.agg(
            F.sort_array(F.collect_list(F.struct("start", "cell"))).alias("starts")
        )
    ).scalar()


def _quantise_axis(
    rows: DataFrame, axis: str, boundaries: Column, bits: int
) -> DataFrame:
    with_boundaries = rows.withColumn("starts", boundaries).withColumn(
        "probe", F.expr(f"({axis} AS start, {2**bits} AS cell)")
    )
    bucketed = with_bucket_index(with_boundaries, "probe", "starts", 2**bits, "passed")
    return bucketed.withColumn(axis, F.expr("get(starts, passed - 1).cell")).drop(
        "starts", "probe", "passed"
    )


def _shard_by_count(
    rows: DataFrame, order: list[str], shards: int, total: int
) -> DataFrame:
    sharded = with_row_number(rows, [], order, "number").withColumn(
        "shard", F.expr(f"(number - 1) * {shards} DIV {total}")
    )
    return sharded.withColumn(
        "slot", F.expr(f"number - 1 - (shard * {total} + {shards - 1}) DIV {shards}")
    )


def _shard_by_weight(
    rows: DataFrame, order: list[str], shards: int, total: int
) -> DataFrame:
    """Assign each row to the shard that contains the midpoint of its cumulative weight range."""
    shard = F.expr(
        f"least(CAST(2 * before + weight AS decimal(20)) * {shards} DIV {2 * total}, {shards - 1})"
    )
    sharded = materialize(
        with_preceding_sum(rows, [], order, "weight", "before").withColumn(
            "shard", shard
        )
    )
    return with_row_number(sharded, ["shard"], order, "number").withColumn(
        "slot", F.col("number") - 1
    )
