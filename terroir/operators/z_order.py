"""Z-order (Morton) encoding, which maps grid cells to a sort key that largely preserves spatial locality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.evaluation import with_column_once


def with_z_order(
    df: DataFrame, x: Column, y: Column, bits: int, output_col: str
) -> DataFrame:
    """Add the Z-order index by interleaving the bits of `x` and `y`, which must be integers in [0, 2 ** `bits`)."""
    if not 0 < bits < 32:
        raise ValueError(f"an axis has 1 to 31 bits, got {bits}")
    cell = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    shifted_bits = (
        f"shiftleft(_cell.{axis} & {2**bit}, {bit + offset})"
        for bit in range(bits)
        for offset, axis in enumerate("xy")
    )
    return (
        with_column_once(df, "_cell", cell)
        .withColumn(output_col, F.expr(" | ".join(shifted_bits)))
        .drop("_cell")
    )
