"""Exact medians and quartiles, computed without collecting a group's values in a single task.

`value_col` must not contain nulls. `id_col` breaks ties between equal values, so even a heavily skewed value,
such as one shared by a third of all rows, is spread across many tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.ordering import select_rows_at_positions


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each group's `size` and `median`, averaging the two middle values for even-sized groups."""
    middle_values = _get_values_at_positions(
        df,
        keys,
        value_col,
        id_col,
        lambda n: {"low": F.ceil(n / 2), "high": F.floor(n / 2) + 1},
    )
    return middle_values.select(
        *keys, "size", (F.col("low") / 2 + F.col("high") / 2).alias("median")
    )


def compute_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each group's `size` and its nearest-rank 25th and 75th percentiles, `q1` and `q3`."""
    return _get_values_at_positions(
        df,
        keys,
        value_col,
        id_col,
        lambda n: {"q1": F.ceil(n / 4), "q3": F.ceil(n * 3 / 4)},
    )


def _get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    positions_fn: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    projected = df.select(*keys, value_col, F.xxhash64(id_col).alias("_tie"))
    selected = select_rows_at_positions(
        projected,
        keys,
        [value_col, "_tie"],
        lambda size: list(positions_fn(size).values()),
    )
    agg_exprs = [
        F.max(F.when(F.col("position") == pos, F.col(value_col))).alias(name)
        for name, pos in positions_fn(F.col("size")).items()
    ]
    return selected.groupBy(*keys, "size").agg(*agg_exprs)
