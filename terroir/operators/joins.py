"""Joins optimized for skew and for small loads into large tables, plus keyed merges: replace, upsert and update."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Merges changes into stored rows. The changes must have unique keys.
Merge = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a per-key lookup table, using null-safe key equality.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions, but only when both sides come directly from a shuffle. A table just aggregated by
    the join keys does not. Packing the join keys into a struct forces a separate shuffle of the lookup
    table, so a hot key's rows never all end up in one task.
    """
    join_key = F.struct(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(lookup.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def filter_new_rows(
    stored: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in `stored`.

    An anti join cannot broadcast its left side, so a small load would shuffle every stored key. To avoid this,
    the stored keys are first semi-joined with the incoming rows, which Spark broadcasts if they are small.
    """
    existing_keys = stored.select(*keys).join(rows, list(keys), "left_semi")
    return rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)


def replace_by_key(
    stored: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `rows` by key, replacing matching stored rows entirely. Columns missing from `rows` become null.

    Key comparison is null-safe.
    """
    incoming_keys = rows.select(F.struct(*keys).alias("_key"))
    join_condition = [F.col(key).eqNullSafe(F.col("_key")[key]) for key in keys]
    return stored.join(incoming_keys, join_condition, "left_anti").unionByName(
        rows, allowMissingColumns=True
    )


def upsert_columns(
    stored: DataFrame, patch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite only the columns in `patch`, even with nulls, and insert its unmatched rows."""
    return _apply_patch(stored, patch, keys, "full")


def update_columns(
    stored: DataFrame, patch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite only the columns in `patch`, even with nulls, and ignore its unmatched rows."""
    return _apply_patch(stored, patch, keys, "left")


def _apply_patch(
    stored: DataFrame, patch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Merge `patch` into `stored` using the given join type. Key comparison is null-safe, as in `replace_by_key`."""
    patch_columns = [
        name for name in patch.columns if how == "full" or name not in keys
    ]
    patch_row = F.col("_patch")
    stored_columns = stored.columns
    join_condition = [F.col(key).eqNullSafe(patch_row[key]) for key in keys]
    joined = stored.join(
        patch.select(F.struct(*patch.columns).alias("_patch")), join_condition, how
    )
    merged_columns = {
        name: (
            F.when(patch_row.isNull(), F.col(name)).otherwise(patch_row[name])
            if name in stored_columns
            else patch_row[name]
        )
        for name in patch_columns
    }
    return joined.withColumns(merged_columns).drop("_patch")
