"""Diff two releases of a dataset, and verify a copy against a published release.

Both compare manifests only. Blocks with matching digests contain identical rows, so their entries are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm.manifest import Manifest, build_manifest
from terroir.workspace import materialize


@dataclass(frozen=True)
class VerificationReport:
    """A copy's Merkle `root`, whether it matches the trusted root, and its `changes` against the release manifest."""

    root: str | None
    is_genuine: bool
    changes: DataFrame


def changes(old: Manifest, new: Manifest) -> DataFrame:
    """Return one row per `doc_id` whose rows differ, with `rows_removed`, `rows_added` and the `change` type.

    The type is "added", "removed", or "changed" if both apply. Duplicates are counted, so removing one of two
    identical rows is a change. Null is treated as a regular id, and either release may be empty. Raises ValueError if
    the manifests cover different fields or have different shapes.
    """
    if (list(old.fields), old.shape) != (list(new.fields), new.shape):
        raise ValueError(
            "only manifests with the same fields and shape can be compared"
        )
    signed_entries = (
        _get_differing_block_entries(old, new)
        .withColumn("sign", F.lit(-1))
        .union(_get_differing_block_entries(new, old).withColumn("sign", F.lit(1)))
    )
    deltas = (
        signed_entries.groupBy("doc_id", "tree", "digest")
        .agg(F.sum("sign").alias("gain"))
        .filter("gain != 0")
    )
    change_counts = deltas.groupBy("doc_id").agg(
        F.expr("sum(greatest(-gain, 0)) AS rows_removed"),
        F.expr("sum(greatest(gain, 0)) AS rows_added"),
    )
    change_type = (
        F.when(F.col("rows_removed") == 0, "added")
        .when(F.col("rows_added") == 0, "removed")
        .otherwise("changed")
    )
    return change_counts.withColumn("change", change_type)


def check_copy(
    release: Manifest,
    copy_df: DataFrame,
    trusted_root: str | None,
    partition_col: str = "lang",
) -> VerificationReport:
    """Rehash every row of `copy_df` and compare its Merkle root with the publisher's `trusted_root`.

    Verification does not rely on the digests in `release`, so a forged manifest cannot make tampered rows pass; it can
    only hide which rows changed. Edge cases are handled as in `build_manifest`, and the root of an empty release is
    None.
    """
    copy_manifest = build_manifest(
        copy_df, release.fields, partition_col, release.shape
    )
    root = copy_manifest.root()
    return VerificationReport(
        root,
        root == (trusted_root and trusted_root.lower()),
        changes(release, copy_manifest),
    )


def _get_differing_block_entries(left: Manifest, right: Manifest) -> DataFrame:
    """Return the entries of `left` whose block has no match at the same position in `right`."""
    left_blocks, right_blocks = (
        manifest.blocks.filter("tier = 0").select("tree", "block", "digest")
        for manifest in (left, right)
    )
    unmatched_blocks = materialize(
        left_blocks.join(right_blocks, left_blocks.columns, "left_anti").drop("digest")
    )
    entries = left.entries.withColumn(
        "block", F.expr(f"position DIV {left.shape.block_leaves}")
    )
    return entries.join(unmatched_blocks, ["tree", "block"], "left_semi").select(
        "doc_id", "tree", "digest"
    )
