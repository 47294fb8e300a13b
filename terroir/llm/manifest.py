"""A Merkle manifest of a dataset: a root digest that commits to every row, and a short inclusion proof for each.

Each partition, such as a language, has a Merkle tree whose leaves are its rows ordered by id. The roots of these
trees (subroots) are the leaves of a top-level tree (`crown`), whose root identifies the dataset. Any row can be
verified against a trusted root without access to the other rows. All digests are SHA-256 in lowercase hex.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.hash_forest import (
    PATH_TYPE,
    TreeShape,
    build_forest,
    tree_roots,
    with_merkle_paths,
)
from terroir.operators.evaluation import with_column_once
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import (
    first_per_group,
    with_row_number,
    with_row_number_for_duplicates,
)
from terroir.workspace import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_SHAPE = TreeShape()

_TABLES = ("entries", "blocks", "parts", "crown")


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset.

    `entries` (`doc_id`, `tree`, `position`, `digest`) and `blocks` hold the per-partition trees, and `crown` holds
    the top-level tree over their roots.
    """

    entries: DataFrame
    blocks: DataFrame
    parts: DataFrame
    crown: DataFrame
    fields: Sequence[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the dataset's root digest, or None if it has no rows."""
        root_row = tree_roots(self.crown).first()
        return root_row and root_row.digest.hex()

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. The header is written last, so a partial write cannot be read."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        header = {"root": self.root(), "fields": list(self.fields), **vars(self.shape)}
        one_row = self.entries.sparkSession.range(1, numPartitions=1)
        one_row.select(
            *(F.lit(value).alias(name) for name, value in header.items())
        ).write.json(f"{folder}/header")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest from `folder`."""
        header = spark.read.json(f"{folder}/header").first()
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        return cls(
            *tables,
            header["fields"],
            TreeShape(header["fanout"], header["block_height"]),
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as `<UTF-8 byte length>:<value>`, or as `-` if it is null."""
    values = (F.col(f"`{name}`").cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    partition_col: str = "lang",
    shape: TreeShape = DEFAULT_SHAPE,
) -> Manifest:
    """Build a manifest over the `fields` of all rows, with one tree per value of `partition_col`.

    Partitions are sorted ascending, nulls first. Rows are sorted by id, nulls first, with ties broken by digest, and
    each duplicate row gets its own leaf. Null and empty fields hash differently. Texts are read once, hashed in full
    and never shuffled. Other columns are ignored, and empty input returns a manifest with no entries or root.
    """
    tree = F.struct(F.col(f"`{partition_col}`").alias("part")).alias("tree")
    leaves = materialize(
        docs.select("doc_id", tree, F.unhex(leaf_digest(fields)).alias("digest"))
    )
    entries = materialize(
        _to_zero_based_positions(
            with_row_number_for_duplicates(
                leaves, ["tree"], ["doc_id", "digest"], "position"
            )
        )
    )
    blocks = build_forest(entries.drop("doc_id"), shape)
    subroots = _to_zero_based_positions(
        with_row_number(tree_roots(blocks), [], ["tree"], "position")
    )
    partitions = materialize(subroots.withColumn("crown", F.lit(0)))
    top_tree = build_forest(
        partitions.selectExpr("crown AS tree", "position", "digest"), shape
    )
    return Manifest(entries, blocks, partitions, top_tree, fields, shape)


def build_proofs(manifest: Manifest, ids: DataFrame | None = None) -> DataFrame:
    """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for every entry, or for those with a `doc_id` in `ids`.

    A proof has one step per level from the leaf to the root, holding the `left` and `right` sibling digests.
    """
    entries = manifest.entries
    if ids is not None:
        entries = join_lookup(entries, ids.select("doc_id"), ["doc_id"], "left_semi")
    return _with_proofs(
        manifest,
        entries.select("tree", "position", "doc_id", _to_hex("digest").alias("leaf")),
    )


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify every row of `docs` against the manifest.

    Returns the columns of `build_proofs`, plus `folded_root` (the root recomputed from the input row and its proof)
    and `verified` (whether that equals the manifest root). Each row is matched to the first entry with the same
    digest, falling back to the first with the same id (null-safe). Unmatched rows have null digests and fail
    verification. Duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    input_digests = materialize(
        docs.select("doc_id", F.unhex(leaf_digest(manifest.fields)).alias("digest"))
    )

    def first_entry_by(key: str, alias: str) -> DataFrame:
        first_entries = first_per_group(manifest.entries, [key], ["tree", "position"])
        return first_entries.select(
            key, F.struct("tree", "position", "digest").alias(alias)
        )

    joined = join_lookup(
        input_digests, first_entry_by("digest", "equal"), ["digest"], "left"
    )
    joined = join_lookup(
        joined, first_entry_by("doc_id", "namesake"), ["doc_id"], "left"
    )
    joined = materialize(
        joined.select(
            "doc_id", "digest", F.coalesce("equal", "namesake").alias("entry")
        )
    )
    matched = joined.filter("entry IS NOT NULL").select(
        "entry.tree",
        "entry.position",
        "doc_id",
        _to_hex("entry.digest").alias("leaf"),
        F.col("digest").alias("delivered"),
    )
    recomputed = with_column_once(
        _with_proofs(manifest, matched),
        "folded_root",
        compute_root_from_proof(_to_hex("delivered"), "proof"),
    )
    checked = recomputed.withColumn(
        "verified", F.col("folded_root") == F.col("root")
    ).drop("delivered")
    unmatched = joined.filter("entry IS NULL").select(
        "doc_id", F.lit(False).alias("verified")
    )
    return checked.unionByName(unmatched, allowMissingColumns=True)


def find_missing_entries(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the `doc_id`, `part` and `leaf` of manifest entries whose rows are missing or modified in `docs`."""
    input_digests = docs.select(
        F.unhex(leaf_digest(manifest.fields)).alias("digest")
    ).distinct()
    missing = join_lookup(manifest.entries, input_digests, ["digest"], "left_anti")
    return missing.select("doc_id", "tree.part", _to_hex("digest").alias("leaf"))


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests of a proof, level by level and from left to right."""
    return F.sha2(
        F.concat_ws(
            "", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        ),
        256,
    )


def _with_proofs(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Replace `tree` and `position` with `subroot`, `root` and `proof`."""
    subroots = manifest.parts.selectExpr("tree AS row", "crown AS tree", "position")
    subroot_paths = with_merkle_paths(subroots, manifest.crown, manifest.shape).select(
        F.col("row").alias("tree"), "path"
    )
    leaves = df.select(
        "tree", "position", F.struct(*df.drop("tree", "position").columns).alias("row")
    )
    return with_merkle_paths(
        leaves, manifest.blocks, manifest.shape, subroot_paths
    ).select(
        "row.*",
        _to_hex("root").alias("subroot"),
        F.lit(manifest.root()).cast("string").alias("root"),
        F.col("path").cast(PATH_TYPE).alias("proof"),
    )


def _to_zero_based_positions(df: DataFrame) -> DataFrame:
    return df.withColumn("position", F.col("position") - 1)


def _to_hex(digest_col: str) -> Column:
    return F.lower(F.hex(digest_col))
