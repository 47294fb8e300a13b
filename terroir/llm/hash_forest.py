"""Merkle trees of arbitrary size, stored as a table of aligned subtrees (blocks).

Tier 0 blocks contain the leaves. Their roots become the leaves of tier 1, and so on until each tree has a single root
block. A task holds at most one block at a time. Trees are identified by the non-null `tree` column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from terroir.llm.veb_layout import Block
from terroir.operators.evaluation import get_shuffle_partitions
from terroir.operators.joins import join_lookup
from terroir.workspace import materialize_with_metrics

PATH_TYPE = "array<struct<left: string, right: string>>"

_BLOCK_SCHEMA = "tier int, block bigint, blocks bigint, height int, width int, nodes binary, digest binary"
_PATHS_PER_BATCH = 1024


@dataclass(frozen=True)
class TreeShape:
    """Maximum children per node (`fanout`) and height per block (`block_height`). Only `fanout` affects digests."""

    fanout: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_height < 1:
            raise ValueError(f"unusable shape: {self}")

    @property
    def block_leaves(self) -> int:
        """The number of leaves in a full block."""
        return self.fanout**self.block_height


def build_forest(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Build Merkle tree blocks from `leaves` (`tree`, `position`, `digest`), whose positions run from 0 in each tree.

    Returns one row per block: its index (`block`), the number of `blocks` in its `tree` and `tier`, its `nodes` and
    its root `digest`.
    """
    nodes = join_lookup(
        leaves, leaves.groupBy("tree").agg(F.count("*").alias("size")), ["tree"]
    )
    tiers = []
    while True:
        blocks, metrics = materialize_with_metrics(
            _build_tier(nodes, shape, len(tiers)),
            untopped=F.count_if(F.col("blocks") > 1),
        )
        tiers.append(blocks)
        if not metrics["untopped"]:
            return reduce(DataFrame.union, tiers)
        nodes = blocks.where("blocks > 1").selectExpr(
            "tree", "block AS position", "digest", "blocks AS size"
        )


def tree_roots(blocks: DataFrame) -> DataFrame:
    """Return the root `digest` of each `tree`. The root of a single-leaf tree is the leaf itself."""
    return blocks.where("blocks = 1").select("tree", "digest")


def with_merkle_paths(
    requests: DataFrame,
    blocks: DataFrame,
    shape: TreeShape,
    path_suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add the tree's `root` and the Merkle `path` of sibling digests to each request (`tree`, `position`, `row`).

    `path_suffixes` optionally gives each tree a `path` that continues from its root. Paths are propagated top-down
    through the tiers, once per required block, so leaf paths are built last and never shuffled.
    """
    roots = tree_roots(blocks).withColumnRenamed("digest", "root")
    roots = (
        roots.withColumn("path", F.array().cast(PATH_TYPE))
        if path_suffixes is None
        else roots.join(path_suffixes, "tree")
    )
    roots = roots.join(
        blocks.where("blocks = 1").select("tree", "tier", "block"), "tree"
    )
    roots, metrics = materialize_with_metrics(
        roots.select("tier", "tree", "block", "root", "path"), highest=F.max("tier")
    )
    block_paths = roots
    for tier in range(metrics["highest"] or 0, 0, -1):
        child_position = F.expr(f"position DIV {shape.block_leaves**tier}").alias(
            "position"
        )
        child_requests = (
            requests.select("tree", child_position)
            .distinct()
            .withColumn("row", F.lit(tier - 1))
        )
        child_paths = _resolve_tier_paths(
            child_requests, blocks, block_paths, shape, tier
        ).select("row", "tree", "position", "root", "path")
        block_paths = roots.union(child_paths)
    return _resolve_tier_paths(requests, blocks, block_paths, shape, 0)


def _block_number(shape: TreeShape) -> Column:
    return F.expr(f"position DIV {shape.block_leaves}").alias("block")


def _build_tier(nodes: DataFrame, shape: TreeShape, tier: int) -> DataFrame:
    """Build a tier of blocks from `nodes`, where `size` is the node count per tree. Root blocks have minimal height."""
    schema = StructType([nodes.schema["tree"], *StructType.fromDDL(_BLOCK_SCHEMA)])
    row_type = pa.struct(to_arrow_schema(schema))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (tree, block_index, size), block_rows in groupby(rows, itemgetter(0, 1, 2)):
            height = sum(
                shape.fanout**level < size for level in range(shape.block_height)
            )
            block = Block.build(
                shape.fanout, height, [digest for *_, digest in block_rows]
            )
            row = (
                tree,
                tier,
                block_index,
                -(-size // shape.block_leaves),
                height,
                block.width,
                block.nodes,
                block.root,
            )
            yield pa.RecordBatch.from_struct_array(pa.array([row], row_type))

    partitioned = nodes.withColumn("block", _block_number(shape)).repartition(
        "tree", "block"
    )
    sorted_nodes = partitioned.sortWithinPartitions("tree", "position")
    return sorted_nodes.select("tree", "block", "size", "digest").mapInArrow(
        build_blocks, schema
    )


def _resolve_tier_paths(
    requests: DataFrame,
    blocks: DataFrame,
    block_paths: DataFrame,
    shape: TreeShape,
    tier: int,
) -> DataFrame:
    """Read each requested leaf's path within its block in `tier`, then append that block's path from `block_paths`."""
    requests = requests.select("tree", "position", "row")
    schema = (
        StructType(list(requests.schema))
        .add("root", "binary")
        .add("path", DataType.fromDDL(PATH_TYPE))
    )
    path_type = to_arrow_type(schema["path"].dataType)

    def read_paths(leaves: pa.Table, block_table: pa.Table) -> pa.Table:
        paths, root = [], None
        if len(leaves) and len(block_table):
            (block_row,) = block_table.to_pylist()
            block = Block(
                shape.fanout,
                block_row["height"],
                block_row["width"],
                block_row["nodes"],
            )
            root = block_row["root"]
            path_suffix = [(step["left"], step["right"]) for step in block_row["path"]]
            for positions in batched(
                (leaves["position"].to_numpy() % shape.block_leaves).tolist(),
                _PATHS_PER_BATCH,
            ):
                paths.append(
                    pa.array(
                        [path + path_suffix for path in block.paths(list(positions))],
                        path_type,
                    )
                )
        paths = pa.chunked_array(paths, path_type)
        resolved = leaves.slice(0, len(paths)).drop_columns("block")
        return resolved.append_column(
            "root", pa.array([root] * len(paths), pa.binary())
        ).append_column("path", paths)

    block_keys = ["tree", "block"]
    tier_blocks = blocks.where(F.col("tier") == tier).join(
        block_paths, ["tier", *block_keys]
    )
    block_data = tier_blocks.select(
        *block_keys, "height", "width", "nodes", "root", "path"
    )
    block_requests = requests.withColumn("block", _block_number(shape))
    # Paths are much larger than the request rows, so partitions must not be coalesced based on input size.
    block_requests, block_data = (
        df.toDF(*df.columns).repartition(get_shuffle_partitions(df), *block_keys)
        for df in (block_requests, block_data)
    )
    return (
        block_requests.groupBy(*block_keys)
        .cogroup(block_data.groupBy(*block_keys))
        .applyInArrow(read_paths, schema)
    )
