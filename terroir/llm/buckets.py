"""Candidate pair generation within buckets, limited to the comparisons needed to find connected components.

A members table has one row per `bucket` and `node`, with the node's current `component`, its `n_shingles` and its
`reach`: an upper bound on its shingle overlap with any match that must be found through this bucket.

A pairs table has the nodes `src` and `dst`, and `link`, the edge a match would add between their components. Pairs
must satisfy `signature_filter`, a predicate on the structs `one` and `other`, which hold each node's `signature`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.evaluation import get_shuffle_partitions
from terroir.operators.joins import join_lookup
from terroir.workspace import materialize

NODE_COLUMNS = ["node", "component", "n_shingles"]


def meets_similarity_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check whether two sets reach `percent` Jaccard similarity, given their overlap and the sum of their sizes."""
    return (100 + percent) * overlap >= percent * total_size


def hub_pairs(
    members: DataFrame, nodes: DataFrame, percent: int, signature_filter: Column
) -> DataFrame:
    """Return candidate pairs of each member and its bucket's hub, the node with the lowest ID."""
    hubs = members.groupBy("bucket").agg(F.min("node").alias("dst"))
    hub_edges = (
        join_lookup(members, hubs, ["bucket"])
        .selectExpr("node AS src", "dst")
        .filter("src != dst")
        .distinct()
    )
    node_attrs = nodes.select(
        "node", F.struct(*NODE_COLUMNS, F.col("n_shingles").alias("reach"), "signature")
    )
    pairs = hub_edges.join(node_attrs.toDF("dst", "other"), "dst").join(
        node_attrs.toDF("src", "one"), "src"
    )
    return _filter_candidate_pairs(pairs, percent, signature_filter)


def get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain more than one component.

    Adds the bucket's `size`, `is_stray` for members outside the bucket's largest component, and `strays`, the number
    of such members in the bucket.
    """
    largest = F.max(F.struct("count", "component")).alias("largest")
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), largest)
    )
    bucket_stats = bucket_stats.withColumn(
        "strays", F.col("size") - F.col("largest.count")
    ).filter("strays > 0")
    is_outside_largest = F.col("component") != F.col("largest.component")
    return (
        join_lookup(members, bucket_stats, ["bucket"])
        .withColumn("is_stray", is_outside_largest)
        .drop("largest")
    )


def bucket_by_rare_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Apply prefix filtering: assign each node to one bucket for each of its rarest `shingles`.

    With all sets in the same global order, the first shingle that two similar sets share must come early enough in
    both to leave the required overlap (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
    detection", 2008). No similar pair is missed, texts that share only a common passage are no longer compared, and a
    text with too many unique shingles gets no bucket at all.
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("bucket"))
    with_counts = postings.join(
        materialize(postings.groupBy("bucket").count().filter("count > 1")), "bucket"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    shared_shingles = with_counts.groupBy("node").agg(
        rarest_first.alias("shared"), F.count("*").alias("n_shared")
    )
    ranked = shared_shingles.join(shingle_sets, "node").selectExpr(
        *NODE_COLUMNS, "n_shared", "posexplode(shared) AS (place, bucket)"
    )
    members = ranked.selectExpr("bucket", *NODE_COLUMNS, "n_shared - place AS reach")
    members = materialize(
        members.filter(100 * F.col("reach") >= percent * F.col("n_shingles"))
    )
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    could_match = meets_similarity_threshold(
        F.col("reach"), F.col("n_shingles") + F.col("smallest"), percent
    )
    return materialize(
        join_lookup(members, min_sizes, ["bucket"]).filter(could_match).drop("smallest")
    )


def cross_component_pairs(
    members: DataFrame,
    nodes: DataFrame,
    percent: int,
    signature_filter: Column,
    tile_size: int,
) -> DataFrame:
    """Return candidate pairs that share a bucket but not a component, given the output of `get_unresolved_members`.

    Each bucket is split into tiles of about `tile_size` `is_stray` members by `tile_size` members, so its comparisons
    can be spread across tasks. The join emits only the pairs that pass the filters.
    """

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / tile_size))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile_size) - 1))

    with_signatures = materialize(
        members.join(nodes.select("node", "signature"), "node")
    )
    join_keys = ["bucket", "row", "column"]
    member_struct = F.struct(*NODE_COLUMNS, "reach", "is_stray", "signature")
    left = with_signatures.filter("is_stray").select(
        "bucket", hash_to_block("strays"), explode_blocks("size"), member_struct
    )
    right = with_signatures.select(
        "bucket", explode_blocks("strays"), hash_to_block("size"), member_struct
    )
    left, right = (
        side.toDF(*join_keys, name).repartition(
            get_shuffle_partitions(members), *join_keys
        )
        for side, name in [(left, "one"), (right, "other")]
    )
    needs_comparison = F.expr(
        "one.component != other.component AND (one.node < other.node OR NOT other.is_stray)"
    )
    endpoints = {
        "src": F.greatest("one.node", "other.node"),
        "dst": F.least("one.node", "other.node"),
    }
    return _filter_candidate_pairs(
        left.join(right, join_keys).filter(needs_comparison).withColumns(endpoints),
        percent,
        signature_filter,
    ).distinct()


def _filter_candidate_pairs(
    pairs: DataFrame, percent: int, signature_filter: Column
) -> DataFrame:
    max_overlap = F.least("one.reach", "other.reach")
    total_size = F.expr("one.n_shingles + other.n_shingles")
    components = "one.component", "other.component"
    link = F.struct(
        F.greatest(*components).alias("src"), F.least(*components).alias("dst")
    )
    return pairs.filter(
        meets_similarity_threshold(max_overlap, total_size, percent) & signature_filter
    ).select("src", "dst", link.alias("link"))
