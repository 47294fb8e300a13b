"""Near-duplicate detection with MinHash locality-sensitive hashing (LSH).

Texts with identical shingle sets are collapsed first. Sets whose MinHash values agree in a whole band share a bucket.
A candidate pair from a bucket becomes an edge if its signatures are similar and its full sets confirm the match.

Buckets are not expanded into all pairs. Members are first compared with a single hub, which resolves a near-duplicate
cluster of any size with a few comparisons per member. Only members still in different components are compared further.

Texts are never shuffled and are read twice: once for their MinHash values, and once for the candidates' full sets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm import buckets
from terroir.llm.corpus import document_key, keep_group_representatives
from terroir.llm.hash_filter import HashFilter
from terroir.llm.signatures import PLANES, MinHash
from terroir.llm.stars import star_components
from terroir.llm.words import sizes_to_offsets, iter_batch_slices
from terroir.operators.evaluation import spread
from terroir.operators.joins import join_lookup
from terroir.workspace import materialize, materialize_with_metrics

DEFAULT_MINHASH = MinHash()

_SKETCH_SCHEMA = (
    "n_shingles bigint, content binary, bands array<bigint>, signature array<bigint>"
)


def group_similar_texts(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    crowd: int = 32,
    tile: int = 512,
) -> DataFrame:
    """Group documents into connected components of near-duplicates, as defined by `minhash`.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are identified by 64-bit hashes. Returns
    one row per input row: its `document` key, `doc_id`, `n_shingles`, the group's smallest id as `component_id`, and
    `leads`, which marks the group's representative.

    `crowd` and `tile` affect only performance. A bucket with more than `crowd` members that hub comparisons leave
    unresolved is usually caused by a common passage, so its members are rebucketed by their rare shingles, which
    loses no edges. The rest are compared in `tile` x `tile` blocks. The cost is quadratic only among texts that all
    fall just below the similarity threshold and have almost no unique shingles.

    Texts that are null or contain no words have no shingles and match nothing. Texts are never truncated. Null ids
    sort last, and duplicate rows get identical results. Other columns are ignored, and empty input returns no rows.
    """
    texts = spread(docs.select("doc_id", "text")).select(document_key(), "text")
    sketches = materialize(_compute_sketches(texts, minhash))
    distinct_sets = materialize(_distinct_sets(sketches))
    nodes = materialize(_build_candidate_nodes(distinct_sets))
    labelled = _SimilarityGraph(
        materialize(_compute_shingle_sets(texts, nodes, minhash)), minhash
    ).components(nodes, crowd, tile)

    with_representative = join_lookup(
        labelled,
        labelled.groupBy("component").agg(_first_document().alias("leader")),
        ["component"],
    )
    representatives = distinct_sets.join(
        with_representative.select("content", "leader"), "content", "left"
    )
    representatives = representatives.select(
        "content", F.coalesce("leader", "document").alias("leader")
    )
    representative = F.coalesce("leader", "document")
    return join_lookup(sketches, representatives, ["content"], "left").select(
        "document",
        "document.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (F.col("document") == representative).alias("leads"),
    )


def drop_similar_texts(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_similar_texts` group, even if that row is duplicated."""
    return keep_group_representatives(docs, group_similar_texts(docs, minhash))


@dataclass(frozen=True)
class _SimilarityGraph:
    """A near-duplicate graph whose edges are verified against the full shingle `sets` (`node`, `shingles`)."""

    sets: DataFrame
    minhash: MinHash

    def components(self, nodes: DataFrame, crowd: int, tile: int) -> DataFrame:
        """Label each node with its connected `component`."""
        threshold_pct = self.minhash.percent
        is_similar = self._signatures_alike()
        nodes = nodes.withColumn("component", F.col("node"))
        nodes = self._merge(
            nodes,
            buckets.hub_pairs(
                _explode_buckets(nodes), nodes, threshold_pct, is_similar
            ),
        )
        unresolved, metrics = materialize_with_metrics(
            buckets.get_unresolved_members(_explode_buckets(nodes)),
            largest=F.max("size"),
        )
        if not metrics["largest"]:
            return nodes
        if metrics["largest"] > crowd:
            oversized = (
                unresolved.filter(F.col("size") > crowd)
                .select(*buckets.NODE_COLUMNS)
                .dropDuplicates(["node"])
            )
            rebucketed = buckets.bucket_by_rare_shingles(
                materialize(oversized.join(self.sets, "node")), threshold_pct
            )
            unresolved = unresolved.filter(F.col("size") <= crowd).unionByName(
                buckets.get_unresolved_members(rebucketed)
            )
        return self._merge(
            nodes,
            buckets.cross_component_pairs(
                unresolved, nodes, threshold_pct, is_similar, tile
            ),
        )

    def _signatures_alike(self) -> Column:
        """Check that `one` and `other` differ in at most `most_differing` MinHash values, comparing 64 at a time."""
        width = self.minhash.words_per_plane
        diff_masks = (
            " | ".join(
                f"(one.signature[{i}] ^ other.signature[{i}])"
                for i in range(word, PLANES * width, width)
            )
            for word in range(width)
        )
        return (
            F.expr(" + ".join(f"bit_count({mask})" for mask in diff_masks))
            <= self.minhash.most_differing
        )

    def _merge(self, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate `pairs` against the full sets and return `nodes` with the matching components merged."""
        pair_sets = pairs.join(self.sets.toDF("src", "one"), "src").join(
            self.sets.toDF("dst", "other"), "dst"
        )
        overlap = F.expr("bigint(size(array_intersect(one, other)))")
        total_size = F.expr("bigint(size(one)) + size(other)")
        edges = pair_sets.filter(
            buckets.meets_similarity_threshold(
                overlap, total_size, self.minhash.percent
            )
        ).select("link.*")
        merged = join_lookup(
            nodes,
            star_components(edges).toDF("component", "merged"),
            ["component"],
            "left",
        )
        return materialize(
            merged.withColumn("component", F.coalesce("merged", "component")).drop(
                "merged"
            )
        )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the shingle count, 128-bit `content` hash, band keys and signature of each document's shingle set."""

    def build_sketch_columns(sets: list[np.ndarray]) -> dict:
        min_hashes = minhash.minima(sets)
        matrices = {
            "bands": minhash.band_keys(min_hashes),
            "signature": minhash.signatures(min_hashes),
        }
        return {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "content": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            **{
                name: _list_array(matrix.ravel(), [matrix.shape[1]] * len(matrix))
                for name, matrix in matrices.items()
            },
        }

    return _map_shingle_sets(texts, minhash, build_sketch_columns, _SKETCH_SCHEMA)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a unique `number` and its first `document`."""
    sketch_cols = (
        F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("content")
        .agg(_first_document().alias("document"), *sketch_cols)
    )
    return distinct_sets.withColumn("number", F.monotonically_increasing_id())


def _build_candidate_nodes(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share a bucket with another set, with their `buckets` and a `node` id.

    Sets with the largest total bucket size come first and so become hubs. Among variants of one text this picks
    the most typical, which the others are most likely to match.
    """
    banded = distinct_sets.select("number", F.explode("bands").alias("bucket"))
    collisions = banded.join(
        materialize(banded.groupBy("bucket").count().filter("count > 1")), "bucket"
    )
    bucket_stats = collisions.groupBy("number").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
    )
    ranked = (
        distinct_sets.drop("bands")
        .join(bucket_stats, "number")
        .orderBy(F.desc("company"), "content")
    )
    return ranked.withColumn("node", F.monotonically_increasing_id()).drop(
        "number", "company"
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "explode(buckets) AS bucket", *buckets.NODE_COLUMNS, "n_shingles AS reach"
    )


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute the `shingles` of each `node`. Most non-candidate texts are filtered out map-side."""
    candidate_filter = HashFilter.of(nodes, F.xxhash64("document"))

    def filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(candidate_filter.admits(batch["key"].to_numpy()))

    def build_shingles_column(sets: list[np.ndarray]) -> dict:
        return {
            "shingles": _list_array(
                np.concatenate(sets), [len(shingles) for shingles in sets]
            )
        }

    keyed = texts.withColumn("key", F.xxhash64("document"))
    sets = _map_shingle_sets(
        keyed,
        minhash,
        build_shingles_column,
        "shingles array<bigint>",
        filter_candidates,
    ).dropDuplicates(["document"])
    return sets.join(nodes, "document").select("node", "shingles")


def _map_shingle_sets(
    texts: DataFrame,
    minhash: MinHash,
    build_columns: Callable[[list[np.ndarray]], dict],
    schema: str,
    prefilter: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Return each `document` that passes `prefilter`, with the columns `build_columns` derives from its shingle set."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows]
            for batch in map(prefilter, batches)
            for rows in iter_batch_slices(batch["text"])
        ):
            yield pa.record_batch(
                {
                    "document": sub_batch["document"],
                    **build_columns(minhash.shingle_sets(sub_batch["text"])),
                }
            )

    return texts.mapInArrow(
        map_batches,
        f"document {texts.schema['document'].dataType.simpleString()}, {schema}",
    )


def _first_document() -> Column:
    return F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]


def _list_array(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.array(sizes)).astype(np.int32), values
    )
