"""Tests for SimHash fingerprints and the trie self-join against a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from terroir.llm import queries, simhash
from terroir.llm.hamming_trie import link_fingerprints
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import make_dataframe, read_table_rows, collect_sorted_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall("[^ \t-\r]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def group_by_component(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def test_groups_match_brute_force(spark, corpus_dir):
    doc_fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_table_rows(corpus_dir, "documents")
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = group_by_component(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )

    def get_representative_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{fingerprint:016x}", get_representative_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert (
        Counter(collect_sorted_tuples(queries.near_copy_groups(spark, corpus_dir)))
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "task_size"),
    [(0, 10**6), (1, 10**6), (2, 60), (3, 10**6), (5, 10**6)],
)
def test_trie_join_components_match_brute_force(spark, max_distance, task_size):
    rng = random.Random(max_distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1, 2**64 - 2}
    for _ in range(300):
        fingerprint = rng.getrandbits(64)
        for _ in range(3):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges = collect_sorted_tuples(
        link_fingerprints(
            make_dataframe(spark, "fingerprint long", zip(signed * 2)),
            max_distance,
            task_size,
        )
    )
    assert group_by_component(signed, edges) == group_by_component(
        signed, find_pairs_within_distance(signed, max_distance)
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    edges = collect_sorted_tuples(
        link_fingerprints(spark.range(1024).toDF("fingerprint"), 2)
    )
    assert (
        len(edges) <= 2 * 1023
        and len(group_by_component(range(1024), edges)[0]) == 1024
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(1, 5000)
    rows = [
        (5, long_text),
        (3, long_text.replace(" ", "\n") + " more"),
        (None, long_text),
        *[(7, prose(2))] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (7, prose(3)), (None, prose(4)), (8, None), (9, " ")])
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [rows[1], rows[3], (7, prose(3)), (None, prose(4)), (8, None)]
    assert Counter(collect_sorted_tuples(deduped_df, "doc_id", "text")) == Counter(
        expected
    )
