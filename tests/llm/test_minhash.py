"""Tests for MinHash grouping against a brute-force pairwise comparison. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from terroir.llm import minhash, queries
from terroir.llm.signatures import MinHash
from terroir.llm.stars import star_components
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    read_table_rows,
    collect_sorted_tuples,
)

PAIRS = queries.WORD_PAIRS


def make_word_sequence(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def assert_groups(spark, rows, settings=PAIRS, **options):
    groups = minhash.group_similar_texts(
        with_conflicting_columns(documents(spark, rows)), settings, **options
    )
    expected = plain.similar_text_groups(rows, settings.shingle_words, settings.percent)
    assert_same_rows(groups.select("doc_id", "n_shingles", "component_id"), expected)


@pytest.fixture
def confirmations(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies using their full shingle sets."""
    pair_counts = []
    original_merge = minhash._SimilarityGraph._merge

    def count_and_merge(graph, components, pairs):
        pair_counts.append(pairs.count())
        return original_merge(graph, components, pairs)

    monkeypatch.setattr(minhash._SimilarityGraph, "_merge", count_and_merge)
    return pair_counts


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        row | {"kept": row["doc_id"] == row["component_id"]}
        for row in plain.similar_text_groups(rows, 2)
    ]
    assert_same_rows(queries.similar_text_groups(spark, sample_dir), expected)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    at_threshold = [
        (300, make_word_sequence(0, 101, "a")),
        (301, make_word_sequence(0, 81, "a")),
    ]
    below_threshold = [
        (302, make_word_sequence(0, 101, "b")),
        (303, make_word_sequence(0, 80, "b")),
    ]
    chain = [
        (400 + (7 * i) % 30, make_word_sequence(10 * i, 10 * i + 100))
        for i in range(30)
    ]
    assert_groups(spark, EDGE_CASE_DOCUMENTS + at_threshold + below_threshold + chain)


def test_finds_edges_between_non_hub_members_of_skewed_buckets(spark, many_tasks):
    rng = random.Random(5)
    texts = [make_word_sequence(0, 60).split()]
    for i in range(150):
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(1, 5)):
            variant[rng.randrange(60)] = f"x{i}"
        texts.append(variant)
    assert_groups(spark, list(enumerate(map(" ".join, texts))), crowd=4, tile=4)


def test_large_group_and_shared_passage_need_few_comparisons(spark, confirmations):
    variants = [
        (doc_id, f"{make_word_sequence(0, 80)} own{doc_id}") for doc_id in range(500)
    ]
    shared_passage_rows = [
        (
            doc_id,
            f"{make_word_sequence(0, 80, 'p')} {make_word_sequence(0, 14, f'q{doc_id}_')}",
        )
        for doc_id in range(500, 1000)
    ]
    assert_groups(
        spark,
        [*variants, *shared_passage_rows, (1000, f"{shared_passage_rows[7][1]} more")],
        crowd=32,
    )
    assert sum(confirmations) < 10 * 1000


def test_variants_just_below_threshold_are_not_compared_with_entire_group(
    spark, confirmations
):
    rng, rows = random.Random(9), []
    for doc_id in range(600):
        words = make_word_sequence(0, 120).split()
        for pos in rng.sample(range(1, 119, 2), 7 if doc_id % 2 else 1):
            words[pos] = f"own{doc_id}"
        rows.append((doc_id, " ".join(words)))
    assert_groups(spark, rows)
    assert sum(confirmations) < 300 * 300 / 4


def test_drop_similar_texts_keeps_one_full_row_per_group(spark):
    rows = [
        (3, make_word_sequence(0, 100)),
        (2, make_word_sequence(1, 100)),
        (2, make_word_sequence(1, 100)),
        (5, None),
        (6, ""),
        (None, "alone"),
    ]
    deduped_rows = records(
        minhash.drop_similar_texts(with_conflicting_columns(documents(spark, rows)))
    )
    assert sorted((row["doc_id"] for row in deduped_rows), key=plain.nulls_last) == [
        2,
        5,
        6,
        None,
    ]
    assert all(
        row[name] == f"own {name}"
        for row in deduped_rows
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_signatures_estimate_jaccard_and_pairs_at_threshold_are_candidates():
    texts = [
        make_word_sequence(0, end, f"s{pair}_")
        for pair in range(400)
        for end in (101, 81)
    ]
    signatures = PAIRS.minima(PAIRS.shingle_sets(pa.array(texts)))
    mismatches = (signatures[::2] != signatures[1::2]).sum(axis=1)
    band_keys = PAIRS.band_keys(signatures)
    assert mismatches.mean() == pytest.approx(0.2 * signatures.shape[1], rel=0.02)
    assert (
        mismatches.max() <= PAIRS.most_differing
        and (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    )


def test_signatures_are_independent_of_batching():
    shingle_sets = PAIRS.shingle_sets(
        pa.array(
            [
                None,
                make_word_sequence(0, 70_000),
                "",
                "a b",
                make_word_sequence(5, 40_000),
            ]
        )
    )
    assert np.array_equal(
        PAIRS.minima(shingle_sets),
        np.vstack([PAIRS.minima([shingles]) for shingles in shingle_sets]),
    )


def test_star_components_labels_each_component_with_min_node(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 300), rng.randrange(300, 400)) for _ in range(150)),
    ]
    expected = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = star_components(
        make_dataframe(spark, "src bigint, dst bigint", [*edges, *edges[:5], (7, 7)])
    )
    assert dict(collect_sorted_tuples(components_df)) == {
        node: min(members) for node, members in expected.items()
    }


@pytest.mark.parametrize(
    "settings",
    [{"shingle_words": 0}, {"percent": 100}, {"band_rows": 0}, {"miss_rate": 0}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
