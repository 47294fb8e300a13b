"""Tests for the source divergence audit against dense term distributions. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from terroir.llm import divergence, queries
from terroir.llm.corpus import SCHEMAS, read_table
from terroir.llm.pattern_tree import PatternTree
from terroir.llm.words import sizes_to_offsets
from tests.llm import plain
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, read_table_rows


def test_pattern_tree_shares_prefix_nodes_and_counts_all_pairs():
    rows = [[0, 1, 2], [0, 1, 3], [0, 1], [1, 2], [4], []]
    multiplicities = [2, 3, 5, 7, 11, 13]
    items = np.array([item for row in rows for item in row])
    offsets = sizes_to_offsets(np.array([len(row) for row in rows]))
    tree = PatternTree.of_rows(items, offsets, np.array(multiplicities))
    actual = Counter()
    expected = Counter()
    ancestor_pairs = [
        pair for level in tree.nodes_and_ancestors() for pair in zip(*level)
    ]
    for node, ancestor in ancestor_pairs:
        actual[tree.items[ancestor], tree.items[node]] += tree.weights[node]
    for row, multiplicity in zip(rows, multiplicities):
        expected.update(dict.fromkeys(combinations(row, 2), multiplicity))
    assert (len(tree.items), len(ancestor_pairs), actual) == (7, 6, expected)


def test_matches_reference_on_sample_documents(spark, sample_dir):
    expected = plain.source_divergence(
        read_table_rows(sample_dir, "documents"), 30, 5, 50
    )
    assert_same_rows(queries.source_divergence(spark, sample_dir), expected)


def test_matches_reference_on_edge_cases(spark, odd_corpus):
    docs_df = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    expected = plain.source_divergence(
        read_table_rows(odd_corpus, "documents"), 1, 2, 7
    )
    assert_same_rows(divergence.audit_sources(docs_df, 1, 2, 7), expected)


def test_handles_sparse_sources_ties_and_empty_vocabularies(spark, many_tasks):
    rng = random.Random(2)
    terms = ["a", "B", "é", "É", "￮", "🙂", "no\xa0break", "x1y", "z_z", "rare"]
    rows = [
        {
            "lang": "en",
            "source": f"s{rng.randrange(25)}",
            "text": " ".join(rng.choices(terms, k=rng.randrange(6))),
        }
        for _ in range(80)
    ]
    rows += [
        {"lang": "en", "source": "silent", "text": None},
        {"lang": "de", "source": "only", "text": "ja"},
    ]
    rows += [
        {"lang": None, "source": source, "text": "12"} for source in (None, "", "b")
    ]
    result_df = divergence.audit_sources(
        make_dataframe(spark, SCHEMAS["documents"], rows), 3, 5, 2
    )
    assert_same_rows(result_df, plain.source_divergence(rows, 3, 5, 2))


def test_rejects_zero_smoothing(spark, empty_corpus):
    with pytest.raises(ValueError):
        divergence.audit_sources(
            read_table(spark, empty_corpus, "documents"), smoothing=0
        )
