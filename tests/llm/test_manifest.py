"""Tests for manifests against reference Merkle trees built level by level. All documents and edits are synthetic."""

import numpy as np
import pytest

from terroir.llm import manifest, queries
from terroir.llm.corpus import SCHEMAS, read_table
from terroir.llm.hash_forest import TreeShape
from terroir.llm.veb_layout import Block, node_offsets, tree_size
from tests.llm import plain
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_table_rows,
    collect_sorted_tuples,
)


def document(
    doc_id: int | None, lang: str | None = "en", text: str | None = "Some text"
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": "web", "n_chars": 9}


def test_veb_layout_stores_top_half_before_subtrees():
    offsets_by_depth = [
        node_offsets(2, 4, depth, np.arange(2**depth)).tolist() for depth in range(4)
    ]
    assert offsets_by_depth == [
        [0],
        [1, 2],
        [3, 6, 9, 12],
        [4, 5, 7, 8, 10, 11, 13, 14],
    ]


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (2, 9), (3, 6), (8, 5)])
def test_node_offsets_are_unique_and_contiguous(fanout, levels):
    offsets = np.concatenate(
        [
            node_offsets(fanout, levels, depth, np.arange(fanout**depth))
            for depth in range(levels)
        ]
    )
    assert sorted(offsets) == list(range(tree_size(fanout, levels)))


@pytest.mark.parametrize(
    ("width", "height"), [(1, 0), (2, 1), (8, 1), (9, 2), (64, 2), (65, 3), (513, 4)]
)
def test_block_matches_reference_merkle_tree(width, height):
    leaves = [plain.sha256(str(i)) for i in range(width)]
    block = Block.build(8, height, [bytes.fromhex(leaf) for leaf in leaves])
    root, paths = plain.build_merkle_tree(leaves, 8)
    assert block.root.hex() == root
    assert block.paths(list(range(width))) == [
        [tuple(step.values()) for step in path] for path in paths
    ]


def test_sample_documents_are_all_verified(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    assert_same_rows(
        queries.delivery_audit(spark, sample_dir), plain.delivery_audit(rows, rows)
    )


def test_manifest_includes_all_edge_case_rows(spark, odd_corpus):
    built_manifest = manifest.build_manifest(
        with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    )
    assert_same_rows(
        manifest.build_proofs(built_manifest),
        plain.build_merkle_proofs(read_table_rows(odd_corpus, "documents")),
    )


def test_multi_tier_manifest_round_trips_through_storage(spark, tmp_path, many_tasks):
    lang_counts = {
        None: 1,
        "": 2,
        "Z": 4,
        "de": 5,
        "en": 16,
        "fr": 17,
        "é": 37,
        "￮": 1,
        "🙂": 3,
    }
    rows = [
        document(100 * lang_index - 50 * i, lang)
        for lang_index, lang in enumerate(lang_counts)
        for i in range(lang_counts[lang])
    ]
    built_manifest = manifest.build_manifest(
        make_dataframe(spark, SCHEMAS["documents"], rows), shape=TreeShape(2, 2)
    )
    built_manifest.write(str(tmp_path))
    loaded_manifest = manifest.Manifest.read(spark, str(tmp_path))
    expected = plain.build_merkle_proofs(rows, 2)
    assert loaded_manifest.root() == expected[0]["root"]
    assert_same_rows(manifest.build_proofs(loaded_manifest), expected)
    selected_proofs = manifest.build_proofs(
        loaded_manifest, make_dataframe(spark, "doc_id bigint", [(0,), (0,), (7,)])
    )
    assert_same_rows(
        selected_proofs, [entry for entry in expected if entry["doc_id"] == 0]
    )


def test_modified_moved_and_unknown_rows_fail_verification(spark):
    rows = [
        document(1),
        document(2),
        document(3, text=None),
        document(4),
        document(4, text="Other"),
        document(None),
    ]
    delivery = [
        document(1, text="some text"),
        document(2, "fr"),
        document(3, text=""),
        *rows[3:],
        rows[3],
        document(9),
    ]
    built_manifest = manifest.build_manifest(
        make_dataframe(spark, SCHEMAS["documents"], rows)
    )
    result_df = manifest.verify(
        built_manifest,
        with_conflicting_columns(make_dataframe(spark, SCHEMAS["documents"], delivery)),
    )
    expected = [
        (None, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
        (4, True),
        (4, True),
        (9, False),
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "verified") == expected


def test_deleted_and_modified_rows_are_reported_missing(spark):
    rows = [document(1), document(2, None), document(3), document(None)]
    built_manifest = manifest.build_manifest(
        make_dataframe(spark, SCHEMAS["documents"], rows)
    )
    delivery_df = make_dataframe(
        spark, SCHEMAS["documents"], [document(1, text=""), rows[2], rows[2], rows[3]]
    )
    expected = [(row["doc_id"], row["lang"], plain.leaf_hash(row)) for row in rows[:2]]
    assert (
        collect_sorted_tuples(
            manifest.find_missing_entries(
                built_manifest, with_conflicting_columns(delivery_df)
            )
        )
        == expected
    )


def test_empty_table_has_no_root(spark, empty_corpus):
    assert (
        manifest.build_manifest(read_table(spark, empty_corpus, "documents")).root()
        is None
    )
