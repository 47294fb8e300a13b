"""Tests for the winnowing match guarantee and contaminated span detection."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terroir.llm import decontamination
from terroir.llm.decontamination import drop_contaminated, find_contamination
from terroir.llm.winnowing import winnow
from terroir.llm.words import split_words
from tests.llm.corpora import QUESTION, documents, prose, with_conflicting_columns
from tests.support import make_dataframe, records, collect_sorted_tuples

WORDS = st.lists(st.sampled_from("abc"), max_size=15)


def benchmark(spark, rows):
    return make_dataframe(spark, "item_id bigint, text string", rows)


def fingerprints(*texts: str) -> list[set[int]]:
    winnowed = winnow(
        split_words(pa.array(texts), b" \n"), {10: np.ones(len(texts), bool)}, 6
    )
    return [
        {entry["fingerprint"] for entry in entries} for entries in winnowed.to_pylist()
    ]


@settings(deadline=None)
@given(WORDS, st.lists(st.sampled_from("abc"), min_size=10, max_size=10), WORDS)
def test_shared_span_always_yields_common_fingerprint(prefix, shared_span, suffix):
    span_hashes, doc_hashes = fingerprints(
        " ".join(shared_span), " ".join(prefix + shared_span + suffix)
    )
    assert len(span_hashes) == 1 and span_hashes <= doc_hashes


def test_winnowing_selects_about_one_third_of_ngrams():
    assert 900 < len(fingerprints(prose(1, 3000))[0]) < 1100


@pytest.mark.parametrize(("gram_words", "filter_bits"), [(1, 27), (4, 1), (9, 10)])
def test_spans_match_brute_force_search(spark, gram_words, filter_bits):
    rng = random.Random(gram_words)
    docs = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(80)] + [["a"] * 50]
    items = [rng.choices("abc", k=size) for size in (4, 5, 6, 7, 20, 30)] + [["a"] * 9]
    windows = {
        (i, *item[pos : pos + 6])
        for i, item in enumerate(items)
        for pos in range(max(1, len(item) - 5))
    }
    input_dfs = documents(spark, enumerate(map(" ".join, docs))), benchmark(
        spark, enumerate(map("-".join, items))
    )
    for row in records(find_contamination(*input_dfs, 6, gram_words, filter_bits)):
        words = docs[row["doc_id"]]
        matches = [
            (i, pos, len(w))
            for i, *w in windows
            for pos in range(len(words))
            if words[pos : pos + len(w)] == w
        ]
        hits = sorted(
            {pos + offset for _, pos, size in matches for offset in range(size)}
        )
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == hits
        assert all(span["end"] not in hits for span in row["spans"])
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            len(words),
            len(hits),
            sorted({i for i, *_ in matches}),
        )


def test_drops_rows_with_ten_word_overlap_but_not_nine(spark):
    nine_gram, ten_gram = (" ".join(QUESTION.split()[3 : 3 + size]) for size in (9, 10))
    clean_rows = [(None, None), (1, nine_gram), (2, prose(2)), (2, prose(2))]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*clean_rows, (2, f"{prose(2)} {ten_gram}"), (None, ten_gram.upper())],
        )
    )
    result_df = drop_contaminated(
        docs_df, with_conflicting_columns(benchmark(spark, [(None, QUESTION)]))
    )
    assert (
        result_df.columns == docs_df.columns
        and collect_sorted_tuples(result_df, "doc_id", "text") == clean_rows
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 6


def test_instruction_shared_by_all_items_does_not_cause_join_fanout(spark, monkeypatch):
    join_counts = []
    original_overlaps = decontamination._overlaps
    monkeypatch.setattr(
        decontamination,
        "_overlaps",
        lambda df: join_counts.append(df.count()) or original_overlaps(df),
    )
    instruction = "read the passage below and pick the one best answer now"
    items = [(item_id, f"{instruction} item{item_id}") for item_id in range(1000)]
    docs = [(doc_id, f"{instruction} doc{doc_id} " * 10) for doc_id in range(200)]
    result_df = find_contamination(
        documents(spark, [*docs, (200, items[7][1][9:])]), benchmark(spark, items)
    )
    all_item_matches = [(doc_id, 110, list(range(1000))) for doc_id, _ in docs]
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit", "items") == [
        *all_item_matches,
        (200, 10, [7]),
    ]
    assert join_counts == [200 * 10 * 2 + 1]
