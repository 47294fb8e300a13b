"""Tests for the backoff automaton and count exchange against a dictionary-based reference model."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terroir.llm import language_model, queries
from terroir.llm.automaton import BackoffAutomaton, NGramIndex, Smoothing, count_ngrams
from terroir.llm.corpus import in_fold, read_table
from terroir.llm.count_exchange import CountExchange, distinct_keys
from terroir.llm.language_model import score_documents
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, records, collect_sorted_tuples

END_TOKEN = None


def reference_scores(
    rows: list[tuple], order: int = 3, smoothing: Smoothing = Smoothing()
) -> list[dict]:
    """Score (doc_id, text, held_out) rows by applying the interpolation formula directly."""
    sequences = [
        (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        for _, text, _ in rows
    ]

    def ngrams_ending_at(tokens, pos):
        return [
            tokens[start : pos + 1] for start in range(pos, max(pos - order, -1), -1)
        ]

    train_sequences = [tokens for tokens, row in zip(sequences, rows) if not row[2]]
    counts = Counter(
        ngram
        for tokens in train_sequences
        for pos in range(1, len(tokens))
        for ngram in ngrams_ending_at(tokens, pos)
    )
    total_tokens = sum(len(tokens) - 1 for tokens in train_sequences)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    scored_rows = []
    for (doc_id, _, held_out), tokens in zip(rows, sequences):
        metrics = {
            "n_tokens": len(tokens) - 1,
            "n_known": 0,
            "train_tokens": total_tokens,
            "base_score": 0.0,
            "score": 0.0,
        }
        for unigram, *higher_order in (
            ngrams_ending_at(tokens, pos) for pos in range(1, len(tokens))
        ):
            probability = (counts[unigram] + 1) / (total_tokens + vocab_size + 1)
            metrics["n_known"] += counts[unigram] > 0
            metrics["base_score"] += math.log10(probability)
            for ngram in (ngram for ngram in higher_order if counts[ngram[:-1]]):
                pseudocount = (
                    smoothing.strength * counts[ngram[:-1]] ** smoothing.exponent
                )
                probability = (counts[ngram] + pseudocount * probability) / (
                    counts[ngram[:-1]] + pseudocount
                )
            metrics["score"] += math.log10(probability)
        scored_rows.append({"doc_id": doc_id, "held_out": bool(held_out), **metrics})
    return scored_rows


def test_scores_match_reference(spark, corpus_dir):
    rows = collect_sorted_tuples(
        read_table(spark, corpus_dir, "documents").select(
            "doc_id", "text", in_fold(2, 7)
        )
    )
    expected = [
        row | {"score_per_token": row["score"] / row["n_tokens"]}
        for row in reference_scores(rows)
    ]
    assert_same_rows(queries.language_model_scores(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("order", "block_bytes", "max_radix"),
    [(1, 10**6, 2), (2, 2000, 100), (3, 300, 10), (5, 1000, 3)],
)
def test_scores_are_independent_of_block_size_and_radix(
    spark, order, block_bytes, max_radix
):
    rows = [(i, prose(i % 30, 10 * (i % 9)), i % 5 == 0 or None) for i in range(70)]
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    scored_df = score_documents(
        docs,
        F.when(F.col("doc_id") % 5 == 0, True),
        order,
        Smoothing(),
        block_bytes,
        max_radix,
    )
    assert_same_rows(scored_df, reference_scores(rows, order))


def test_identical_rows_do_not_overflow_a_block(spark, monkeypatch):
    original_scorer = language_model._scored

    def score_with_block_size(rows, *args):
        return original_scorer(
            rows.set_column(0, "doc_id", pa.repeat(len(rows), len(rows))), *args
        )

    monkeypatch.setattr(language_model, "_scored", score_with_block_size)
    docs = spark.range(400, numPartitions=4).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )
    scored_df = score_documents(docs, F.lit(False), block_bytes=800)
    assert (
        collect_sorted_tuples(scored_df, "doc_id", "train_tokens") == [(40, 800)] * 400
    )


def test_distinct_keys_distinguishes_low_order_bits():
    keys = np.random.default_rng(0).choice([3, 2**55, 2**55 + 1, 2**55 + 2], 5000)
    unique_keys, indices, inverse = distinct_keys(keys)
    assert (
        unique_keys.tolist() == keys[indices].tolist() == sorted(set(keys))
        and (unique_keys[inverse] == keys).all()
    )


def test_exchange_hops_increase_with_block_count():
    exchanges = [
        CountExchange.among(num_blocks, 100) for num_blocks in (0, 7, 100, 101, 10**6)
    ]
    assert [(exchange.radix, exchange.hops) for exchange in exchanges] == [
        (1, 1),
        (7, 1),
        (100, 1),
        (11, 2),
        (100, 3),
    ]


@pytest.mark.parametrize("history", ["", "a", "a b", "c a", "unknown b", "b unknown"])
def test_next_token_probabilities_sum_to_one(history):
    train_texts = ["a b c a b b", "b c", ""]
    probe_texts = [f"{history} {token}" for token in ("a", "b", "c", "new", "")]
    ngrams = NGramIndex(texts := pa.array(train_texts + probe_texts), 3)
    counts = ngrams.by_number(
        count_ngrams(texts, np.arange(8) < len(train_texts), 3)[1]
    )
    log_probs = BackoffAutomaton(ngrams, counts, 11, 4, Smoothing()).traverse(
        ngrams.tokens
    )
    next_token_positions = np.cumsum(ngrams.lengths)[len(train_texts) - 1 : -1] + len(
        history.split()
    )
    assert (10 ** log_probs[next_token_positions]).sum() == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = records(
        queries.language_model_scores(spark, sample_dir).filter("held_out")
    )
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.8


def test_all_tokens_are_unknown_without_training_data(spark):
    scored_df = score_documents(documents(spark, [(1, "a b a")]), F.lit(True))
    assert collect_sorted_tuples(scored_df) == [(1, True, 4, 0, 0, 0.0, 0.0)]
