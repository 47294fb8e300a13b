"""Tests for the attention-based quality classifier."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from terroir.llm import quality, queries
from terroir.llm.attention import GatedAttention
from terroir.llm.corpus import read_table
from terroir.llm.passages import PASSAGE_BYTES, extract_passage_features
from tests.llm.corpora import documents, prose, shouting, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_dataframe,
    group_rows,
    records,
    read_table_rows,
    collect_sorted_tuples,
)


def labels(spark, rows):
    return make_dataframe(spark, "doc_id bigint, quality int", rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 3, 5])
    targets = np.array([1.0, 0.0, 1.0])
    model = GatedAttention.fit(features, sizes, targets, steps=2)

    def compute_perturbed_loss(weight, delta):
        weight += delta
        scores = model.predict(features, sizes)[0]
        weight -= delta
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for name, gradient in model.gradients(features, sizes, targets).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_perturbed_loss(model.weights[name], delta)
            - compute_perturbed_loss(model.weights[name], -delta)
        ) / 2
        assert central_diff == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        ), name


def test_scores_match_reference_forward_pass(spark, odd_corpus):
    model = queries.train_quality_model(
        read_table(spark, odd_corpus, "documents"), odd_corpus
    )
    weights = model.weights

    def sigmoid(value: float) -> float:
        return 1 / (1 + math.exp(-value))

    def reference_score(text: str | None) -> float:
        exp_logits, outputs = [], []
        for passage in extract_passage_features(pa.array([text], pa.string()))[0]:
            inputs = ((passage - model.centre) / model.scale).tolist()
            units = zip(weights["encoder"].T.tolist(), weights["encoder_bias"])
            encoded = [
                math.tanh(math.sumprod(inputs, unit) + bias) for unit, bias in units
            ]
            gated = [
                math.tanh(math.sumprod(encoded, content))
                * sigmoid(math.sumprod(encoded, gate))
                for content, gate in zip(
                    weights["content"].T.tolist(), weights["gate"].T.tolist()
                )
            ]
            exp_logits.append(math.exp(math.sumprod(gated, weights["relevance"])))
            outputs.append(math.sumprod(encoded, weights["output"]))
        return sigmoid(
            math.sumprod(exp_logits, outputs) / sum(exp_logits)
            + weights["output_bias"][0]
        )

    rows = read_table_rows(odd_corpus, "documents")
    expected = [
        {"doc_id": row["doc_id"], "score": reference_score(row["text"])} for row in rows
    ]
    assert_same_rows(
        queries.quality_scores(spark, odd_corpus).select("doc_id", "score"),
        expected,
        1e-5,
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tiny_dir, tmp_path
):
    label_rows = [
        (
            row | {"quality": 1 - row["quality"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
            else row
        )
        for row in read_table_rows(tiny_dir, "labels")
    ]
    docs = [
        row | {"lang": "xx", "source": None}
        for row in read_table_rows(tiny_dir, "documents")
    ]
    for name, rows in {"labels.parquet": label_rows, "documents.parquet": docs}.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{tiny_dir}/{name}")),
            tmp_path / name,
        )
    assert collect_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(queries.quality_scores(spark, tiny_dir))


def test_passages_cover_text_and_are_independent_of_batching():
    texts = [None, "", "x" * (3 * PASSAGE_BYTES + 1), "again again", prose(1, 500)]
    features, counts = extract_passage_features(pa.array(texts))
    assert counts[:4].tolist() == [1, 1, 4, 1] and np.isfinite(features).all()
    assert np.array_equal(
        features,
        np.vstack(
            [
                extract_passage_features(pa.array([text], pa.string()))[0]
                for text in texts
            ]
        ),
    )


def test_classifies_held_out_documents_accurately(spark, corpus_dir):
    scored_rows = records(queries.quality_scores(spark, corpus_dir))
    assert len(scored_rows) == len(read_table_rows(corpus_dir, "documents"))
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_dir, "labels")
    }
    for row in scored_rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        assert row["held_out"] == (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
        )
    rows_by_label = group_rows(
        [
            {**row, "label": true_labels.get(row["doc_id"])}
            for row in scored_rows
            if row["held_out"]
        ],
        "label",
    )
    for label in (0, 1):
        assert (
            np.mean([row["predicted"] == label for row in rows_by_label[label]]) >= 0.95
        )


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    texts = [
        (i, f"{prose(i, 900)} {(prose, shouting)[i % 2](-i, 30)}") for i in range(80)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    model = quality.fit_quality_model(
        docs, labels(spark, [(i, 1 - i % 2) for i in range(60)])
    )
    for row in records(
        quality.score_quality(docs.filter("doc_id >= 60 AND doc_id % 2 = 1"), model)
    ):
        assert (
            sum(row["attention"]) == pytest.approx(1, abs=1e-5)
            and row["attention"][-1] > 0.5
        )
    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(i,) for i in range(0, 80, 2)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        GatedAttention,
        "fit",
        lambda features, sizes, targets: (features.tolist(), targets.tolist()),
    )
    docs = documents(
        spark,
        [(i, prose(i)[:100].encode("ascii", "replace").decode()) for i in range(50)]
        * 2,
    )
    labels_df = labels(spark, [(i, i % 2) for i in range(50)])
    sample = quality.fit_quality_model(docs, labels_df, max_documents=7)
    assert (
        len(sample[1]) == 7
        and quality.fit_quality_model(docs.repartition(5), labels_df, max_bytes=750)
        == sample
    )


def test_accepts_all_documents_without_usable_labels(spark, caplog):
    docs = documents(spark, [(1, shouting(1)), (None, None)])
    model = quality.fit_quality_model(
        docs, labels(spark, [(1, None), (None, 0), (2, 0)])
    )
    assert model is None and collect_sorted_tuples(
        quality.score_quality(docs, model), "score"
    ) == [(1.0,), (1.0,)]
    assert "no model" in caplog.text


def test_large_documents_do_not_exhaust_sample_byte_budget(spark, monkeypatch):
    monkeypatch.setattr(
        GatedAttention, "fit", lambda features, sizes, targets: sorted(targets)
    )
    docs = documents(spark, [(i, "x" * (60_000 if i < 10 else 100)) for i in range(50)])
    labels_df = labels(spark, [(i, int(i >= 10)) for i in range(50)])
    assert (
        quality.fit_quality_model(docs, labels_df, max_bytes=100_000) == [0] + [1] * 40
    )
