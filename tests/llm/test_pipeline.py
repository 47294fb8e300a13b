"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from terroir.llm.corpus import read_table
from terroir.workspace import materialize
from tests.llm.corpora import (
    BOILERPLATE,
    CONFLICTING_COLUMN_NAMES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    docs = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, odd_corpus))
        stage_outputs.append(records(docs))
    high_quality, line_deduped, doc_deduped, decontaminated, packed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert high_quality.keys().isdisjoint(range(130, 142)) and (
        high_quality - line_deduped
    ).keys() <= {None, 10, 11, -(2**63)}
    texts = {row["doc_id"]: (row["text"], row["n_chars"]) for row in stage_outputs[1]}
    assert texts[142] == (prose(142), len(prose(142))) and texts[145][0].endswith(
        BOILERPLATE
    )
    assert (
        line_deduped[20],
        doc_deduped[20],
        doc_deduped[-(2**63)],
        doc_deduped[2**63 - 1],
    ) == (3, 1, 1, 0)
    assert {8, 13} <= doc_deduped.keys() - decontaminated.keys() and set(
        range(102, 130)
    ) <= decontaminated.keys() == packed.keys()
    assert all(
        row[name] == f"own {name}"
        for row in stage_outputs[3]
        for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(len(chunk["ids"]) == 4 * chunk["length"] for chunk in stage_outputs[4])


def test_dedup_keeps_one_intact_copy_and_no_fragments(spark, odd_corpus):
    menu = "\n".join(f"Item {i}" for i in range(60))
    duplicate_text = f"{prose(50)}\n{menu}"
    shared_body = "\n".join(prose(seed, 10) for seed in range(20))
    rows = [
        *((doc_id, duplicate_text) for doc_id in (1, 2, 3)),
        *(
            (doc_id, f"{shared_body}\n{prose(100 + doc_id, 10)}")
            for doc_id in (4, 5, 6)
        ),
        *[
            (7, f"{BOILERPLATE}\n"),
            (8, f"Short\nlines of\nits very own\n{BOILERPLATE}"),
            (9, BOILERPLATE),
            (10, ""),
        ],
    ]
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, odd_corpus))
    assert collect_sorted_tuples(docs) == [
        rows[2],
        rows[5],
        (8, "Short\nlines of\nits very own"),
        *rows[-2:],
    ]


def test_empty_tables_pass_through_every_stage(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
