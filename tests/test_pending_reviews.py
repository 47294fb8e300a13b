"""Tests for finding unscored reviews in a store with upserts. The reviews are synthetic."""

from terroir.plans.reviews import sentiment
from terroir.plans.reviews.store import CURRENT_INDEX, open_store
from tests.models import NO_BACKOFF_POLICY, make_constant_model
from tests.support import make_dataframe, collect_sorted_tuples


def test_score_pending_scans_store_once_and_handles_edge_cases(
    spark, tmp_path, monkeypatch
):
    def make_reviews(*rows):
        schema = "idx string, comment_id string, text_fr string, sentiment string"
        return make_dataframe(spark, schema, [(CURRENT_INDEX, *row) for row in rows])

    store = open_store(spark, str(tmp_path))
    store.publish(
        make_reviews(
            ("twice", "calme", None),
            ("twice", "calme", None),
            (None, "bruit", None),
            ("done", "", ""),
        )
    )
    store.upsert(make_reviews(("no text", None, None), ("empty", "", None)))
    input_files = []
    score_documents = sentiment.score_documents

    def score_documents_spy(table, documents, *args):
        input_files.extend(documents.inputFiles())
        return score_documents(table, documents, *args)

    monkeypatch.setattr(sentiment, "score_documents", score_documents_spy)
    assert (
        sentiment.score_pending(store, make_constant_model("neutral"), "other-*")
        == sentiment.ScoringReport()
    )
    assert len(store.versions()) == 2

    assert sentiment.score_pending(
        store, make_constant_model("neutral"), policy=NO_BACKOFF_POLICY
    ) == sentiment.ScoringReport(asked=5)
    assert collect_sorted_tuples(store.read(), "comment_id", "sentiment") == [
        (None, None),
        ("done", ""),
        ("empty", "neutral"),
        ("no text", "neutral"),
        ("twice", "neutral"),
    ]
    assert input_files and not any(store.root in path for path in input_files)


def test_score_pending_is_noop_on_empty_store(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    assert (
        sentiment.score_pending(store, make_constant_model("neutral"))
        == sentiment.ScoringReport()
    )
    assert not store.versions()
