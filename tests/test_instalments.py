"""Tests for scoring the review backlog in batches and within a character budget. The reviews are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from terroir.plans.reviews.instalments import plan_scoring_batches, score_batches
from terroir.plans.reviews.store import open_store
from tests.models import (
    NO_BACKOFF_POLICY,
    make_constant_model,
    make_flaky_model,
    read_sent_texts,
)
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = "idx string, comment_id string, date date, text_fr string, sentiment string"
DOCUMENTS = [
    ("new", "a", date(2025, 3, 1), "calme", None),
    ("new", "b", date(2025, 1, 1), None, None),
    ("new", "c", date(2025, 1, 1), "gare", None),
    ("new", "d", date(2024, 1, 1), "bruit", None),
    ("new", "e", date(2025, 6, 1), "jugé", "neutral"),
    ("old", "f", None, "école", None),
]


@pytest.fixture
def store(spark, tmp_path):
    review_store = open_store(spark, f"{tmp_path}/store")
    review_store.publish(make_dataframe(spark, SCHEMA, DOCUMENTS))
    return review_store


def pending(store) -> str:
    return "".join(
        comment_id
        for (comment_id,) in collect_sorted_tuples(
            store.read().filter("sentiment IS NULL"), "comment_id"
        )
    )


def test_batches_are_balanced_by_cost_and_rewrite_only_affected_partitions(store):
    plan_df = plan_scoring_batches(store.read(), 4)
    expected_assignments = [
        ("a", 5, 1),
        ("b", 1, 2),
        ("c", 4, 2),
        ("d", 5, 3),
        ("f", 5, 4),
    ]
    assert (
        collect_sorted_tuples(plan_df, "comment_id", "chars", "instalment")
        == expected_assignments
    )
    assert [
        report.asked
        for report in score_batches(store, plan_df, make_constant_model("positive"))
    ] == [1, 2, 1, 1]
    written_partitions = [
        [partition.name for partition in Path(store.root, version).glob("idx=*")]
        for version in store.versions()[1:]
    ]
    assert (
        written_partitions == [["idx=new"]] * 3 + [["idx=old"]] and pending(store) == ""
    )


def test_scoring_stays_within_budget_and_resumes_on_next_run(store, tmp_path_factory):
    call_log = tmp_path_factory.mktemp("calls")
    model = make_flaky_model("positive", call_log=call_log)
    for budget, expected_pending in [(4, "abcdf"), (9, "cdf"), (None, "")]:
        score_batches(store, plan_scoring_batches(store.read(), 1, budget), model)
        assert pending(store) == expected_pending
    assert read_sent_texts(call_log) == ["", "bruit", "calme", "gare", "école"]


def test_scoring_stops_after_a_fully_failed_batch(store):
    reports = score_batches(
        store,
        plan_scoring_batches(store.read(), 4),
        make_constant_model(None),
        NO_BACKOFF_POLICY,
    )
    assert [(report.asked, report.failed) for report in reports] == [
        (1, 1)
    ] and pending(store) == "abcdf"


def test_rejects_zero_batch_count(store):
    with pytest.raises(ValueError, match="at least one"):
        plan_scoring_batches(store.read(), 0)
