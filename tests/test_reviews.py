"""Tests for review extraction, storage and text mining. Reviews built in this module are synthetic."""

import logging
import math
import random
import statistics
from collections import Counter
from itertools import batched, combinations, islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from terroir.functions.text import french_stop_words
from terroir.plans.reviews import queries, store, terms, themes
from terroir.plans.sql import TOKENS, departement_of
from terroir.sources.tables import read_table
from terroir.streaming.queries import stream_review_upsert
from tests import brute_force
from tests.html_samples import page, review_html
from tests.support import (
    assert_same_rows,
    make_dataframe,
    group_rows,
    records,
    run_duckdb,
    make_stored_object,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def loaded_store(data_dir) -> list[dict]:
    return brute_force.expected_store_after_load(
        read_table_rows(data_dir, "saved_pages"),
        read_table_rows(data_dir, "review_store"),
    )


def test_review_extract_matches_brute_force(spark, data_dir):
    expected = brute_force.reviews(read_table_rows(data_dir, "saved_pages"))
    assert_same_rows(
        queries.review_extract(spark, data_dir),
        [brute_force.drop_keys(row, "saved_at") for row in expected],
    )


def test_ingest_replaces_whole_documents_and_is_idempotent(
    spark, data_dir, loaded_store, tmp_path
):
    for _ in range(2):
        result = queries.review_ingest(spark, data_dir, str(tmp_path))
        assert_same_rows(result, brute_force.only(loaded_store, result.columns))


def test_load_reviews_returns_report_and_stores_map_and_array_columns(spark, tmp_path):
    html = page(
        review_html(
            "1", "Calme, très calme", criteria=[("Sécurité", 1), ("Sécurité", 4)]
        ),
        review_html("2", "calme"),
    )
    objects = make_dataframe(
        spark,
        "saved_pages",
        [
            make_stored_object("val-01004.html", html, "comment"),
            make_stored_object("x.html", None, "comment"),
        ],
    )
    review_store = store.open_store(spark, str(tmp_path))
    assert store.load_reviews(objects, review_store) == store.ReviewLoadReport(
        1, 2, (("calme", 3), ("très", 1))
    )
    first = review_store.read().filter("comment_id = '1'").first()
    assert (first.notes, first.tokens) == ({"Sécurité": 4}, ["calme", "très", "calme"])


def test_load_reviews_writes_nothing_without_review_pages(spark, tmp_path):
    objects = make_dataframe(
        spark,
        "saved_pages",
        [make_stored_object("val-01004.html", page(review_html()), "web-scraping")],
    )
    assert store.load_reviews(
        objects, store.open_store(spark, str(tmp_path))
    ) == store.ReviewLoadReport(0)
    assert not list(tmp_path.iterdir())


def test_reviews_to_sentiment_terms_end_to_end(spark, data_dir, loaded_store):
    def expected_sentiment(row: dict) -> str:
        text = (row["text_fr"] or "")[:4000]
        score = sum(map(text.count, ["calme", "agréable", "propre"])) - sum(
            map(text.count, ["bruit", "sale", "insécurité"])
        )
        return (
            row["sentiment"]
            if row["sentiment"] is not None
            else ("positive" if score >= 0 else "negative")
        )

    expected = []
    labelled = [
        {**row, "sentiment": expected_sentiment(row)}
        for row in loaded_store
        if row["code_commune"] is not None
    ]
    for (code, sentiment), rows in group_rows(
        labelled, "code_commune", "sentiment"
    ).items():
        counts = Counter(
            token for row in rows for token in set(brute_force.tokens(row["text_fr"]))
        )
        for rank, token in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:10], start=1
        ):
            expected.append(
                {
                    "code_commune": code,
                    "sentiment": sentiment,
                    "rank": rank,
                    "token": token,
                    "reviews": counts[token],
                }
            )
    expected = [row for row in expected if row["sentiment"] in ("positive", "negative")]
    assert_same_rows(queries.reviews_to_sentiment_terms(spark, data_dir), expected)


def test_scoring_backlog_reads_indices_with_different_schemas(spark, tmp_path):
    old_df = make_dataframe(
        spark, "comment_id string, text_fr string", [("1", "calme")]
    )
    new_df = make_dataframe(
        spark,
        "comment_id string, sentiment string, code_commune string",
        [("1", "", "97105")],
    )
    for index, df in {
        "city-comments-v1": old_df,
        "city-comments-v2": new_df,
        "city_comments": new_df,
    }.items():
        df.write.parquet(f"{tmp_path}/review_store.parquet/idx={index}")
    assert collect_sorted_tuples(
        queries.review_scoring_backlog(spark, str(tmp_path))
    ) == [
        ("city-comments-v1", "none", 1, 1, 0, 0, 5),
        ("city-comments-v2", "971", 1, 0, 0, 1, 0),
    ]


def test_top_terms_filters_by_departement(spark, odd_dir):
    expected = [
        row
        for row in records(queries.top_terms(spark, odd_dir))
        if (row["niveau"], row["code"]) == ("departement", "2A")
    ]
    assert expected
    assert_same_rows(
        queries.top_terms(spark, odd_dir, level="departement", code="2A"), expected
    )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    scope = f"unnest(['overall', {departement_of('code_commune')}])"
    statement = f"SELECT {scope} AS scope, author, {TOKENS} AS words FROM review_store"
    rows_by_scope = group_rows(
        [row for row in run_duckdb(data_dir, statement) if row["scope"]], "scope"
    )
    estimates = records(queries.approx_review_cardinalities(spark, data_dir))
    assert sorted(row["scope"] for row in estimates) == sorted(rows_by_scope)
    for estimate in estimates:
        rows = rows_by_scope[estimate["scope"]]
        assert estimate["documents"] == len(rows)
        assert estimate["authors"] == pytest.approx(
            len({row["author"] for row in rows} - {None}), rel=0.03
        )
        assert estimate["vocabulary"] == pytest.approx(
            len({word for row in rows for word in row["words"]}), rel=0.03
        )


def assert_common_terms(result, documents: list[dict]) -> None:
    rows_by_sentiment = group_rows(records(result), "sentiment")
    assert set(rows_by_sentiment) == {"positive", "negative"}
    for sentiment, rows in rows_by_sentiment.items():
        texts = [row["text_fr"] for row in documents if row["sentiment"] == sentiment]
        counts = Counter(
            token for text in texts for token in set(brute_force.tokens(text))
        )
        assert {
            token for token, count in counts.items() if count >= 0.02 * len(texts)
        } <= {row["token"] for row in rows}
        for row in rows:
            assert row["documents"] == len(texts)
            assert counts[row["token"]] >= 0.015 * len(texts)
            assert abs(row["reviews"] - counts[row["token"]]) <= 0.005 * len(texts)


def test_approx_top_terms_are_within_error_bounds(spark, data_dir):
    assert_common_terms(
        queries.approx_top_terms(spark, data_dir),
        read_table_rows(data_dir, "review_store"),
    )


def test_find_frequent_terms_handles_long_tail_vocabulary(spark):
    rng = random.Random(1)

    def generate_text() -> str:
        rare_words = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(20)
        ]
        return " ".join(
            [
                *rare_words,
                *(f"mot{'x' * n}" for n in range(40) if rng.random() < n / 1000),
            ]
        )

    documents = [
        {"sentiment": sentiment, "text_fr": generate_text()}
        for sentiment in ["positive", "negative"] * 10_000
    ]
    assert_common_terms(
        terms.find_frequent_terms(make_dataframe(spark, "review_store", documents)),
        documents,
    )


def test_classifier_meets_holdout_recall_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "terroir")
    scored = records(
        queries.sentiment_classifier(spark, sample_dir, f"{tmp_path}/model")
    )
    held_out = group_rows(
        [row for row in scored if row["split"] == "test"], "sentiment"
    )
    recalls = [
        statistics.fmean(row["sentiment_label"] == label for row in rows)
        for label, rows in held_out.items()
    ]
    assert len(recalls) == 2 and statistics.fmean(recalls) >= 0.85
    assert "negative_recall" in caplog.text
    assert_same_rows(
        queries.sentiment_classifier(
            spark, sample_dir, saved_model=f"{tmp_path}/model"
        ),
        scored,
    )


def test_classifier_scores_depend_only_on_text_without_test_label_leakage(
    spark, odd_dir, tmp_path
):
    flipped_label = F.when(
        F.col("comment_id").rlike("[05]$") & (F.col("sentiment") == "positive"),
        "negative",
    )
    relabelled_df = read_table(spark, odd_dir, "review_store").withColumn(
        "sentiment", F.coalesce(flipped_label, "sentiment")
    )
    relabelled_df.write.parquet(f"{tmp_path}/review_store.parquet")
    scored = records(queries.sentiment_classifier(spark, odd_dir).drop("sentiment"))
    assert_same_rows(
        queries.sentiment_classifier(spark, str(tmp_path)).drop("sentiment"), scored
    )

    texts = {
        (row["idx"], row["comment_id"]): row["text_fr"] or ""
        for row in read_table_rows(odd_dir, "review_store")
    }
    assert len(scored) == len(texts)
    assert len(
        {(texts[row["idx"], row["comment_id"]], row["sentiment_pos"]) for row in scored}
    ) == len(set(texts.values()))
    assert all(
        row["sentiment_pos"] + row["sentiment_neg"] == pytest.approx(1)
        for row in scored
    )


def make_reviews(code: str, texts) -> list[dict]:
    return [
        {"comment_id": f"{code}{n}", "idx": "a", "code_commune": code, "text_fr": text}
        for n, text in enumerate(texts)
    ]


def test_topic_model_recovers_known_topics_without_stop_words_or_proper_nouns(
    spark, tmp_path
):
    rng = random.Random(1)
    expected_topics = {
        "01001": "gare train bus métro tram vélo",
        "01002": "école collège lycée crèche cantine classe",
    }
    documents = make_reviews("01003", [None])
    for code, words in expected_topics.items():
        texts = (
            " ".join(rng.choices(words.split(), k=8)).capitalize() for _ in range(100)
        )
        documents += make_reviews(
            code,
            (
                f"{text} surtout, à Saint-Éloi-lès-Pins ou près d'Orvault"
                for text in texts
            ),
        )
    distributions = themes.compute_topic_distribution(
        make_dataframe(spark, "review_store", documents), f"{tmp_path}/model", themes=2
    )
    dominant_topics = collect_sorted_tuples(
        distributions.filter("share > 0.85"), "code_commune", "topic_terms", "reviews"
    )
    actual = {
        code: (set(words.split()), count) for code, words, count in dominant_topics
    }
    assert actual == {
        code: (set(words.split()), 100) for code, words in expected_topics.items()
    }
    assert collect_sorted_tuples(
        distributions.filter("code_commune = '01003'"), "reviews", "share"
    ) == [(1, 0.5), (1, 0.5)]
    assert spark.read.parquet(f"{tmp_path}/model").agg(F.sum("occurrences")).first()[
        0
    ] == pytest.approx(1600)


def test_topic_model_assigns_shared_words_to_background_topic(spark, tmp_path):
    rng = random.Random(2)
    background_words = ["remarque", "constate", "estime", "globalement"]
    expected_topics = {
        "01001": "gare train bus métro tram vélo",
        "01002": "parc lac bois jardin plage forêt",
    }
    documents = []
    for code, words in expected_topics.items():
        token_lists = (
            rng.choices(background_words, k=14) + rng.choices(words.split(), k=6)
            for _ in range(100)
        )
        documents += make_reviews(code, map(" ".join, token_lists))
    distributions = themes.compute_topic_distribution(
        make_dataframe(spark, "review_store", documents), f"{tmp_path}/model", themes=2
    )
    dominant_topics = collect_sorted_tuples(
        distributions.filter("share > 0.85"), "code_commune", "topic_terms"
    )
    assert [(code, set(words.split())) for code, words in dominant_topics] == [
        (c, set(w.split())) for c, w in expected_topics.items()
    ]
    background_df = spark.read.parquet(f"{tmp_path}/model").filter(
        "topic = 0 AND weight > 0.8"
    )
    assert {word for (word,) in collect_sorted_tuples(background_df, "word")} == set(
        background_words
    )


def test_topic_model_recovers_topic_outside_top_25000_terms(spark, tmp_path):
    common_text = " ".join(
        "x" + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 25_000)
    )
    rare_text = "gare train bus métro tram vélo"
    documents = make_dataframe(
        spark,
        "review_store",
        make_reviews("01001", [common_text] * 4)
        + make_reviews("01002", [rare_text] * 3),
    )
    distributions = themes.compute_topic_distribution(
        documents, f"{tmp_path}/model", themes=2
    )
    [(topic_terms,)] = collect_sorted_tuples(
        distributions.filter("code_commune = '01002' AND share > 0.85"), "topic_terms"
    )
    assert set(topic_terms.split()) == set(rare_text.split())


def test_topic_shares_sum_to_one_for_every_reviewed_commune(spark, odd_dir):
    distributions = group_rows(
        records(queries.review_topics(spark, odd_dir)), "code_commune"
    )
    latest_reviews = {
        row["comment_id"]: row
        for row in sorted(
            read_table_rows(odd_dir, "review_store"), key=lambda row: row["idx"]
        )
    }
    assert distributions.keys() == {
        row["code_commune"] for row in latest_reviews.values()
    } - {None}
    assert all(
        len(rows) == 6 and sum(row["share"] for row in rows) == pytest.approx(1)
        for rows in distributions.values()
    )


def test_topic_coherence_exceeds_random_baseline(spark, sample_dir):
    topics = [
        topic_terms.split()
        for (topic_terms,) in collect_sorted_tuples(
            queries.review_topics(spark, sample_dir).select("topic_terms").distinct()
        )
    ]
    reviews = [
        set(words.split())
        for (words,) in collect_sorted_tuples(
            queries.review_tokens(spark, sample_dir), "tokens"
        )
    ]
    words = [word for topic_terms in topics for word in topic_terms]
    inverted_index = {
        word: {i for i, review in enumerate(reviews) if word in review}
        for word in words
    }

    def compute_coherence(groups) -> float:
        pairs = [
            (inverted_index[word_a], inverted_index[word_b])
            for group in groups
            for word_a, word_b in combinations(set(group), 2)
        ]
        return statistics.mean(
            len(docs_a & docs_b) / math.sqrt(len(docs_a) * len(docs_b))
            for docs_a, docs_b in pairs
        )

    baseline_scores = [
        compute_coherence(batched(random.Random(seed).sample(words, len(words)), 6))
        for seed in range(200)
    ]
    assert len(topics) == 6 and compute_coherence(topics) > statistics.mean(
        baseline_scores
    ) + 5 * statistics.stdev(baseline_scores)


def test_batch_and_streaming_loads_accept_custom_stop_words(spark, tmp_path):
    saved_page = make_stored_object(
        "val-01004.html", page(review_html("1", "très calme et plus propre")), "comment"
    )
    make_dataframe(spark, "saved_pages", [saved_page]).write.parquet(
        f"{tmp_path}/saved_pages.parquet"
    )
    make_dataframe(spark, "review_store", []).write.parquet(
        f"{tmp_path}/review_store.parquet"
    )
    assert collect_sorted_tuples(
        queries.review_ingest(spark, str(tmp_path)), "tokens"
    ) == [("très calme plus propre",)]
    loaded_df = queries.review_ingest(
        spark, str(tmp_path), stop_words=french_stop_words()
    )
    assert collect_sorted_tuples(loaded_df, "tokens") == [("calme propre",)]
    stream_review_upsert(
        spark, str(tmp_path), f"{tmp_path}/stream", french_stop_words()
    )
    assert collect_sorted_tuples(
        store.open_store(spark, f"{tmp_path}/stream/store").read(), "tokens"
    ) == [(["calme", "propre"],)]
