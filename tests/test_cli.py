"""Tests for running jobs through the CLI. All input pages and files are synthetic."""

import re
from pathlib import Path

import pytest

from terroir.catalogue import QUERIES
from terroir.plans.amenities.facilities import HEADER
from terroir.plans.reviews.store import open_store
from tests.html_samples import card, page, review_html
from tests.models import make_constant_model
from tests.support import read_csv_rows, make_dataframe, collect_sorted_tuples

KEYWORD_MODELS_PATH = "terroir.plans.reviews.keyword_models"

silent_model = make_constant_model(None)


@pytest.fixture
def pages(tmp_path):
    pages_dir = tmp_path / "pages"
    (pages_dir / "lot").mkdir(parents=True)
    (pages_dir / "lot" / "01004_Val_page1_1.html").write_text(
        page(card(), card(price="90 000 €")), encoding="utf-8"
    )
    (pages_dir / "val-01004.html").write_text(
        page(review_html("1", "calme"), review_html("2", "bruit")), encoding="utf-8"
    )
    return pages_dir


def test_list_command_prints_every_query(run, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_docs_list_every_query():
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\*\*`(\w+)`", docs, re.MULTILINE) == list(QUERIES)


def test_load_listings_from_inventory_by_commune(spark, run, pages, tmp_path):
    make_dataframe(
        spark, "object_key string", [("lot/01004_Val_page1_1.html",)]
    ).write.parquet(f"{tmp_path}/keys")
    command = f"load-listings --inventory {tmp_path}/keys --by-commune --table {tmp_path}/table --quarantine {tmp_path}/q"
    assert [run(f"{command} --pages-folder {pages}") for _ in range(2)] == [0, 0]
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/table"), "code_commune")
        == [("01004",)] * 2
    )
    with pytest.raises(SystemExit, match="2"):
        run(f"{command} --pages-table {pages}")


def test_query_accepts_typed_parameters(spark, run, odd_dir, tmp_path):
    param_args = "--set page=1 --set page_size=3 --set level=commune --set code=11001"
    assert (
        run(
            f"query listing_page_fetch --data {odd_dir} --result {tmp_path}/page {param_args}"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/page").count() == 3


def test_query_accepts_model_import_path(spark, run, odd_dir, tmp_path):
    model_arg = f"--set model={KEYWORD_MODELS_PATH}:three_way_labeller"
    assert (
        run(
            f"query sentiment_score_pending --data {odd_dir} {model_arg} --result {tmp_path}/labels"
        )
        == 0
    )
    assert ("mitigé",) in collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/labels"), "sentiment"
    )


def test_where_option_filters_result(spark, run, odd_dir, tmp_path):
    assert (
        run(
            f"query area_breadcrumb --data {odd_dir} --where code='11001' --result {tmp_path}/trail"
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/trail"), "step", "step_code"
    ) == [(1, "11"), (2, "11"), (3, "11001")]


def test_failures_and_usage_errors_exit_non_zero(run, odd_dir, tmp_path):
    assert run(f"query area_counts --data {tmp_path}") == 1
    assert run(f"query area_counts --data {odd_dir} --set unknown=1") == 1
    assert (
        run(
            f"load-listings --pages-table {tmp_path}/absent --table {tmp_path}/t --quarantine {tmp_path}/q"
        )
        == 1
    )
    store_args = f"--store {tmp_path}/s --start-from {odd_dir}/review_store.parquet"
    assert run(f"score-reviews {store_args} --model tests.test_cli:silent_model") == 1
    with pytest.raises(SystemExit) as exc_info:
        run("no-such-job")
    assert exc_info.value.code == 2


def test_listing_jobs(spark, run, pages, tmp_path):
    assert run(f"smoke-listings --pages-folder {pages} --table {tmp_path}/trial") == 0
    assert (
        run(
            f"load-listings --pages-folder {pages} --table {tmp_path}/listings --quarantine {tmp_path}/q"
        )
        == 0
    )
    assert run(f"scan-pages --pages-folder {pages} --output {tmp_path}/census") == 0
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("trial", "listings", "census")
    ] == [2, 2, 2]


@pytest.mark.parametrize(
    "job",
    [
        f"score-reviews --model {KEYWORD_MODELS_PATH}:two_way_labeller --input-limit 0 --save-every 5",
        f"score-reviews --model {KEYWORD_MODELS_PATH}:two_way_labeller --instalments 2 --budget-chars 10",
        f"relabel-reviews --model {KEYWORD_MODELS_PATH}:three_way_labeller --concurrency 2 --in-flight 4 --calls-per-s 50",
        f"translate-reviews --translator {KEYWORD_MODELS_PATH}:glossary_translator --scorer {KEYWORD_MODELS_PATH}:english_scorer",
    ],
    ids=lambda job: job.split()[0],
)
def test_review_jobs(spark, run, pages, tmp_path, job):
    assert (
        run(
            f"load-reviews --pages-folder {pages} --store {tmp_path}/store --stop-words french"
        )
        == 0
    )
    assert (
        run(f"{job} --store {tmp_path}/store")
        == run(f"compact-reviews --store {tmp_path}/store")
        == 0
    )
    assert collect_sorted_tuples(
        open_store(spark, f"{tmp_path}/store").read(), "comment_id", "sentiment"
    ) == [("1", "positive"), ("2", "negative")]


def test_csv_jobs(run, tmp_path):
    (tmp_path / "cities.csv").write_text(
        "libelle,url,code\nVal,home,01004\nVal,a,01005\nVal,b,01006\n"
    )
    assert (
        run(
            f"clean-cities --csv {tmp_path}/cities.csv --output {tmp_path}/cities --home-page home"
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "cities") == [
        {"libelle": "Val", "url": "a", "code": "01005"}
    ]

    (tmp_path / "care.csv").write_text(
        ";".join(HEADER) + "\nhospital;Val;; YES \n", encoding="utf-8-sig"
    )
    assert (
        run(f"clean-facilities --csv {tmp_path}/care.csv --output {tmp_path}/care") == 0
    )
    assert [
        row["urgence"] for row in read_csv_rows(tmp_path / "care" / "facilities", ";")
    ] == ["true"]
