"""Tests for refreshing the site after a crawl. The small crawls use synthetic data."""

import pytest

from terroir.plans.communes import queries, sidebars
from terroir.plans.communes.site import REPORTED_PARTS, Site
from terroir.plans.reviews.keyword_models import two_way_labeller
from terroir.sources.tables import read_table
from tests.html_samples import card, page, review_html
from tests.models import NO_BACKOFF_POLICY, make_constant_model, make_flaky_model
from tests.support import (
    FIXED_TIMESTAMP,
    assert_same_rows,
    make_dataframe,
    records,
    make_stored_object,
    collect_sorted_tuples,
)

AREAS = [
    {"id": f"84{code[:2]}{code}", "code": code, "niveau": "commune"}
    for code in ("01004", "38001", "69001")
]


def test_incremental_refresh_matches_full_rebuild_and_reports_all_changes(
    spark, sample_dir, tmp_path, run
):
    reported_changes = records(queries.site_refresh(spark, sample_dir, str(tmp_path)))
    site = Site(spark, str(tmp_path))
    rebuilt_df = sidebars.build_sidebars(
        read_table(spark, sample_dir, "maillage"),
        site.listings.read(),
        site.reviews.read(),
    )
    assert_same_rows(site.sidebars.read(), records(rebuilt_df))
    assert site.reviews.read().filter("sentiment IS NULL").isEmpty()
    assert [name.split("-")[1] for name in site.reviews.versions()] == [
        "snapshot",
        "changes",
        "changes",
    ]

    before = {
        row["id"]: row
        for row in records(queries.area_sidebar_publish(spark, sample_dir))
    }
    expected = [
        {name: row[name] for name in ("id", "niveau", "code")}
        | {
            "part": part,
            "old_value": str(before[row["id"]][part]),
            "new_value": str(row[part]),
        }
        for row in records(sidebars.summarise_sidebars(site.sidebars.read()))
        for part in REPORTED_PARTS
        if row[part] != before[row["id"]][part]
    ]
    assert {row["part"] for row in expected} == set(REPORTED_PARTS)
    assert_same_rows(reported_changes, expected)
    latest_version_df = spark.read.parquet(
        f"{site.sidebars.root}/{site.sidebars.versions()[-1]}"
    )
    assert collect_sorted_tuples(latest_version_df, "id") == sorted(
        {(row["id"],) for row in expected}
    )

    rerun_args = f"--data {sample_dir} --pages-table {sample_dir}/saved_pages.parquet --result {tmp_path}/again"
    assert (
        run(
            f"refresh-site --site {tmp_path} {rerun_args} --model tests.test_cli:silent_model"
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/again").isEmpty()
        and len(site.sidebars.versions()) == 2
    )


def test_refresh_resumes_after_failure_and_moves_review_between_communes(
    spark, tmp_path
):
    site = Site(spark, str(tmp_path))
    areas = make_dataframe(spark, "maillage", AREAS)

    def refresh(objects: list[dict], model=two_way_labeller) -> list[tuple]:
        changes = site.refresh(
            make_dataframe(spark, "saved_pages", objects),
            areas,
            model,
            FIXED_TIMESTAMP,
            NO_BACKOFF_POLICY,
        )
        return collect_sorted_tuples(
            changes.filter("part != 'first_page'"),
            "code",
            "part",
            "old_value",
            "new_value",
        )

    first_crawl = [
        make_stored_object("69001_Val_page1_1.html", page(card())),
        make_stored_object(
            "val-01004.html", page(review_html("1", "panne")), "comment"
        ),
    ]
    with pytest.raises(RuntimeError, match="still pending"):
        refresh(first_crawl, make_flaky_model("negative"))
    assert refresh(first_crawl, make_constant_model("negative")) == [
        ("01004", "negative_terms", "", "panne"),
        ("01004", "top_terms", "", "panne"),
        ("69001", "listings", "0", "1"),
    ]
    assert refresh(
        [
            make_stored_object(
                "val-38001.html", page(review_html("1", "calme")), "comment"
            )
        ]
    ) == [
        ("01004", "negative_terms", "panne", ""),
        ("01004", "top_terms", "panne", ""),
        ("38001", "positive_terms", "", "calme"),
        ("38001", "top_terms", "", "calme"),
    ]
    rebuilt_districts = site.sidebars.receipts("district string, edition int").filter(
        "edition = 2"
    )
    assert collect_sorted_tuples(rebuilt_districts, "district") == [("01",), ("38",)]
