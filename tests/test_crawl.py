"""Tests for the crawl queries that read saved pages or write output files."""

import hashlib
import re

from terroir.plans.crawl import frontier, queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    records,
    read_table_rows,
    collect_sorted_tuples,
)


def test_page_scan(spark, data_dir):
    expected = []
    for saved_page in read_table_rows(data_dir, "saved_pages"):
        row = {
            **brute_force.drop_keys(saved_page, "body", "saved_at"),
            **dict.fromkeys(["n_bytes", "n_chars", "dropped_bytes", "text_md5"]),
        }
        body = saved_page["body"]
        if not saved_page["object_key"].endswith(".html"):
            row["status"] = "not_html"
        elif body is None:
            row["status"] = "unreadable"
        else:
            text = body.decode(errors="ignore")
            row |= {"status": "page", "n_bytes": len(body), "n_chars": len(text)}
            row |= {
                "dropped_bytes": len(body) - len(text.encode()),
                "text_md5": hashlib.md5(text.encode()).hexdigest(),
            }
        expected.append(row)
    assert_same_rows(queries.page_scan(spark, data_dir), expected)


def test_review_next_pages(spark, data_dir):
    pages = brute_force.pages(read_table_rows(data_dir, "saved_pages"), "comment")
    saved_keys = {saved_page["object_key"] for saved_page, _ in pages}
    expected = [
        {
            "source": saved_page["object_key"],
            "next_url": f"https://www.avis.example/{saved_page['name'][:-5]}/avis.html?page=2",
            "next_key": saved_page["object_key"][:-5] + "-page=2.html",
            "already_saved": saved_page["object_key"][:-5] + "-page=2.html"
            in saved_keys,
        }
        for saved_page, root in pages
        if brute_force.find_by_class(root, "pagination", "div")
        and not saved_page["name"].endswith("-page=2.html")
    ]
    assert_same_rows(queries.review_next_pages(spark, data_dir), expected)


def test_page_archive_is_idempotent_and_partitioned_by_fetch_date(
    spark, data_dir, tmp_path
):
    pages = brute_force.pages(read_table_rows(data_dir, "saved_pages"), "web-scraping")
    expected = []
    for saved_page, root in pages:
        _, dash, location = brute_force.whole_text(
            brute_force.find_by_test_id(root, "serp-title-variant-b-testid")
        ).partition("–")
        city = re.split(r",\s*\d{5}", location)[0].strip() if dash else "inconnue"
        code = saved_page["name"].split("_")[0]
        page_number = int([1, *re.findall(r"_page(\d+)(?=_)", saved_page["name"])][-1])
        key = f"{code}_{city.replace(' ', '_')}_page{page_number}_{saved_page['saved_at']:%Y%m%d_%H%M%S}.html"
        metadata = {"code": code, "city": city, "page": page_number, "archive_key": key}
        expected.append(
            {
                "source": saved_page["object_key"],
                **metadata,
                "fetch_date": saved_page["saved_at"].date(),
            }
        )
    for _ in range(2):
        assert_same_rows(
            queries.listing_page_archive(spark, data_dir, str(tmp_path)), expected
        )

    assert {path.name for path in tmp_path.glob("fetch_date=*")} == {
        f"fetch_date={row['fetch_date']}" for row in expected
    }
    expected_pages = sorted(
        (
            saved_page["object_key"],
            saved_page["body"].decode(errors="ignore"),
            saved_page["saved_at"],
        )
        for saved_page, _ in pages
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path)), "source", "html", "saved_at"
        )
        == expected_pages
    )


def test_city_list_is_written_in_line_order(spark, data_dir, tmp_path):
    cities_df = queries.city_list_clean(spark, data_dir, f"{tmp_path}/cities")
    expected = records(cities_df.orderBy("line_no").drop("line_no").fillna(""))
    assert read_csv_rows(tmp_path / "cities") == expected
    assert_same_rows(frontier.clean_city_list(cities_df), records(cities_df))


def test_read_city_list_handles_bom_padded_headers_and_multiline_fields(
    spark, tmp_path
):
    csv_text = (
        'libelle , url, code\n"Val, le\nBas",https://a.example/,01004\nAy,,2A004\n'
    )
    (tmp_path / "cities.csv").write_text(csv_text, encoding="utf-8-sig")
    assert collect_sorted_tuples(
        frontier.read_city_list(spark, f"{tmp_path}/cities.csv")
    ) == [
        (1, "Val, le\nBas", "https://a.example/", "01004"),
        (2, "Ay", None, "2A004"),
    ]


def test_review_url_output_preserves_leading_zeros(spark, data_dir, tmp_path):
    assert_same_rows(
        queries.review_url_build(spark, data_dir, f"{tmp_path}/urls"),
        read_csv_rows(tmp_path / "urls"),
    )
