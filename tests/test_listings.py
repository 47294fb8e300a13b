"""Tests for listing extraction, loading, pagination and valuation. The HTML pages built here are synthetic."""

import json
import logging
import math
import re
import statistics
from datetime import UTC

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terroir.plans.listings import cards, loading, paging, queries, valuation
from terroir.plans.listings.history import group_relistings
from terroir.sources.tables import read_table
from terroir.sources.text_files import read_json
from terroir.streaming.sql import STREAM_CRAWL_VISITS_SQL
from tests import brute_force
from tests.brute_force import drop_keys
from tests.html_samples import card, page
from tests.support import (
    FIXED_TIMESTAMP,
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
def objects(data_dir) -> list[dict]:
    return read_table_rows(data_dir, "saved_pages")


@pytest.fixture(scope="module")
def all_cards(objects) -> list[dict]:
    return brute_force.cards(objects)


def test_extraction(spark, data_dir, all_cards):
    assert_same_rows(
        queries.listing_extract(spark, data_dir),
        [drop_keys(row, "saved_at") for row in all_cards],
    )


def test_sample_cards_have_expected_fields_and_ids(spark):
    html = page(
        card(facts="4 pièces, 62,5 m², 1 059 m² de terrain"),
        card("Prix sur demande", None, None, None),
    )
    extracted = cards.extract_cards(
        make_dataframe(
            spark,
            "saved_pages",
            [make_stored_object("x/01004_Valmont_page1_1.html", html)],
        )
    )
    assert collect_sorted_tuples(
        cards.deduplicate_listings(extracted),
        "annonce_id",
        "prix",
        "surface",
        "pieces",
        "taille_terrain",
        "prix_m2",
    ) == [
        ("e0c6e19267fe1f14", None, None, None, None, None),
        ("fb50f68cbf2d446b", 250_000.0, 62.5, 4, 1059.0, 4000.0),
    ]


def test_deduplication(spark, data_dir, all_cards):
    assert_same_rows(
        queries.listing_dedupe(spark, data_dir), brute_force.listings(all_cards)
    )


def test_validation(spark, data_dir, all_cards):
    commune_names = {
        row["code"]: row["libelle"]
        for row in read_table_rows(data_dir, "maillage")
        if row["niveau"] == "commune"
    }
    expected = []
    for row in all_cards:
        city, commune_name = row["ville"] and row["ville"].split("(")[
            0
        ].strip(), commune_names.get(row["code_commune"])
        rules = {
            "too_long": brute_force.exceeds_length_limits(row),
            "no_price": row["prix"] is None,
            "no_surface": not row["surface"],
            "no_city": city is None,
            "unknown_commune": row["code_commune"] not in commune_names,
            "city_mismatch": None not in (city, commune_name)
            and not city.lower().endswith(commune_name.lower()),
        }
        expected += [
            {**row, "rule": rule, "city_name": city}
            for rule, violated in rules.items()
            if violated
        ]
    result = queries.listing_load_validation(spark, data_dir)
    assert_same_rows(result, brute_force.only(expected, result.columns))


def test_ingest_appends_only_new_listings(spark, data_dir, objects, tmp_path):
    existing = read_table_rows(data_dir, "proprietes")
    expected = [
        {**row, "created_at": queries.TRIAL_LOAD_TIME}
        for row in brute_force.new_listings(objects, existing)
    ]
    for _ in range(2):
        assert_same_rows(
            queries.listing_ingest(spark, data_dir, str(tmp_path)), expected
        )
    assert spark.read.parquet(f"{tmp_path}/listings").count() == len(existing) + len(
        expected
    )


def test_smoke_load_takes_first_objects_regardless_of_type(spark, data_dir, objects):
    bucket_objects = sorted(
        (row for row in objects if row["bucket_name"] == "web-scraping"),
        key=lambda row: row["object_key"],
    )
    result = queries.listing_smoke_load(spark, data_dir)
    assert_same_rows(
        result,
        brute_force.only(
            brute_force.listings(brute_force.cards(bucket_objects[:3])), result.columns
        ),
    )


def test_load_reports_counts_quarantines_invalid_rows_and_preserves_existing_rows(
    spark, tmp_path, caplog
):
    table = loading.open_listings_table(spark, f"{tmp_path}/listings")
    quarantine_path = f"{tmp_path}/quarantine"

    def load_cards(*content: str) -> loading.LoadReport:
        stored_objects = [
            make_stored_object("01004_a.html", page(*content)),
            make_stored_object("lost.html", None),
        ]
        return loading.load_listings(
            make_dataframe(spark, "saved_pages", stored_objects),
            table,
            quarantine_path,
            FIXED_TIMESTAMP,
        )

    long_title_card = card(title="Maison " + "x" * 249)
    assert load_cards(long_title_card, card(), card()) == loading.LoadReport(1, 3, 1, 1)
    assert load_cards(
        long_title_card, card(title="Maison rénovée"), card(price="240 000 €")
    ) == loading.LoadReport(1, 3, 1, 1)
    assert collect_sorted_tuples(
        table.read(), "prix", "titre", "created_at", "updated_at"
    ) == [
        (240_000.0, "Maison à vendre", FIXED_TIMESTAMP, None),
        (250_000.0, "Maison à vendre", FIXED_TIMESTAMP, None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path), "source", "card_no"
    ) == [("01004_a.html", 1)]
    assert "lost.html" in caplog.text


def test_listings_are_range_partitioned_by_commune(spark, many_tasks, tmp_path):
    code_expr = (
        "IF(id % 3 = 0, '69001', string(10000 + id * 7919 % 80000)) AS code_commune"
    )
    table = loading.open_listings_table(spark, str(tmp_path / "listings"))
    assert (
        table.append(spark.range(6000).selectExpr("hex(id) AS annonce_id", code_expr))
        == 6000
    )
    codes_per_file = [
        pq.read_table(path)["code_commune"].to_pylist()
        for path in tmp_path.glob("listings/*.parquet")
    ]
    assert len(codes_per_file) == 8 and all(
        codes == sorted(codes) for codes in codes_per_file
    )
    assert sum(codes[0][:2] <= "33" <= codes[-1][:2] for codes in codes_per_file) <= 2
    assert sum("69001" in codes for codes in codes_per_file) >= 3


def test_load_writes_nothing_without_valid_pages(spark, tmp_path):
    stored_objects = make_dataframe(
        spark,
        "saved_pages",
        [
            make_stored_object("a.HTML", page(card())),
            make_stored_object("b.html", None),
        ],
    )
    table = loading.open_listings_table(spark, f"{tmp_path}/listings")
    assert loading.load_listings(
        stored_objects, table, f"{tmp_path}/quarantine", FIXED_TIMESTAMP
    ) == loading.LoadReport(1)
    assert loading.smoke_load(stored_objects, table, FIXED_TIMESTAMP) == 0
    assert table.read().isEmpty()
    assert not list(tmp_path.iterdir())


def test_title_export(spark, data_dir, objects, tmp_path):
    expected = []
    for stored_object, root in brute_force.pages(objects, "web-scraping"):
        for tile_no, tile in enumerate(
            brute_force.find_by_test_id(root, "serp-core-classified-card-testid")[:15],
            start=1,
        ):
            for link in brute_force.find_by_test_id(
                tile, "card-mfe-covering-link-testid"
            )[:1]:
                if (title := link.get("title")) is not None:
                    match = re.match(r"(.*?) - (.*?) - ([0-9\s]+€) - (.*)", title)
                    parts = dict(
                        zip(
                            cards.TITLE_PARTS,
                            map(str.strip, match.groups()) if match else [None] * 4,
                            strict=True,
                        )
                    )
                    expected.append(
                        {
                            "source": stored_object["object_key"],
                            "tile_no": tile_no,
                            "raw_title": title,
                            **parts,
                        }
                    )
    assert_same_rows(
        queries.card_titles_export(spark, data_dir, f"{tmp_path}/lines"), expected
    )

    lines = [
        json.loads(line)
        for part in tmp_path.glob("lines/*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert {len(line) for line in lines} == {3, 7}
    (tmp_path / "array.json").write_text(
        json.dumps(lines, ensure_ascii=False, indent=2), encoding="utf-8"
    )
    assert_same_rows(
        read_json(spark, f"{tmp_path}/array.json", cards.TITLES_SCHEMA, as_array=True),
        expected,
    )


def test_query_parameters_prevent_sql_injection(spark, odd_dir):
    def count_listings(title: str) -> int:
        parameters = {**queries.PRICE_RANGE_PARAMETERS, "skip_title": title}
        return queries.listing_sql_scan(spark, odd_dir, parameters=parameters).count()

    assert (
        count_listings("x' OR '1'='1")
        == count_listings("{proprietes} :min_price; --")
        == count_listings("no such title")
    )


def test_deep_and_shallow_pagination_return_each_listing_once(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(paging, "SHALLOW_POSITIONS", 100)
    sorted_listings = sorted(
        read_table_rows(tiny_dir, "proprietes"),
        key=lambda r: (r["code_commune"] is None, r["code_commune"], r["annonce_id"]),
    )
    pages = [
        collect_sorted_tuples(
            queries.listing_page_fetch(spark, tiny_dir, page_number),
            "row_in_page",
            "annonce_id",
        )
        for page_number in range(1, 5)
    ]
    assert [listing_id for rows in pages for _, listing_id in rows] == [
        row["annonce_id"] for row in sorted_listings[:400]
    ]


@pytest.mark.parametrize(
    ("level", "code"), [("commune", "11001"), ("departement", "971")]
)
def test_pagination_filters_by_area(spark, odd_dir, level, code):
    all_pages = queries.listing_pages_by_area(spark, odd_dir)
    expected = [
        row
        for row in records(all_pages)
        if (row["niveau"], row["code"]) == (level, code)
    ]
    assert_same_rows(
        queries.listing_pages_by_area(spark, odd_dir, level=level, code=code), expected
    )
    second_page = queries.listing_page_fetch(spark, odd_dir, 2, 10, level, code)
    expected_page = [
        (row["row_in_page"], row["annonce_id"], len(expected))
        for row in expected
        if row["page"] == 2
    ]
    assert collect_sorted_tuples(
        second_page, "row_in_page", "annonce_id", "total_items"
    ) == sorted(expected_page)


def test_code_filter_is_ignored_without_level(spark, odd_dir):
    assert queries.listing_page_fetch(
        spark, odd_dir, code="11001"
    ).first().total_items == len(read_table_rows(odd_dir, "proprietes"))


@pytest.mark.parametrize(("number", "size"), [(0, 10), (1, 0), (1, 101)])
def test_rejects_invalid_page_number_or_size(spark, odd_dir, number, size):
    with pytest.raises(ValueError, match="page"):
        queries.listing_page_fetch(spark, odd_dir, number, size)


def test_long_relisting_chain_forms_one_group(spark, many_tasks):
    base_listing = {
        "code_commune": "01004",
        "ville": "Valmont",
        "pieces": 3,
        "created_at": FIXED_TIMESTAMP,
    }
    chain = [
        {
            **base_listing,
            "annonce_id": f"{n:04d}",
            "prix": 1e5 * 1.01**n,
            "surface": 20 + n / 2,
        }
        for n in range(1500)
    ]
    unmatched = {
        **base_listing,
        "annonce_id": "apart",
        "prix": 94_999.0,
        "surface": 20.0,
    }
    groups = (
        group_relistings(make_dataframe(spark, "proprietes", [*chain, unmatched]))
        .groupBy("group_id", "group_size")
        .count()
    )
    assert collect_sorted_tuples(groups) == [("0000", 1500, 1500), ("apart", 1, 1)]


def test_price_model_beats_the_baseline_and_can_be_reused(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "terroir")
    predictions = records(
        queries.listing_price_model(spark, sample_dir, f"{tmp_path}/model")
    )
    listings_by_id = {
        row["annonce_id"]: row for row in read_table_rows(sample_dir, "proprietes")
    }
    median_price_m2 = statistics.median(
        listings_by_id[row["annonce_id"]]["prix_m2"]
        for row in predictions
        if row["split"] == "train"
    )
    held_out = [row for row in predictions if row["split"] == "test"]
    model_error = statistics.median(
        abs(row["predicted_prix"] / row["prix"] - 1) for row in held_out
    )
    baseline_error = statistics.median(
        abs(
            listings_by_id[row["annonce_id"]]["surface"] * median_price_m2 / row["prix"]
            - 1
        )
        for row in held_out
    )
    assert model_error < 0.6 * baseline_error
    assert "baseline_error" in caplog.text
    assert_same_rows(
        queries.listing_price_model(spark, sample_dir, saved_model=f"{tmp_path}/model"),
        predictions,
    )


def test_held_out_prices_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    is_held_out = F.right("annonce_id", F.lit(1)).isin(*valuation.TEST_ID_ENDINGS)
    tripled_prices = {
        name: F.col(name) * F.when(is_held_out, 3).otherwise(1)
        for name in ("prix", "prix_m2")
    }
    read_table(spark, odd_dir, "proprietes").withColumns(tripled_prices).write.parquet(
        f"{tmp_path}/proprietes.parquet"
    )
    original = records(queries.listing_price_model(spark, odd_dir).drop("prix"))
    assert all(0 < row["predicted_prix"] < math.inf for row in original)
    assert_same_rows(
        queries.listing_price_model(spark, str(tmp_path)).drop("prix"), original
    )


def test_withdrawals(spark, data_dir):
    existing = {
        row["annonce_id"]: row
        for row in records(read_table(spark, data_dir, "proprietes"))
    }
    scraped = {
        row["annonce_id"]: row
        for row in records(queries.listing_dedupe(spark, data_dir))
    }
    visits = group_rows(
        run_duckdb(data_dir, f"FROM ({STREAM_CRAWL_VISITS_SQL}) WHERE objects = pages"),
        "code",
    )
    expected = []
    for listing_id, listing in (scraped | existing).items():
        seen_times = [
            scraped[listing_id][name]
            for name in ("first_seen", "last_seen")
            if listing_id in scraped
        ]
        seen_times += [listing["created_at"]] if listing_id in existing else []
        visit_starts = (
            visit["visit_start"].replace(tzinfo=UTC)
            for visit in visits[listing["code_commune"]]
        )
        withdrawn_at = min(
            (start for start in visit_starts if start > max(seen_times)), default=None
        )
        expected.append(
            {
                "annonce_id": listing_id,
                "code_commune": listing["code_commune"],
                "status": (
                    "withdrawn"
                    if withdrawn_at
                    else "active" if listing_id in scraped else "unchecked"
                ),
                "first_seen": min(seen_times),
                "last_seen": max(seen_times),
                "withdrawn_at": withdrawn_at,
            }
        )
    assert_same_rows(queries.listing_withdrawals(spark, data_dir), expected)
