"""Tests for single-area queries and options of the territory and crime jobs."""

import pytest

from terroir.plans.crime import queries as crime
from terroir.plans.territory import hierarchy, queries, search
from terroir.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    collect_sorted_tuples,
)


@pytest.fixture
def areas(spark, odd_dir):
    return read_table(spark, odd_dir, "maillage")


def codes(df) -> list[str]:
    return [row.code for row in df.collect()]


def test_area_dimension_is_partitioned_and_listable_by_level(spark, odd_dir, tmp_path):
    dimension = queries.area_dimension(spark, odd_dir, f"{tmp_path}/areas")
    assert spark.read.parquet(f"{tmp_path}/areas/niveau=region").count() == 3
    assert [
        codes(hierarchy.list_level(dimension, "region", limit)) for limit in (2, 0, -1)
    ] == [["01", "11"], *[["01", "11", "99"]] * 2]


def test_list_children_returns_direct_children(areas):
    assert codes(hierarchy.list_children(areas, "region", "11")) == ["11", "2A", "55"]
    assert codes(hierarchy.list_children(areas, "departement", "971", limit=2)) == [
        "97101",
        "97102",
    ]
    assert codes(hierarchy.list_children(areas, "commune", "11001")) == []


def test_lookup_by_id(spark, areas):
    requests = make_dataframe(
        spark, "id string", [("111100000",), ("111100000",), ("11",), (None,)]
    )
    assert collect_sorted_tuples(
        hierarchy.look_up_ids(requests, areas), "id", "found", "niveau"
    ) == [
        (None, False, None),
        ("11", False, None),
        *[("111100000", True, "departement")] * 2,
    ]


def test_search_ranks_exact_prefix_substring_and_token_matches(spark):
    names = ["Val Mont", "Val Montclair", "Le Val Mont", "Mont-du-Val", "Valence"]
    areas = make_dataframe(
        spark,
        "maillage",
        [
            {"niveau": "commune", "code": str(n), "libelle": name}
            for n, name in enumerate(names)
        ],
    )
    assert collect_sorted_tuples(
        search.search(areas, ["val mont"]), "match_rank", "libelle"
    ) == list(enumerate(names[:4], start=1))


@pytest.mark.parametrize(
    "options", [{}, {"level": "departement"}, {"fold_accents": True, "limit": 2}]
)
def test_indexed_search_matches_full_scan(spark, areas, options):
    terms = [
        "ile aux boeufs",
        "île",
        " VAL ",
        "n l",
        "a%",
        "l_",
        "y",
        "",
        "bourg-en-val bourg-en-val",
        "absent val",
    ]
    expected = records(search.search(areas, terms, **options))
    assert expected
    assert_same_rows(
        search.search_by_terms(
            areas,
            make_dataframe(spark, "term string", [(term,) for term in terms]),
            **options,
        ),
        expected,
    )


def test_search_is_accent_sensitive_unless_folding_is_enabled(spark):
    areas = make_dataframe(
        spark,
        "maillage",
        [{"niveau": "commune", "code": "1", "libelle": "L'Île aux Bœufs"}],
    )
    assert [
        search.search(areas, ["ile boeuf"], fold_accents=fold).count()
        for fold in (False, True)
    ] == [0, 1]


def test_crime_share_rejects_unknown_level(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown level"):
        crime.crime_share_for_codes(spark, odd_dir, level="canton")


def test_year_without_offences_returns_white_choropleth_and_no_shares(spark, odd_dir):
    choropleth = crime.crime_choropleth(spark, odd_dir, year="1900")
    assert set(
        collect_sorted_tuples(
            choropleth, "value", "total_niveau", "ratio_pour_mille", "color"
        )
    ) == {(0, 0, 0.0, "#FFFFFF")}
    assert len(choropleth.schema["color"].metadata["bounds"]) == 20
    assert crime.crime_share_for_codes(spark, odd_dir, year="1900").isEmpty()
