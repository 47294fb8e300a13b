"""Tests for nested commune profiles, commune segmentation and area sidebars."""

import math
import re

import numpy as np
import pytest

from terroir.plans.amenities.sql import LABELLED_AMENITIES_SQL
from terroir.plans.communes import profiles, queries, segments, sidebars, sql
from terroir.plans.crime.sql import CRIME_BY_YEAR_SQL
from terroir.plans.sql import RESIDENTIAL_LOTS
from terroir.sources.tables import read_tables
from tests.brute_force import only
from tests.support import (
    assert_same_rows,
    make_dataframe,
    group_rows,
    get_executed_plan,
    records,
    run_duckdb,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("entries_per_part", [profiles.ENTRIES_PER_PART, 7])
def test_each_commune_has_one_profile_with_complete_ordered_lists(
    spark, odd_dir, tmp_path, entries_per_part
):
    output_dir = str(tmp_path)
    expected = run_duckdb(odd_dir, sql.COMMUNE_PROFILE_SQL)
    assert_same_rows(
        queries.commune_profile(
            spark, odd_dir, output_dir, entries_per_part=entries_per_part
        ),
        expected,
    )

    profile_rows = records(profiles.read_profiles(spark, output_dir).orderBy("code"))
    count_columns = {
        "sales": "sale_rows",
        "amenities": "amenities",
        "crime": "crime_points",
    }
    for profile, summary in zip(
        profile_rows, sorted(expected, key=lambda row: row["code"]), strict=True
    ):
        for name, length in (
            (name, summary[column]) for name, column in count_columns.items()
        ):
            assert profile[f"{name}_length"] == length
            assert profile[f"{name}_parts"] == max(
                math.ceil(length / entries_per_part), 1
            )
            assert len(profile[name]) == min(length, entries_per_part)
    continuations = records(spark.read.parquet(f"{output_dir}/continuations"))
    assert bool(continuations) == (entries_per_part == 7)
    assert all(
        len(part[name]) <= entries_per_part
        for part in continuations
        for name in profiles.LIST_COLUMNS
    )

    expected_amenities = group_rows(
        run_duckdb(odd_dir, f"{LABELLED_AMENITIES_SQL} ORDER BY position"),
        "code_commune",
    )
    expected_crime = group_rows(
        run_duckdb(odd_dir, f"{CRIME_BY_YEAR_SQL} ORDER BY annee, unite_de_compte"),
        "niveau",
        "code",
    )
    stored_amenities, stored_crime = (
        group_rows(
            records(
                profiles.read_list_entries(spark, output_dir, name).orderBy("position")
            ),
            "code",
        )
        for name in ("amenities", "crime")
    )
    amenity_columns = ["position", "typequ", "nom", "longitude", "latitude", "lib_mod"]
    crime_columns = ["annee", "unite_de_compte", "value"]
    for code in (profile["code"] for profile in profile_rows):
        assert only(stored_amenities[code], amenity_columns) == only(
            expected_amenities[code], amenity_columns
        )
        assert only(stored_crime[code], crime_columns) == only(
            expected_crime["commune", code], crime_columns
        )


def test_filtering_profile_by_commune_preserves_share_of_total_offences(spark, odd_dir):
    expected = run_duckdb(
        odd_dir, f"FROM ({sql.COMMUNE_PROFILE_SQL}) WHERE code = '11001'"
    )
    assert_same_rows(queries.commune_profile(spark, odd_dir, code="11001"), expected)


@pytest.mark.parametrize(
    ("switch", "left_out"),
    [
        ("include_sales", {"sale_rows": 0, "sales_total": 0}),
        ("include_amenities", {"amenities": 0, "labelled_amenities": 0}),
        (
            "include_crime",
            {
                "crime_points": 0,
                "crime_value": None,
                "ratio_pour_mille": None,
                "color": None,
            },
        ),
    ],
)
def test_disabling_include_flag_omits_only_its_section(
    spark, odd_dir, switch, left_out
):
    actual_df = queries.commune_profile(spark, odd_dir, **{switch: False})
    assert records(actual_df.select(*left_out).distinct()) == [left_out]
    remaining_df = actual_df.drop(*left_out)
    assert_same_rows(
        remaining_df,
        only(run_duckdb(odd_dir, sql.COMMUNE_PROFILE_SQL), remaining_df.columns),
    )


def test_segment_features_match_reference_sql(spark, data_dir):
    statement = f"""
        SELECT code,
               (SELECT count(*) FROM equipements WHERE code_commune = m.code) AS amenities,
               (SELECT count(*) FROM proprietes WHERE code_commune = m.code) AS listings,
               (SELECT coalesce(sum(nombre), 0)::BIGINT FROM reputations r
                WHERE (r.code, r.niveau, unite_de_compte, annee) = (m.code, 'commune', 'all', '2024')) AS offences,
               sold_m2
        FROM maillage m
        JOIN (SELECT code_commune AS code, median(price_m2) AS sold_m2 FROM {RESIDENTIAL_LOTS} GROUP BY ALL) USING (code)
        WHERE niveau = 'commune'
    """
    assert_same_rows(
        queries.commune_segments(spark, data_dir).drop("segment"),
        run_duckdb(data_dir, statement),
    )


def test_segments_form_compact_converged_clusters(spark, sample_dir):
    rows = records(queries.commune_segments(spark, sample_dir))
    features = np.log1p(
        [[row[name] for name in segments.FEATURE_COLUMNS] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row["segment"] - 1 for row in rows])
    assert set(labels) == set(range(6))

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.45 * (features**2).sum()
    )


def test_sidebars_for_requested_areas_match_full_run(spark, odd_dir, tmp_path):
    area_filters = {
        "code": "11001",
        "areas": [("departement", "11"), ("commune", "nowhere")],
        "ids": ["110000000"],
    }
    expected = run_duckdb(
        odd_dir, f"FROM ({sql.AREA_SIDEBAR_PUBLISH_SQL}) WHERE code IN ('11001', '11')"
    )
    assert_same_rows(
        queries.area_sidebar_publish(
            spark, odd_dir, f"{tmp_path}/asked", **area_filters
        ),
        expected,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/asked")
        .select("breadcrumb.step_libelle", "first_page.prix")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="unknown level"):
        queries.area_sidebar_publish(spark, odd_dir, areas=[("canton", "11")])


@pytest.mark.parametrize("most_gathered", [0, 4, 100])
def test_term_lists_are_independent_of_aggregation_strategy(
    spark, monkeypatch, most_gathered
):
    monkeypatch.setattr(sidebars, "_MOST_MENTIONS_GATHERED", most_gathered)
    communes = [
        {"id": f"8401{code}", "niveau": "commune", "code": code}
        for code in ("01001", "01002", "01003")
    ]
    areas_df = make_dataframe(
        spark,
        "maillage",
        [{"id": "840100000", "niveau": "departement", "code": "01"}, *communes],
    )
    # These reviews are synthetic test data.
    reviews_df = make_dataframe(
        spark,
        "code_commune string, sentiment string, text_fr string",
        [
            ("01001", "positive", "Calme, très calme"),
            ("01001", "positive", "Calme, très calme"),
            ("01001", None, "bruit gare parc route ville"),
            ("01001", "top", "ville"),
            ("01002", "negative", "route bruit"),
            ("01002", "negative", None),
            ("01003", "positive", "très ?"),
            (None, "positive", "perdu"),
        ],
    )
    summary_df = sidebars.summarise_sidebars(
        sidebars.build_sidebars(
            areas_df, make_dataframe(spark, "proprietes", []), reviews_df
        )
    )
    assert collect_sorted_tuples(
        summary_df, "code", "top_terms", "positive_terms", "negative_terms"
    ) == [
        ("01", "bruit calme route ville gare", "calme", "bruit route"),
        ("01001", "calme ville bruit gare parc", "calme", ""),
        ("01002", "bruit route", "", "bruit route"),
        ("01003", "", "", ""),
    ]


def test_term_counts_are_shuffled_only_for_large_areas(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(sidebars, "_MENTIONS_PER_TASK", 2)
    tables = read_tables(spark, odd_dir, "maillage", "proprietes", "review_store")
    plan = get_executed_plan(sidebars.build_sidebars(*tables))
    assert len(re.findall(r"Exchange hashpartitioning\(.*token#", plan)) == 1
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(niveau#\d+, code#\d+, (\d+)\), REPARTITION_BY_NUM",
        plan,
    )
    assert int(num_partitions) > int(spark.conf.get("spark.sql.shuffle.partitions"))
