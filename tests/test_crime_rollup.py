"""Tests for the offence rollup built from commune-level detail. The small tables are synthetic."""

from collections import Counter

from terroir.plans.crime import queries, rollup
from terroir.plans.territory.hierarchy import build_commune_hierarchy
from tests.support import (
    make_dataframe,
    records,
    read_table_rows,
    collect_sorted_tuples,
)

AREAS = [
    {"id": area_id, "code": code, "niveau": level}
    for area_id, code, level in [
        ("110000000", "11", "region"),
        ("111100000", "11", "departement"),
        ("111111001", "11001", "commune"),
        ("111212001", "12001", "commune"),
    ]
]
OFFENCES = [
    *[("11001", "commune", "2024", "vol", "faits", 2, 0.5)] * 2,
    ("11001", "commune", "2024", None, "faits", None, float("nan")),
    ("12001", "commune", "2024", "vol", "faits", 7, float("inf")),
    ("11001", "commune", "2024", None, "all", 999, 9.0),
    ("11", "departement", "2024", "vol", "faits", 999, 9.0),
    ("11001", "commune", None, "vol", "faits", 1, None),
    ("11001", "commune", "2024", "vol", None, 1, None),
    (None, "commune", "2024", "vol", "faits", 1, None),
]


def test_rollup_distinguishes_totals_from_null_indicators_and_skips_missing_ancestors(
    spark,
):
    offences_df = make_dataframe(spark, "reputations", OFFENCES)
    hierarchy_df = build_commune_hierarchy(make_dataframe(spark, "maillage", AREAS))
    assert collect_sorted_tuples(
        rollup.roll_up_offences(offences_df, hierarchy_df).drop("annee")
    ) == [
        ("commune", "11001", "all", None, 4, 1, 1.0),
        ("commune", "11001", "faits", None, 0, 1, None),
        ("commune", "11001", "faits", "vol", 4, 1, 1.0),
        ("commune", "12001", "all", None, 7, 1, None),
        ("commune", "12001", "faits", "vol", 7, 1, None),
        ("departement", "11", "all", None, 4, 1, None),
        ("departement", "11", "faits", None, 0, 1, None),
        ("departement", "11", "faits", "vol", 4, 1, None),
        ("region", "11", "all", None, 11, 2, None),
        ("region", "11", "faits", None, 0, 1, None),
        ("region", "11", "faits", "vol", 11, 2, None),
    ]
    assert collect_sorted_tuples(
        rollup.find_invalid_detail(offences_df, hierarchy_df)
    ) == [
        (*OFFENCES[-1], "unknown_commune"),
        (*OFFENCES[-3], "no_year"),
        (*OFFENCES[-2], "no_unit"),
    ]


def test_choropleth_reads_rollup_table_and_offence_counts_reconcile(
    spark, data_dir, tmp_path
):
    totals = Counter()
    for row in records(
        queries.crime_rollup_levels(spark, data_dir, str(tmp_path)).filter(
            "unite_de_compte != 'all'"
        )
    ):
        totals[row["niveau"], row["code"], row["annee"]] += row["nombre"]
    choropleth_rows = records(
        queries.crime_choropleth(
            spark, data_dir, offence_table=f"{tmp_path}/reputations.parquet"
        )
    )
    assert totals and all(
        area["value"] == totals[area["niveau"], area["code"], "2024"]
        for area in choropleth_rows
    )

    source_rows = read_table_rows(data_dir, "reputations")
    quarantined_rows = records(spark.read.parquet(f"{tmp_path}/quarantine"))
    detail_total = sum(
        row["nombre"] or 0
        for row in source_rows
        if row["niveau"] == "commune" and row["unite_de_compte"] != "all"
    )
    rollup_total = sum(
        count for (level, *_), count in totals.items() if level == "commune"
    )
    assert (
        rollup_total + sum(row["nombre"] or 0 for row in quarantined_rows)
        == detail_total
    )
