"""Tests for sales jobs that write tables and for approximate price quantiles."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from terroir.plans.market import facts, queries, sql
from terroir.plans.sql import RESIDENTIAL_LOTS, departement_of
from terroir.sources.tables import read_tables
from tests.brute_force import drop_keys
from tests.support import (
    assert_same_rows,
    make_dataframe,
    group_rows,
    records,
    run_duckdb,
    collect_sorted_tuples,
)


def test_rollup_partitions_by_level_and_year_and_quarantines_unknown_communes(
    spark, odd_dir, tmp_path
):
    daily = records(queries.sales_rollup_levels(spark, odd_dir, str(tmp_path)))
    expected = [
        row
        for row in daily
        if row["niveau"] == "region" and str(row["date_mutation"]).startswith("2023")
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/facts/niveau=region/year=2023"),
        [drop_keys(row, "niveau") for row in expected],
    )

    communes_sql = "(FROM maillage WHERE niveau = 'commune')"
    unmatched_sql = f"SELECT DISTINCT * FROM valeurs_foncieres ANTI JOIN {communes_sql} ON code = code_commune"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), run_duckdb(odd_dir, unmatched_sql)
    )


def test_overlapping_and_repeated_deliveries_add_each_lot_once(
    spark, odd_dir, tmp_path
):
    existing, raw_sales, areas = read_tables(
        spark, odd_dir, "fonciers", "valeurs_foncieres", "maillage"
    )
    original_bytes = Path(odd_dir, "fonciers.parquet").read_bytes()
    table = facts.open_sales_table(spark, str(tmp_path), existing)
    assert facts.apply_delivery(table, raw_sales.filter("id_mutation < 200"), areas) > 0
    assert facts.apply_delivery(table, raw_sales.filter("id_mutation > 100"), areas) > 0
    assert facts.apply_delivery(table, raw_sales, areas) == 0

    expected = [
        drop_keys(row, "action")
        for row in run_duckdb(odd_dir, sql.SALES_TABLE_REFRESH_SQL)
    ]
    assert_same_rows(facts.read_current_sums(table).drop("action"), expected)
    assert len(table.versions()) == 2
    assert Path(odd_dir, "fonciers.parquet").read_bytes() == original_bytes


def test_incremental_delivery_writes_only_changed_rows(spark, tmp_path):
    old_date = date(2020, 1, 1)
    new_date = date(2023, 1, 1)
    existing = make_dataframe(
        spark,
        "fonciers",
        [
            ("11001", "commune", day, None, Decimal(10))
            for day in (old_date, new_date, new_date, None)
        ],
    )
    areas = make_dataframe(
        spark, "maillage", [{"id": "111111001", "code": "11001", "niveau": "commune"}]
    )
    table = facts.open_sales_table(spark, str(tmp_path), existing)

    def apply_sale(
        sale_id: int, day: date | None, sale_type: str | None = None
    ) -> list[tuple]:
        lot = {
            "id_mutation": sale_id,
            "date_mutation": day,
            "nature_mutation": sale_type,
            "valeur_fonciere": Decimal(1),
        }
        facts.apply_delivery(
            table,
            make_dataframe(
                spark, "valeurs_foncieres", [{**lot, "code_commune": "11001"}]
            ),
            areas,
        )
        return collect_sorted_tuples(
            facts.read_current_sums(table),
            "date_mutation",
            "somme_valeur_fonciere",
            "action",
        )

    assert apply_sale(1, old_date) == [
        (None, 10, "kept"),
        (old_date, 11, "updated"),
        (new_date, 20, "kept"),
    ]
    assert apply_sale(2, new_date) == [
        (None, 10, "kept"),
        (old_date, 11, "kept"),
        (new_date, 21, "updated"),
    ]
    version_dir = tmp_path / table.versions()[-1]
    assert [partition_dir.name for partition_dir in version_dir.glob("year=*")] == [
        "year=2023"
    ]
    assert spark.read.parquet(str(version_dir)).count() == 1

    expected = [(None, 11, "updated"), (old_date, 11, "kept"), (new_date, 21, "kept")]
    assert (
        apply_sale(3, None)
        == apply_sale(3, None)
        == apply_sale(1, old_date)
        == expected
    )
    assert apply_sale(4, None, "Vente") == [
        (None, 1, "inserted"),
        (None, 11, "kept"),
        *expected[1:],
    ]


def test_sales_series_filters_by_area_and_sale_type(spark, odd_dir):
    predicate = "niveau = 'commune' AND code = '11001' AND nature_mutation = 'Vente'"
    statement = f"FROM ({sql.SALES_SERIES_SQL}) WHERE {predicate}"
    assert_same_rows(
        queries.sales_series(spark, odd_dir, "commune", "11001", "Vente"),
        run_duckdb(odd_dir, statement),
    )
    with pytest.raises(ValueError, match="unknown level"):
        queries.sales_series(spark, odd_dir, "canton", "11")


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    statement = f"SELECT unnest(['overall', {departement_of('code_commune')}]) AS scope, * FROM {RESIDENTIAL_LOTS}"
    groups = group_rows(
        [row for row in run_duckdb(data_dir, statement) if row["scope"]],
        "scope",
        "type_local",
    )
    estimates = records(queries.approx_price_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        prices = sorted(
            row["price_m2"] for row in groups[estimate["scope"], estimate["type_local"]]
        )
        assert estimate["lots"] == len(prices)
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            tolerance_band = prices[
                max(math.floor((quantile - 0.01) * len(prices)) - 1, 0) : math.ceil(
                    (quantile + 0.01) * len(prices)
                )
                + 1
            ]
            assert tolerance_band[0] <= estimate[name] <= tolerance_band[-1]
