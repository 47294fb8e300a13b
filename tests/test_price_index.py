"""Tests comparing the price index to a dense regression with market and month fixed effects."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from terroir.plans.market import price_index, queries
from terroir.plans.sql import RESIDENTIAL_LOTS, departement_of
from tests.support import (
    assert_same_rows,
    make_dataframe,
    group_rows,
    run_duckdb,
    collect_sorted_tuples,
)

LOTS_SQL = f"""
SELECT unnest(['overall', {departement_of("code_commune")}]) AS scope, code_commune || type_local AS market,
       strftime(date_mutation, '%Y-%m') AS period, ln(price_m2) AS log_price
FROM {RESIDENTIAL_LOTS} WHERE date_mutation IS NOT NULL AND length(code_commune) = 5 AND price_m2 BETWEEN 100 AND 50000
"""


def compute_reference_index(
    scope: str, lots: list[dict], base_period: str
) -> list[dict]:
    """Compute the monthly index by least squares, with None where the contrast with the base is not estimable."""
    levels = sorted(
        {lot[factor] for lot in lots for factor in ("market", "period")} | {base_period}
    )
    one_hot = dict(zip(levels, np.eye(len(levels))))
    design = np.array([one_hot[lot["market"]] + one_hot[lot["period"]] for lot in lots])
    pseudoinverse = np.linalg.pinv(normal_matrix := design.T @ design, 1e-10)
    effects = pseudoinverse @ (design.T @ [lot["log_price"] for lot in lots])
    rows = []
    for period, period_lots in group_rows(lots, "period").items():
        contrast = one_hot[period] - one_hot[base_period]
        is_estimable = np.allclose(
            contrast @ pseudoinverse @ normal_matrix, contrast, atol=1e-6
        )
        index = float(100 * np.exp(contrast @ effects)) if is_estimable else None
        rows.append(
            {
                "scope": scope,
                "period": period,
                "lots": len(period_lots),
                "price_index": index,
            }
        )
    return rows


@pytest.mark.parametrize("base", ["2024-01", "2023-01"])
def test_index_matches_dense_regression(spark, data_dir, base):
    lots_by_scope = group_rows(run_duckdb(data_dir, LOTS_SQL), "scope")
    expected = [
        row
        for scope, lots in lots_by_scope.items()
        for row in compute_reference_index(scope, lots, base)
    ]
    assert_same_rows(queries.sale_price_index(spark, data_dir, base), expected, 1e-7)


def test_index_controls_for_commune_mix_and_is_null_for_disconnected_months(spark):
    valid_sales = [
        ("01001", 1, 1000),
        ("01001", 2, 1100),
        ("01002", 2, 9000),
        ("01002", 3, 9000),
        ("01003", 4, 500),
    ]
    excluded_sales = [("01001", 1, 1000), ("01001", 1, 99), ("1001", 1, 700)]
    lots = [
        {
            "code_commune": code,
            "date_mutation": date(2024, month, 1),
            "valeur_fonciere": Decimal(price),
        }
        | {"type_local": "Maison", "surface_bati": 1}
        for code, month, price in [
            *valid_sales,
            *excluded_sales,
            ("02001", 3, 100),
            ("02001", 4, 50_000),
        ]
    ]
    result = collect_sorted_tuples(
        price_index.compute_monthly_index(
            make_dataframe(spark, "valeurs_foncieres", lots)
        )
    )
    assert [
        (scope, count, index and round(index, 6)) for scope, _, count, index in result
    ] == [
        *[("01", 1, 100), ("01", 2, 110), ("01", 1, 110), ("01", 1, None)],
        *[("02", 1, None), ("02", 1, None)],
        *[
            ("overall", 1, 100),
            ("overall", 2, 110),
            ("overall", 2, 110),
            ("overall", 2, 55_000),
        ],
    ]
