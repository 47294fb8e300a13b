"""Monthly home price index, adjusted for the mix of communes and property types sold.

Log price per square metre is fitted by least squares with two-way fixed effects: market (commune and property type)
and month. There can be millions of markets, but demeaning log prices within each market eliminates their effects.
This leaves one equation per month, whose coefficients are sums over the markets. Spark computes those sums; only the
small linear system for each scope is solved inside a task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import departement_code_from_commune, explode_scopes
from terroir.operators.components import min_component_labels
from terroir.plans.market.prices import select_home_lots
from terroir.workspace import materialize

BASE_PERIOD = "2024-01"

_MARKET_KEY = ["departement", "code_commune", "type_local"]


def compute_monthly_index(
    raw_sales: DataFrame,
    base_period: str = BASE_PERIOD,
    min_price_m2: float = 100,
    max_price_m2: float = 50_000,
) -> DataFrame:
    """Compute `lots` and `price_index` per `scope` (a département or `overall`) and `period` with sales.

    Uses deduplicated home lots that have a date, a département and a price within the given bounds. The index is 100
    in `base_period`. Two months are comparable only if a chain of markets with sales in several months connects them,
    so the index is null for any month not connected to `base_period`.
    """
    price = F.col("valeur_fonciere")
    surface = F.col("surface_bati").cast("long")
    in_range_sales = raw_sales.filter(
        price.between(surface * min_price_m2, surface * max_price_m2)
    )
    key_columns = {
        "departement": departement_code_from_commune("code_commune"),
        "period": F.date_format("date_mutation", "yyyy-MM"),
    }
    lots = (
        select_home_lots(in_range_sales)
        .withColumns(key_columns)
        .dropna(subset=list(key_columns))
    )

    def solve_scope(equations: pa.Table) -> pa.Table:
        return equations.select(["scope", "period", "lots"]).append_column(
            "price_index", _solve_price_index(equations, base_period)
        )

    schema = "scope string, period string, lots bigint, price_index double"
    return (
        _build_normal_equations(lots).groupBy("scope").applyInArrow(solve_scope, schema)
    )


def _build_normal_equations(lots: DataFrame) -> DataFrame:
    """Aggregate the terms of the normal equations per scope and month.

    `lots` is the lot count, `excess` is the sum of log prices demeaned by market, and `ties` lists the edge weights to
    earlier months. The weight between two months is the sum, over markets, of the product of their lot counts divided
    by the market's total. Each market belongs to one département, so national sums roll up from département sums.
    """
    monthly_stats = lots.groupBy(*_MARKET_KEY, "period").agg(
        F.count("*").alias("lots"), F.sum(F.ln("price_m2")).alias("logs")
    )
    markets = monthly_stats.groupBy(*_MARKET_KEY).agg(
        F.collect_list(F.struct("period", "lots", "logs")).alias("months"),
        F.sum("lots").alias("market_lots"),
        (F.sum("logs") / F.sum("lots")).alias("mean_log"),
    )
    market_months = materialize(markets).select("*", F.inline("months"))

    def sum_by_scope(df: DataFrame, keys: list[str], **expressions: str) -> DataFrame:
        sum_exprs = (
            F.expr(f"sum({expression}) AS {name}")
            for name, expression in expressions.items()
        )
        departement_sums = df.groupBy("departement", *keys).agg(*sum_exprs)
        scope_groups = departement_sums.withColumn(
            "scope", explode_scopes("departement")
        ).groupBy("scope", *keys)
        return scope_groups.agg(*(F.sum(name).alias(name) for name in expressions))

    month_pairs = market_months.withColumn("other", F.explode("months")).filter(
        "other.period < period"
    )
    month_pairs = month_pairs.withColumn("earlier", F.col("other.period"))
    edges = sum_by_scope(
        month_pairs, ["period", "earlier"], weight="lots * (other.lots / market_lots)"
    )
    adjacency_lists = edges.groupBy("scope", "period").agg(
        F.collect_list(F.struct("earlier", "weight")).alias("ties")
    )
    totals = sum_by_scope(
        market_months, ["period"], lots="lots", excess="logs - lots * mean_log"
    )
    return totals.join(adjacency_lists, ["scope", "period"], "left")


def _solve_price_index(equations: pa.Table, base_period: str) -> pa.Array:
    """Solve for one scope's monthly index using the graph Laplacian of `ties`, with the base effect fixed at 0."""
    period_to_row = {
        period: row for row, period in enumerate(equations["period"].to_pylist())
    }
    if base_period not in period_to_row:
        return pa.nulls(len(period_to_row), pa.float64())
    weights = np.zeros((len(period_to_row), len(period_to_row)))
    for row, edges in enumerate(equations["ties"].to_pylist()):
        for edge in edges or ():
            weights[row, period_to_row[edge["earlier"]]] = weights[
                period_to_row[edge["earlier"]], row
            ] = edge["weight"]

    component_labels = min_component_labels(*np.nonzero(weights), len(period_to_row))
    is_connected = component_labels == component_labels[period_to_row[base_period]]
    unknowns = np.flatnonzero(
        is_connected & (np.arange(len(period_to_row)) != period_to_row[base_period])
    )
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.zeros(len(period_to_row))
    effects[unknowns] = np.linalg.solve(
        laplacian[np.ix_(unknowns, unknowns)], equations["excess"].to_numpy()[unknowns]
    )
    return pa.array(100 * np.exp(effects), mask=~is_connected)
