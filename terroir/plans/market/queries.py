"""Sales and tax queries over a data directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terroir.plans.market import charts, facts, name_index, placing, price_index, prices
from terroir.plans.territory.hierarchy import build_commune_hierarchy
from terroir.sources.shelves import ShelvedTable
from terroir.sources.tables import read_table, read_tables
from terroir.workspace import unique_folder

log = logging.getLogger(__name__)


def sales_series(
    spark: SparkSession,
    data_dir: str,
    level: str | None = None,
    code: str | None = None,
    kind: str = charts.ALL_KINDS,
) -> DataFrame:
    """Return the daily sales series for one area or all areas, formatted for charting."""
    return charts.build_daily_series(
        read_table(spark, data_dir, "fonciers"), level, code, kind
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales totals per area, by sale type and across all types."""
    return charts.compute_monthly_totals(read_table(spark, data_dir, "fonciers"))


def sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each area's sales by sale type, ranked by descending total."""
    return charts.compute_sales_mix(read_table(spark, data_dir, "fonciers"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary sales statistics for every area."""
    return charts.summarise_sales(*read_tables(spark, data_dir, "fonciers", "maillage"))


def tax_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct property-tax amounts per area and fiscal year."""
    return charts.get_distinct_tax_amounts(read_table(spark, data_dir, "taxe_fonciers"))


def tax_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the distinct property-tax amounts per area and fiscal year."""
    return charts.compute_yearly_tax(read_table(spark, data_dir, "taxe_fonciers"))


def market_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales, property tax and offences into one yearly panel."""
    return charts.build_year_panel(
        *read_tables(spark, data_dir, "fonciers", "taxe_fonciers", "reputations")
    )


def sales_name_contains(
    spark: SparkSession, data_dir: str, text: str = "ourg-en"
) -> DataFrame:
    """Find the raw sales whose commune name contains `text`."""
    return facts.filter_by_commune_name(
        read_table(spark, data_dir, "valeurs_foncieres"), text
    )


def sales_name_search(
    spark: SparkSession,
    data_dir: str,
    texts: Sequence[str] = ("ourg-en", "Val", "Île"),
    loosely: bool = False,
    output: str | None = None,
    saved_index: str | None = None,
) -> DataFrame:
    """Search raw sales by commune name substrings, using `saved_index` or building a new index at `output`."""
    index = ShelvedTable(
        spark, saved_index or output or unique_folder(spark, "sales-by-name")
    )
    if not saved_index:
        name_index.publish_sales(
            index, read_table(spark, data_dir, "valeurs_foncieres")
        )
    return name_index.search_sales(index, texts, loosely)


def sales_rollup_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up raw sales into daily facts at all three administrative levels.

    The facts are written to `output/facts`, and lots with an unknown commune to `output/quarantine`.
    """
    output = output or unique_folder(spark, "sales-rollup")
    raw_sales, areas = read_tables(spark, data_dir, "valeurs_foncieres", "maillage")
    hierarchy = build_commune_hierarchy(areas)
    daily_facts = facts.build_daily_facts(raw_sales, hierarchy)
    facts.write_facts(daily_facts, f"{output}/facts")
    facts.find_unmatched_lots(raw_sales, hierarchy).write.parquet(
        f"{output}/quarantine"
    )
    return (
        spark.read.schema(daily_facts.schema)
        .parquet(f"{output}/facts")
        .select(*daily_facts.columns)
    )


def sales_table_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge raw sales into the daily totals table at `output`, which is initialised from the stored totals."""
    stored_totals, raw_sales, areas = read_tables(
        spark, data_dir, "fonciers", "valeurs_foncieres", "maillage"
    )
    table = facts.open_sales_table(
        spark, output or unique_folder(spark, "sales"), stored_totals
    )
    log.info(
        "added %d new lots to %s",
        facts.apply_delivery(table, raw_sales, areas),
        table.root,
    )
    return facts.read_current_sums(table)


def sale_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's quarterly median sale price per square metre."""
    return prices.compute_quarterly_trend(
        *read_tables(spark, data_dir, "valeurs_foncieres", "maillage")
    )


def sale_price_index(
    spark: SparkSession,
    data_dir: str,
    base: str = price_index.BASE_PERIOD,
    min_price_m2: float = 100,
    max_price_m2: float = 50_000,
) -> DataFrame:
    """Estimate a monthly home price index by département and overall, controlling for commune and property type."""
    return price_index.compute_monthly_index(
        read_table(spark, data_dir, "valeurs_foncieres"),
        base,
        min_price_m2,
        max_price_m2,
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the sale price per square metre by département and overall."""
    return prices.estimate_price_quantiles(
        read_table(spark, data_dir, "valeurs_foncieres")
    )


def sale_commune_by_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geocoded sale to the commune boundary that contains it, and validate its declared commune."""
    return placing.locate_sales_by_boundary(
        *read_tables(spark, data_dir, "valeurs_foncieres", "maillage")
    )
