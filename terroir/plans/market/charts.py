"""Market chart datasets for every area, built from the stored daily sales totals and property tax.

A stored sales row is the total for one area, day and sale type, so `n_rows` counts these aggregated rows
rather than individual sales. Null amounts are treated as zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, DEPARTEMENT, is_area, is_year
from terroir.functions.dates import format_iso_date, format_iso_month
from terroir.functions.numbers import MONEY_TYPE, is_finite, rounded_quotient
from terroir.plans.crime.series import filter_stored_totals

ALL_KINDS = "all"

# The tax table's abbreviation for the département level.
_DEPARTEMENT_ABBREVIATION = "dep"


def _prepare_sale_amounts(sales: DataFrame) -> DataFrame:
    return sales.dropna(subset=AREA_KEYS).withColumn(
        "amount", F.zeroifnull("somme_valeur_fonciere")
    )


def _expand_categories(sales: DataFrame) -> DataFrame:
    """Explode each row into the `all` category and its own sale type, if it has one."""
    sale_type = F.col("nature_mutation")
    all_category = F.lit(ALL_KINDS)
    categories = F.when(
        sale_type != all_category, F.array(all_category, sale_type)
    ).otherwise(F.array(all_category))
    return _prepare_sale_amounts(sales).withColumn("category", F.explode(categories))


def build_daily_series(
    sales: DataFrame,
    level: str | None = None,
    code: str | None = None,
    sale_type: str = ALL_KINDS,
) -> DataFrame:
    """Format the daily totals for charting, optionally filtered by `sale_type` or area (both `level` and `code`)."""
    if level and code:
        sales = sales.filter(is_area(level, code))
    if sale_type != ALL_KINDS:
        sales = sales.filter(F.col("nature_mutation") == sale_type)
    day = format_iso_date("date_mutation")
    value = F.col("amount").cast("double")
    return _prepare_sale_amounts(sales).select(
        *AREA_KEYS, day.alias("date_mutation"), "nature_mutation", value.alias("value")
    )


def compute_monthly_totals(sales: DataFrame) -> DataFrame:
    """Sum sales per area, category and month, rounded to whole euros. Rows with a null date are excluded."""
    return (
        _expand_categories(sales.filter(F.col("date_mutation").isNotNull()))
        .groupBy(
            *AREA_KEYS, "category", format_iso_month("date_mutation").alias("period")
        )
        .agg(
            rounded_quotient(F.sum("amount"), F.lit(1)).alias("value"),
            F.count("*").alias("n_rows"),
        )
    )


def compute_sales_mix(sales: DataFrame) -> DataFrame:
    """Compute each sale type's share of its area's total, ranked in descending order."""
    by_sale_type = _prepare_sale_amounts(sales).groupBy(*AREA_KEYS, "nature_mutation")
    totals = by_sale_type.agg(
        F.sum("amount").cast(MONEY_TYPE).alias("total"), F.count("*").alias("n_rows")
    )
    area_window = Window.partitionBy(*AREA_KEYS)
    rank = F.row_number().over(
        area_window.orderBy(F.desc("total"), F.asc_nulls_last("nature_mutation"))
    )
    share = F.try_divide(
        F.col("total").cast("double") * 100,
        F.sum("total").over(area_window).cast("double"),
    )
    return totals.select(
        *AREA_KEYS,
        rank.alias("rank"),
        "nature_mutation",
        "total",
        "n_rows",
        share.alias("percentage"),
    )


def summarise_sales(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the total, count, mean, minimum and maximum per known area and category.

    The minimum and maximum are reported with their earliest dates. An area without sales gets one `all` row of zeros.
    """
    date_tiebreakers = [F.col("date_mutation").isNull(), "date_mutation"]
    stats = (
        _expand_categories(sales)
        .groupBy(*AREA_KEYS, "category")
        .agg(
            F.sum("amount").alias("total"),
            F.count("*").alias("n_rows"),
            F.min(F.struct(-F.col("amount"), *date_tiebreakers, "amount")).alias(
                "highest"
            ),
            F.min(F.struct("amount", *date_tiebreakers)).alias("lowest"),
        )
    )
    return (
        areas.select(*AREA_KEYS)
        .join(stats, AREA_KEYS, "left")
        .select(
            *AREA_KEYS,
            F.coalesce("category", F.lit(ALL_KINDS)).alias("category"),
            F.zeroifnull("total").cast(MONEY_TYPE).alias("total"),
            F.zeroifnull("n_rows").alias("n_rows"),
            F.zeroifnull(rounded_quotient("total", "n_rows")).alias("mean_value"),
            F.zeroifnull("highest.amount").alias("max_value"),
            F.col("highest.date_mutation").alias("max_date"),
            F.zeroifnull("lowest.amount").alias("min_value"),
            F.col("lowest.date_mutation").alias("min_date"),
        )
    )


def normalize_tax_levels(tax: DataFrame) -> DataFrame:
    """Replace `dep` with `departement` in the tax table's `niveau` column."""
    return tax.replace(_DEPARTEMENT_ABBREVIATION, DEPARTEMENT, subset=["niveau"])


def get_distinct_tax_amounts(tax: DataFrame) -> DataFrame:
    """Return the distinct finite amounts per area and fiscal year. The source table contains many duplicates."""
    valid_tax = (
        normalize_tax_levels(tax)
        .dropna(subset=[*AREA_KEYS, "exercice"])
        .filter(is_finite("somme"))
    )
    return valid_tax.select(*AREA_KEYS, "exercice", "somme").distinct()


def compute_yearly_tax(tax: DataFrame) -> DataFrame:
    """Compute the mean tax amount per area and fiscal year, exact to the cent and then rounded to whole euros."""
    decimal_amount = F.col("somme").try_cast(MONEY_TYPE)
    return (
        get_distinct_tax_amounts(tax)
        .groupBy(*AREA_KEYS, "exercice")
        .agg(
            F.count("*").alias("amounts"),
            F.min("somme").alias("min_somme"),
            F.max("somme").alias("max_somme"),
            rounded_quotient(F.sum(decimal_amount), F.count("*")).alias("value"),
        )
    )


def build_year_panel(
    sales: DataFrame, tax: DataFrame, offences: DataFrame
) -> DataFrame:
    """Combine sales, mean tax and offences per area and year, with the year-over-year sales ratio.

    The three sources are unioned and aggregated together, which takes one shuffle where joins would take three.
    """
    sale_amounts = _prepare_sale_amounts(sales).select(
        *AREA_KEYS, F.year("date_mutation").alias("year"), "amount"
    )
    tax_amounts = get_distinct_tax_amounts(tax).select(
        *AREA_KEYS, _parse_year("exercice"), "somme"
    )
    offence_counts = filter_stored_totals(offences).select(
        *AREA_KEYS, _parse_year("annee"), F.zeroifnull("nombre").alias("nombre")
    )
    panel = (
        sale_amounts.unionByName(tax_amounts, allowMissingColumns=True)
        .unionByName(offence_counts, allowMissingColumns=True)
        .dropna(subset=[*AREA_KEYS, "year"])
        .groupBy(*AREA_KEYS, "year")
        .agg(
            F.sum("amount").cast(MONEY_TYPE).alias("sales_total"),
            F.avg("somme").alias("tax_mean"),
            F.sum("nombre").alias("offences"),
        )
    )
    total = F.col("sales_total").cast("double")
    previous_year_total = F.max(total).over(
        Window.partitionBy(*AREA_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    ratio = F.try_divide(total, previous_year_total).alias("sales_ratio")
    return panel.select(
        *AREA_KEYS, "year", "sales_total", ratio, "tax_mean", "offences"
    )


def _parse_year(column_name: str) -> Column:
    return F.when(is_year(column_name), F.col(column_name).try_cast("int")).alias(
        "year"
    )
