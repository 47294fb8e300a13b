"""Yearly offence time series, trend summaries, and reconciliation of stored totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, is_year
from terroir.functions.numbers import percent_change, rounded_quotient
from terroir.plans.territory.hierarchy import communes

TOTAL_UNIT = "all"
LATEST_YEAR = "2024"

_SERIES_KEY = [*AREA_KEYS, "unite_de_compte"]


def filter_by_unit(offences: DataFrame, unit: str) -> DataFrame:
    """Filter to one counting unit. `all` selects the stored totals and is not a wildcard."""
    return offences.filter(F.col("unite_de_compte") == unit)


def filter_stored_totals(offences: DataFrame, year: str | None = None) -> DataFrame:
    """Return the stored total rows with a non-null level and year, optionally filtered to `year`."""
    year_filter = (
        F.col("annee").isNotNull() if year is None else F.col("annee") == str(year)
    )
    return filter_by_unit(offences, TOTAL_UNIT).filter(
        year_filter & F.col("niveau").isNotNull()
    )


def sum_offences_by_commune(offences: DataFrame, year: str = LATEST_YEAR) -> DataFrame:
    """Sum one year's `offences` per commune `code`. The sum is null if no count is recorded."""
    return (
        filter_stored_totals(communes(offences), year)
        .groupBy("code")
        .agg(F.sum("nombre").alias("offences"))
    )


def aggregate_by_year(offences: DataFrame) -> DataFrame:
    """Sum counts and rates across indicators for each area, year and counting unit."""
    return (
        offences.dropna(subset=AREA_KEYS)
        .groupBy(*AREA_KEYS, "annee", "unite_de_compte")
        .agg(
            F.sum("nombre").alias("value"),
            F.sum("taux_pour_mille").alias("taux_pour_mille"),
        )
    )


def summarise_trends(offences: DataFrame) -> DataFrame:
    """Compute the min and max (with their earliest years), mean and percent changes per area and unit.

    The total change compares the first and last available years; the latest change compares the last
    two, even if they are not consecutive. A series has one row per four-digit year, so window partitions stay small.
    """
    yearly = aggregate_by_year(
        offences.filter(is_year("annee") & F.col("unite_de_compte").isNotNull())
    ).fillna(0, ["value"])
    lagged = yearly.withColumn(
        "before", F.lag("value").over(Window.partitionBy(*_SERIES_KEY).orderBy("annee"))
    )
    summary = lagged.groupBy(*_SERIES_KEY).agg(
        F.count("*").alias("years"),
        F.sum("value").alias("total"),
        F.min(F.struct(-F.col("value"), "annee", "value")).alias("highest"),
        F.min(F.struct("value", "annee")).alias("lowest"),
        F.min_by("value", "annee").alias("first"),
        F.max_by(F.struct("value", "before"), "annee").alias("last"),
    )
    return summary.select(
        *_SERIES_KEY,
        F.col("years").cast("int"),
        F.col("highest.value").alias("max_value"),
        F.col("highest.annee").alias("max_year"),
        F.col("lowest.value").alias("min_value"),
        F.col("lowest.annee").alias("min_year"),
        rounded_quotient("total", "years").alias("mean_value"),
        percent_change("first", "last.value").alias("total_change_pct"),
        percent_change("last.before", "last.value").alias("latest_change_pct"),
    )


def audit_totals(offences: DataFrame) -> DataFrame:
    """Return the areas and years whose stored total is missing, has no detail rows, or differs from their sum."""
    count = F.zeroifnull("nombre")
    is_total = F.col("unite_de_compte") == TOTAL_UNIT
    stored = F.col("stored_total")
    detail = F.col("detail_total")
    problem = (
        F.when(stored.isNull(), "no_total")
        .when(detail.isNull(), "no_detail")
        .otherwise("mismatch")
    )
    return (
        offences.dropna(subset=[*_SERIES_KEY, "annee"])
        .groupBy(*AREA_KEYS, "annee")
        .agg(
            F.sum(F.when(is_total, count)).alias("stored_total"),
            F.sum(F.when(~is_total, count)).alias("detail_total"),
        )
        .filter(~stored.eqNullSafe(detail))
        .select(
            *AREA_KEYS,
            "annee",
            problem.alias("problem"),
            stored,
            detail,
            (stored - detail).alias("difference"),
        )
    )
