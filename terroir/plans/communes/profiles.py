"""One nested document per commune with its sales, amenities and crime, ready to be served.

A profile directory always contains two tables, regardless of data size. `profiles` has exactly one row per commune,
with the first part of each list, the list's full length in `<list>_length` and its number of parts in `<list>_parts`.
`continuations` holds parts 2 and up. This way no list is truncated and no task has to hold all of a large city's
entries. Use `read_list_entries` to get all entries of a list with their positions.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.dates import format_iso_date
from terroir.functions.numbers import MONEY_TYPE
from terroir.operators.ordering import nulls_last, with_row_number_for_duplicates
from terroir.plans.amenities.catalogue import (
    DISPLAY_ORDER,
    filter_geolocated,
    with_type_labels,
)
from terroir.plans.crime.series import LATEST_YEAR, aggregate_by_year
from terroir.plans.crime.shares import compute_area_shares
from terroir.plans.territory.hierarchy import communes
from terroir.workspace import materialize, materialize_with_metrics

# Maximum number of entries per list in a single stored row.
ENTRIES_PER_PART = 50_000

LIST_COLUMNS = ("sales", "amenities", "crime")

_SHARE_COLUMNS = ["crime_value", "ratio_pour_mille", "color"]


def write_profiles(
    folder: str,
    areas: DataFrame,
    sales: DataFrame,
    amenities: DataFrame,
    amenity_types: DataFrame,
    offences: DataFrame,
    include_sales: bool = True,
    include_amenities: bool = True,
    include_crime: bool = True,
    year: str = LATEST_YEAR,
    entries_per_part: int = ENTRIES_PER_PART,
    code: str | None = None,
) -> None:
    """Write a profile with the crime share and sorted `LIST_COLUMNS` for every commune, or only for `code` if given.

    A list is empty if it has no data or its `include_*` flag is false. Each part of a list has at most
    `entries_per_part` entries.
    """
    if entries_per_part < 1:
        raise ValueError(f"a part holds at least one entry, got {entries_per_part}")
    sales, amenities, offences = (
        df if included else df.limit(0)
        for df, included in [
            (sales, include_sales),
            (amenities, include_amenities),
            (offences, include_crime),
        ]
    )
    # Compute shares before filtering by code, because the denominator covers the offences of all communes.
    shares = (
        compute_area_shares(communes(offences), year)
        .withColumnRenamed("value", "crime_value")
        .select("code", *_SHARE_COLUMNS)
    )
    if code:
        areas, sales, offences = (
            df.filter(F.col("code") == code) for df in (areas, sales, offences)
        )
        amenities = amenities.filter(F.col("code_commune") == code)
    commune_sales = communes(sales).select(
        "code",
        format_iso_date("date_mutation").alias("date_mutation"),
        "nature_mutation",
        F.zeroifnull("somme_valeur_fonciere").alias("value"),
    )
    commune_amenities = with_type_labels(
        filter_geolocated(amenities), amenity_types
    ).select(F.col("code_commune").alias("code"), *DISPLAY_ORDER, "lib_mod")
    commune_offences = communes(offences)
    sections = {
        "sales": commune_sales,
        "amenities": commune_amenities,
        "crime": aggregate_by_year(commune_offences).drop("niveau"),
    }
    # A commune's source row count is an upper bound on its entry count and is cheaper to compute.
    source_rows = (
        commune_sales.select("code")
        .union(amenities.select("code_commune"))
        .union(commune_offences.select("code"))
    )
    entries = _with_part_number(
        _union_sections(sections), source_rows.groupBy("code").count(), entries_per_part
    )

    continuations = _collect_entry_lists(entries.filter("part > 1")).join(
        communes(areas), "code", "left_semi"
    )
    continuations = continuations.withColumn(
        "entries_before", (F.col("part").cast("long") - 1) * entries_per_part
    )
    continuations.write.parquet(f"{folder}/continuations")
    continuations = areas.sparkSession.read.schema(continuations.schema).parquet(
        f"{folder}/continuations"
    )
    base_profiles = (
        communes(areas).select("code", "libelle").join(shares, "code", "left")
    )
    profiles = base_profiles.join(
        _collect_entry_lists(entries.filter("part = 1")).drop("part"), "code", "left"
    )
    profiles = profiles.withColumns(
        {name: F.coalesce(name, F.array()) for name in LIST_COLUMNS}
    )
    _with_list_lengths(profiles, continuations, entries_per_part).write.parquet(
        f"{folder}/profiles"
    )


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `profiles` table, which has one row per commune."""
    return spark.read.parquet(f"{folder}/profiles")


def read_list_entries(spark: SparkSession, folder: str, list_column: str) -> DataFrame:
    """Explode one of `LIST_COLUMNS` across all parts, with each entry's commune `code` and 1-based `position`."""
    entries = _read_all_parts(spark, folder).select(
        "code", "entries_before", F.posexplode(list_column)
    )
    return entries.select(
        "code",
        (F.zeroifnull("entries_before") + F.col("pos") + 1).alias("position"),
        "col.*",
    )


def summarise_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per written profile, with counts and totals across all its parts."""
    part_sales_total = F.aggregate(
        "sales.value",
        F.lit(0).cast(MONEY_TYPE),
        lambda total, value: (total + value).cast(MONEY_TYPE),
    )
    return (
        _read_all_parts(spark, folder)
        .groupBy("code")
        .agg(
            F.max("libelle").alias("libelle"),
            F.sum(F.size("sales.value")).alias("sale_rows"),
            F.sum(part_sales_total).cast(MONEY_TYPE).alias("sales_total"),
            F.sum(F.size("amenities.lib_mod")).alias("amenities"),
            F.sum(F.size(F.array_compact("amenities.lib_mod"))).alias(
                "labelled_amenities"
            ),
            F.sum(F.size("crime.annee")).alias("crime_points"),
            *(F.max(name).alias(name) for name in _SHARE_COLUMNS),
        )
    )


def _read_all_parts(spark: SparkSession, folder: str) -> DataFrame:
    continuations = spark.read.parquet(f"{folder}/continuations")
    return read_profiles(spark, folder).unionByName(
        continuations, allowMissingColumns=True
    )


def _collect_entry_lists(entries: DataFrame) -> DataFrame:
    sorted_lists = (
        F.sort_array(F.collect_list(name))["entry"].alias(name) for name in LIST_COLUMNS
    )
    return entries.groupBy("code", "part").agg(*sorted_lists)


def _with_list_lengths(
    profiles: DataFrame, continuations: DataFrame, entries_per_part: int
) -> DataFrame:
    continuation_lengths = F.struct(
        *(F.sum(F.size(name)).alias(name) for name in LIST_COLUMNS)
    )
    joined = profiles.join(
        continuations.groupBy("code").agg(continuation_lengths.alias("further")),
        "code",
        "left",
    )
    size_columns = {}
    for name in LIST_COLUMNS:
        size_columns[f"{name}_length"] = length = F.size(name) + F.zeroifnull(
            f"further.{name}"
        )
        size_columns[f"{name}_parts"] = F.greatest(
            F.ceil(length / entries_per_part), F.lit(1)
        )
    return joined.withColumns(size_columns).drop("further")


def _union_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Union all sections. Each row populates its section's column with a struct of sort keys followed by `entry`."""
    section_dfs = []
    for name, df in sections.items():
        fields = df.drop("code").columns
        sortable_entry = F.struct(
            *nulls_last(*fields), F.struct(*fields).alias("entry")
        )
        section_dfs.append(
            df.select("code", F.lit(name).alias("section"), sortable_entry.alias(name))
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        section_dfs,
    )


def _with_part_number(
    entries: DataFrame, row_counts: DataFrame, entries_per_part: int
) -> DataFrame:
    """Add each entry's `part`. Row numbers are computed only for communes that may need multiple parts."""
    large_communes, metrics = materialize_with_metrics(
        row_counts.filter(F.col("count") > entries_per_part), communes=F.count("*")
    )
    if not metrics["communes"]:
        return entries.withColumn("part", F.lit(1))
    # Materialize the entries because row numbering and both output tables reuse them.
    entries = materialize(entries)
    list_key = ["code", "section"]
    numbered = with_row_number_for_duplicates(
        entries.join(large_communes, "code", "left_semi"),
        list_key,
        entries.drop(*list_key).columns,
        "n",
    )
    chunked = materialize(
        numbered.withColumn(
            "part", F.ceil(F.col("n") / entries_per_part).cast("int")
        ).drop("n")
    )
    return (
        entries.join(large_communes, "code", "left_anti")
        .withColumn("part", F.lit(1))
        .unionByName(chunked)
    )
