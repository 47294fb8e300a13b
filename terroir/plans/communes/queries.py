"""Cross-domain queries over a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.codes import COMMUNE, validate_level, is_any_area
from terroir.operators.models import DEFAULT_POLICY, CallPolicy, Model
from terroir.plans.communes import (
    facets,
    profiles,
    repair,
    scorecard,
    segments,
    sidebars,
)
from terroir.plans.communes.fact_store import DATASETS, FactStore
from terroir.plans.communes.site import Site
from terroir.plans.crime.series import LATEST_YEAR
from terroir.plans.listings.queries import TRIAL_LOAD_TIME
from terroir.plans.reviews import keyword_models
from terroir.sources.tables import read_table, read_tables
from terroir.workspace import unique_folder


def commune_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    include_sales: bool = True,
    include_amenities: bool = True,
    include_crime: bool = True,
    entries_per_part: int = profiles.ENTRIES_PER_PART,
    code: str | None = None,
) -> DataFrame:
    """Write nested profiles to `output` for every commune, or only for `code` if given, and return a summary."""
    output = output or unique_folder(spark, "commune-profiles")
    tables = read_tables(
        spark,
        data_dir,
        "maillage",
        "fonciers",
        "equipements",
        "equipements_type",
        "reputations",
    )
    include_flags = include_sales, include_amenities, include_crime
    profiles.write_profiles(
        output, *tables, *include_flags, entries_per_part=entries_per_part, code=code
    )
    return profiles.summarise_profiles(spark, output)


def commune_scorecard(
    spark: SparkSession, data_dir: str, year: str = LATEST_YEAR
) -> DataFrame:
    """Build a scorecard of price, sentiment, crime, tax and amenity metrics for every commune."""
    table_names = (
        "maillage",
        "proprietes",
        "review_store",
        "reputations",
        "taxe_fonciers",
        "equipements",
    )
    return scorecard.build_scorecard(*read_tables(spark, data_dir, *table_names), year)


def commune_segments(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Cluster communes into segments of similar size, crime and price."""
    tables = read_tables(
        spark,
        data_dir,
        "maillage",
        "equipements",
        "proprietes",
        "reputations",
        "valeurs_foncieres",
    )
    return segments.with_segments(segments.build_commune_features(*tables), count)


def series_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories and periods that each area's charts can be filtered by."""
    return facets.build_chart_facets(
        *read_tables(
            spark, data_dir, "reputations", "fonciers", "taxe_fonciers", "equipements"
        )
    )


def area_sidebar_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    level: str = COMMUNE,
    code: str | None = None,
    areas: Sequence[tuple[str, str]] | None = None,
    ids: Sequence[str] | None = None,
    stop_words: Sequence[str] = sidebars.SIDEBAR_STOP_WORDS,
) -> DataFrame:
    """Write each area's map sidebar to `output` and return a summary.

    To write a subset, pass one `level` and `code`, a list of such pairs as `areas`, or a list of `ids`.
    """
    validate_level(level)
    output = output or unique_folder(spark, "area-sidebars")
    hierarchy, listings, documents = read_tables(
        spark, data_dir, "maillage", "proprietes", "review_store"
    )
    requested_areas = None
    if (code, areas, ids) != (None, None, None):
        area_keys = [*(areas or ()), *([] if code is None else [(level, code)])]
        requested_areas = hierarchy.filter(
            is_any_area(area_keys) | F.col("id").isin(list(ids or ()))
        )
    area_sidebars = sidebars.build_sidebars(
        hierarchy, listings, documents, stop_words, requested_areas
    )
    area_sidebars.write.parquet(output)
    return sidebars.summarise_sidebars(
        spark.read.schema(area_sidebars.schema).parquet(output)
    )


def site_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = keyword_models.two_way_labeller,
    loaded_at: datetime = TRIAL_LOAD_TIME,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load and score the saved pages into the site at `output`, republish changed sidebars, and report the changes.

    A new site is initialised with copies of the stored listings and reviews.
    """
    table_names = ("saved_pages", "maillage", "proprietes", "review_store")
    saved_pages, areas, listings, documents = read_tables(spark, data_dir, *table_names)
    site = Site(spark, output or unique_folder(spark, "site"))
    site.start_from(areas, listings, documents)
    return site.refresh(saved_pages, areas, model, loaded_at, policy)


def area_facts_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load sales, offences, tax and amenities into a per-area fact store at `output` and return its catalogue."""
    store = FactStore(spark, output or unique_folder(spark, "area-facts"))
    for name, spec in DATASETS.items():
        store.publish(name, read_table(spark, data_dir, spec.table))
    return store.catalogue()


def commune_code_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy five tables to `output` with their commune codes repaired, and report the status of every source code."""
    # Read without the declared schemas so that each copy keeps the columns of its source files.
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True)
        for name in repair.CODE_COLUMNS
    }
    output = output or unique_folder(spark, "repaired-tables")
    return repair.repair_tables(tables, read_table(spark, data_dir, "maillage"), output)
