"""Aggregate raw sales into daily totals for communes, départements and regions.

A raw row is one lot of a sale. Deliveries contain duplicates, and rows equal in every column count as one lot.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, COMMUNE, DEPARTEMENT, REGION
from terroir.functions.numbers import MONEY_TYPE
from terroir.operators.joins import filter_new_rows
from terroir.plans.territory.hierarchy import (
    expand_to_all_levels,
    build_commune_hierarchy,
)
from terroir.sources.versioned import VersionedTable
from terroir.workspace import materialize_with_metrics, scratch_scope

FACT_KEY = [*AREA_KEYS, "date_mutation", "nature_mutation"]
SALES_SCHEMA = (
    "niveau string, code string, date_mutation date, nature_mutation string, "
    f"somme_valeur_fonciere {MONEY_TYPE}, action string, delivery int, year int"
)

_RECEIPT_SCHEMA = "fingerprint struct<high: bigint, low: bigint>, year int"
_LINEAGE_COLUMNS = {
    REGION: "region_code",
    DEPARTEMENT: "departement_code",
    COMMUNE: "code_commune",
}


def lot_fingerprint(columns: list[str]) -> Column:
    """Return a 128-bit row hash. Spark's hash skips nulls, so each column's null flag is hashed too."""
    hash_inputs = [*sorted(columns), *map(F.isnull, sorted(columns))]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def filter_by_commune_name(raw_sales: DataFrame, substring: str) -> DataFrame:
    """Return the raw rows whose commune name contains the literal `substring` (case- and accent-sensitive)."""
    return raw_sales.filter(F.col("nom_commune").contains(substring))


def build_daily_facts(raw_sales: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Aggregate lots per area, day and sale type. A sale that spans communes counts once in each parent area.

    A single shuffle co-locates each sale's rows. After sorting, comparing each row with the previous one both
    identifies duplicates and flags the sale's first lot in each area, so no distinct aggregation is needed.
    """
    sale_key = ["id_mutation", "date_mutation", "nature_mutation"]
    sort_columns = list(
        dict.fromkeys([*sale_key, *_LINEAGE_COLUMNS.values(), *raw_sales.columns])
    )
    # Lots with a null id are not counted as sales, so only their exact duplicates need to share a partition.
    partition_key = F.when(
        F.isnull("id_mutation"), F.xxhash64(*raw_sales.columns)
    ).otherwise(F.xxhash64(*sale_key))
    previous_row = F.lag(F.struct(*sort_columns)).over(
        Window.partitionBy(partition_key).orderBy(*sort_columns)
    )
    with_previous = raw_sales.join(hierarchy, "code_commune").withColumn(
        "previous", previous_row
    )

    def is_first_in_group(columns: list[str]) -> Column:
        return F.expr(
            f"previous IS NULL OR NOT ({' AND '.join(f'previous.{name} <=> {name}' for name in columns)})"
        )

    area_structs = [
        F.struct(
            F.lit(level).alias("niveau"),
            F.col(code).alias("code"),
            is_first_in_group([*sale_key, code]).alias("is_first"),
        )
        for level, code in _LINEAGE_COLUMNS.items()
    ]
    lots = with_previous.filter(is_first_in_group(sort_columns)).select(
        *sale_key, "valeur_fonciere", F.inline(F.array(*area_structs))
    )
    return (
        lots.filter(F.isnotnull("code"))
        .groupBy(*FACT_KEY)
        .agg(
            F.zeroifnull(F.sum("valeur_fonciere"))
            .cast(MONEY_TYPE)
            .alias("somme_valeur_fonciere"),
            F.count("*").alias("lots"),
            F.count_if(F.col("is_first") & F.isnotnull("id_mutation")).alias(
                "mutations"
            ),
        )
    )


def find_unmatched_lots(raw_sales: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the lots that `build_daily_facts` drops because their code matches no known commune."""
    return (
        raw_sales.join(hierarchy, "code_commune", "left_anti")
        .select(*raw_sales.columns)
        .distinct()
    )


def write_facts(facts: DataFrame, path: str) -> None:
    """Write daily facts to a new directory, partitioned by level and year."""
    with_year = facts.withColumn("year", F.year("date_mutation"))
    with_year.hint("rebalance", "niveau", "year").write.partitionBy(
        "niveau", "year"
    ).parquet(path)


def open_sales_table(
    spark: SparkSession, root: str, initial_totals: DataFrame | None = None
) -> VersionedTable:
    """Open the versioned table of daily totals under `root`, seeded with `initial_totals`."""
    return VersionedTable(
        spark,
        root,
        SALES_SCHEMA,
        [*FACT_KEY, "year"],
        partition_by=["year"],
        seed=initial_totals,
    )


def read_current_sums(table: VersionedTable) -> DataFrame:
    """Read the daily totals, with the latest delivery's `action` on each row: `inserted`, `updated` or `kept`."""
    action = F.when(
        F.col("delivery") == len(table.versions()), F.col("action")
    ).otherwise("kept")
    return table.read().select(
        *FACT_KEY, "somme_valeur_fonciere", action.alias("action")
    )


@scratch_scope()
def apply_delivery(
    table: VersionedTable, raw_sales: DataFrame, areas: DataFrame
) -> int:
    """Merge a delivery's lots, including late-arriving ones, into the daily totals and return the number of new lots.

    Lot fingerprints are published with the totals, so the load is idempotent: each lot is counted once even if a
    delivery is replayed or overlaps another. Lots with an unknown commune are skipped and not recorded, so a later
    delivery can add them once the commune is known.

    The first delivery writes the whole table. Later ones read only the affected year partitions of the totals
    and fingerprints, and upsert only the changed rows until a partition is due for a new snapshot.
    """
    hierarchy = build_commune_hierarchy(areas)
    matched_sales = raw_sales.join(hierarchy, "code_commune", "left_semi")
    lots = matched_sales.select(
        lot_fingerprint(raw_sales.columns).alias("fingerprint"),
        "code_commune",
        "date_mutation",
        "nature_mutation",
        F.col("valeur_fonciere").alias("somme_valeur_fonciere"),
    )
    partition_filter = (
        _year_partition_filter(raw_sales) if table.versions() else F.lit(True)
    )
    new_lots = filter_new_rows(
        table.receipts(_RECEIPT_SCHEMA).filter(partition_filter),
        lots.distinct(),
        ["fingerprint"],
    )
    new_lots, metrics = materialize_with_metrics(new_lots, lots=F.count("*"))
    incoming = expand_to_all_levels(new_lots, hierarchy)
    delivery_number = len(table.versions()) + 1
    fingerprints = new_lots.select(
        "fingerprint", F.year("date_mutation").alias("year")
    ).hint("rebalance", "year")
    if delivery_number == 1:
        table.publish(_merged(table.read(), incoming, delivery_number), fingerprints)
    elif metrics["lots"]:
        existing = table.read().filter(partition_filter)
        join_key = F.struct(*FACT_KEY)
        affected = existing.join(
            incoming.select(join_key.alias("key")).distinct(),
            join_key == F.col("key"),
            "left_semi",
        )
        table.upsert(_merged(affected, incoming, delivery_number), fingerprints)
    return metrics["lots"]


def _year_partition_filter(raw_sales: DataFrame) -> Column:
    """Build a filter on the years in `raw_sales`, using literals so that Spark prunes the other partitions."""
    years = {
        row[0] for row in raw_sales.select(F.year("date_mutation")).distinct().collect()
    }
    return F.col("year").isin(*years - {None}) | (
        F.isnull("year") & F.lit(None in years)
    )


def _merged(
    existing: DataFrame, incoming: DataFrame, delivery_number: int
) -> DataFrame:
    columns = [*FACT_KEY, "somme_valeur_fonciere"]
    combined = existing.select(*columns, F.lit(False).alias("is_new")).union(
        incoming.select(*columns, F.lit(True))
    )
    action = (
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "updated")
        .otherwise("kept")
    )
    total = F.zeroifnull(F.sum("somme_valeur_fonciere")).cast(MONEY_TYPE)
    merged = combined.groupBy(*FACT_KEY).agg(
        total.alias("somme_valeur_fonciere"), action.alias("action")
    )
    return merged.withColumns(
        {"delivery": F.lit(delivery_number), "year": F.year("date_mutation")}
    ).hint("rebalance", "year")
