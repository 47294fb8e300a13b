"""Incrementally maintained streaming aggregates. Each micro-batch upserts only the affected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import departement_code_from_commune
from terroir.functions.dates import format_iso_month
from terroir.functions.numbers import MONEY_TYPE
from terroir.functions.text import STOP_WORDS
from terroir.plans.crawl.visits import aggregate_visit_windows, sessionize_visits
from terroir.plans.listings.prices import is_priced
from terroir.plans.market.facts import lot_fingerprint
from terroir.plans.reviews.terms import get_top_terms_per_group, count_reviews_per_token
from terroir.sources.schemas import get_schema_ddl
from terroir.sources.versioned import VersionedTable
from terroir.streaming.runner import StreamRun
from terroir.workspace import materialize, scratch_scope

TOP_TERMS_SCHEMA = "code_commune string, rank int, token string, reviews bigint"


def _upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], path: str, run: StreamRun
) -> DataFrame:
    table = VersionedTable(
        aggregates.sparkSession, path, get_schema_ddl(aggregates), keys
    )
    run.keep_updated(table, aggregates)
    return table.read()


def maintain_monthly_sales(
    raw_sales: DataFrame, path: str, run: StreamRun
) -> DataFrame:
    """Maintain the lot count and total sales value per commune and month at `path`.

    Duplicates are dropped no matter how late they arrive, which requires keeping every lot's fingerprint in state.
    """
    aggregates = (
        raw_sales.dropna(subset=["code_commune", "date_mutation"])
        .withColumn("fingerprint", lot_fingerprint(raw_sales.columns))
        .select(
            "fingerprint",
            "code_commune",
            "date_mutation",
            "valeur_fonciere",
            "published_at",
        )
        .dropDuplicates(["fingerprint"])
        .groupBy("code_commune", format_iso_month("date_mutation").alias("period"))
        .agg(
            F.count("*").alias("lots"),
            F.zeroifnull(F.sum("valeur_fonciere")).cast(MONEY_TYPE).alias("total"),
            F.max("published_at").alias("last_published"),
        )
    )
    return _upsert_aggregates(aggregates, ["code_commune", "period"], path, run)


def maintain_listing_windows(
    listings: DataFrame, path: str, run: StreamRun, window_days: int = 7
) -> DataFrame:
    """Maintain new listing counts and mean prices per departement and sliding window at `path`.

    A new window starts every day at midnight UTC.
    """
    aggregates = (
        listings.withColumn(
            "departement", departement_code_from_commune("code_commune")
        )
        .dropna(subset=["departement"])
        .select(
            "departement",
            "created_at",
            F.when(is_priced(), F.col("prix_m2")).alias("price"),
        )
        .groupBy("departement", F.window("created_at", f"{window_days} days", "1 day"))
        .agg(
            F.count("*").alias("listings"),
            F.count("price").alias("priced"),
            F.avg("price").alias("mean_prix_m2"),
        )
        .select(
            "departement",
            F.col("window.start").alias("window_start"),
            "listings",
            "priced",
            "mean_prix_m2",
        )
    )
    return _upsert_aggregates(aggregates, ["departement", "window_start"], path, run)


def sessionize_crawl_visits(
    objects: DataFrame, path: str, run: StreamRun, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the listing crawler's objects into visits per commune code, splitting on gaps over `gap_minutes`.

    The stream maintains the output of `aggregate_visit_windows` at `path`. Visits are derived from those windows
    alone, so a late-arriving object can merge two visits.
    """
    return sessionize_visits(
        _upsert_aggregates(
            aggregate_visit_windows(objects, gap_minutes), ["code", "window"], path, run
        ),
        gap_minutes,
    )


def top_terms(
    documents: DataFrame,
    path: str,
    run: StreamRun,
    limit: int = 5,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Maintain the top review terms per commune at `path`. The state store holds the count of every term."""
    table = VersionedTable(
        documents.sparkSession, path, TOP_TERMS_SCHEMA, ["code_commune", "rank"]
    )

    @scratch_scope()
    def upsert_top_terms(updated_counts: DataFrame, _: int) -> None:
        table.upsert(
            get_top_terms_per_group(
                _get_top_term_candidates(updated_counts, table), ["code_commune"], limit
            )
        )

    counts = count_reviews_per_token(documents, ["code_commune"], stop_words)
    run.until_done(
        documents.sparkSession,
        counts.writeStream.outputMode("update").foreachBatch(upsert_top_terms),
    )
    return table.read()


def _get_top_term_candidates(
    updated_counts: DataFrame, table: VersionedTable
) -> DataFrame:
    """Combine updated term counts with the previous top terms of the affected communes.

    Counts never decrease, so no other term can enter the top ranks.
    """
    if not table.versions():
        return updated_counts
    updated_counts = materialize(updated_counts)
    previous_top = (
        table.read()
        .drop("rank")
        .join(
            updated_counts.select("code_commune").distinct(),
            "code_commune",
            "left_semi",
        )
    )
    return (
        updated_counts.unionByName(previous_top)
        .groupBy("code_commune", "token")
        .agg(F.max("reviews").alias("reviews"))
    )
