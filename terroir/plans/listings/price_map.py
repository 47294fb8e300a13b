"""Asking-price map, with missing prices imputed from neighbouring communes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.joins import join_lookup
from terroir.operators.proximity import find_pairs_within_radius
from terroir.plans.listings.prices import compute_asking_medians
from terroir.plans.territory.hierarchy import communes, with_centres
from terroir.workspace import materialize, materialize_with_metrics

# Most sites have a price by this round. Edges to priced sites are pruned then, and again at growing intervals.
_FIRST_PRUNING_ROUND = 2


def impute_price_map(
    listings: DataFrame,
    areas: DataFrame,
    min_listings: int = 10,
    radius_m: float = 5_000,
) -> DataFrame:
    """Return an asking price per commune, imputing missing prices from neighbours within `radius_m`.

    Communes with at least `min_listings` priced listings use their own median, with `fill_round` 0. Prices then
    propagate breadth-first: each commune is imputed once, with the mean of its neighbours priced in earlier
    rounds. Unreachable communes stay null.
    """
    known_prices = compute_asking_medians(listings).filter(
        F.col("listings") >= min_listings
    )
    commune_prices = with_centres(communes(areas)).join(
        known_prices.withColumnRenamed("code_commune", "code"), "code", "left"
    )
    # Communes with the same coordinates share neighbours. Grouping them into one site avoids pairing them up.
    site = F.when(
        F.col("lat").isNotNull(),
        F.struct("lat", "lon", F.col("asking_m2").isNotNull().alias("known")),
    )
    commune_prices = materialize(
        commune_prices.select("code", "asking_m2", site.alias("site"))
    )
    by_site = commune_prices.dropna(subset=["site"]).groupBy("site")
    sites = by_site.agg(
        F.count("*").alias("communes"), F.avg("asking_m2").alias("price")
    )

    imputed = join_lookup(
        commune_prices, _propagate_prices(sites, radius_m), ["site"], "left"
    )
    fill_round = F.when(F.col("asking_m2").isNotNull(), 0).otherwise(F.col("wave"))
    return imputed.select(
        "code",
        F.coalesce("asking_m2", "price").alias("prix_m2"),
        fill_round.alias("fill_round"),
    )


def _propagate_prices(sites: DataFrame, radius_m: float) -> DataFrame:
    """Run a breadth-first search from the priced sites and return each reached site's `price` and round (`wave`)."""
    pairs = find_pairs_within_radius(
        sites.select("site", "site.lat", "site.lon"), "site", radius_m
    ).filter("NOT dst.known")
    edges = materialize(
        join_lookup(
            pairs.selectExpr("src", "dst AS site"), sites.drop("price"), ["site"]
        )
    )
    frontiers = [sites.filter("site.known").withColumn("wave", F.lit(0))]
    next_pruning_round = _FIRST_PRUNING_ROUND
    while True:
        # The current frontier can only revisit its own sites and those of the previous frontier.
        frontier, metrics = materialize_with_metrics(
            _expand_frontier(edges, frontiers[-1], frontiers[1:][-2:]),
            sites=F.count("*"),
        )
        if not metrics["sites"]:
            return reduce(DataFrame.unionByName, frontiers).drop("communes")
        frontiers.append(frontier.withColumn("wave", F.lit(len(frontiers))))
        if len(frontiers) > next_pruning_round:
            edges = materialize(
                edges.join(
                    reduce(DataFrame.unionByName, frontiers[1:]), "site", "left_anti"
                )
            )
            next_pruning_round *= 4


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, visited: list[DataFrame]
) -> DataFrame:
    """Return the unvisited sites one hop from `frontier`, with their neighbours' weighted mean price."""
    candidates = join_lookup(
        edges,
        frontier.selectExpr("site AS src", "communes AS weight", "price"),
        ["src"],
    )
    # Union in the visited sites with a null weight, so they can be excluded without an anti join.
    for sites in visited:
        candidates = candidates.unionByName(
            sites.select("site", "communes"), allowMissingColumns=True
        )
    aggregated = candidates.groupBy("site", "communes").agg(
        F.try_divide(F.sum(F.col("price") * F.col("weight")), F.sum("weight")).alias(
            "price"
        ),
        F.every(F.isnotnull("weight")).alias("is_new"),
    )
    return aggregated.filter("is_new").drop("is_new")
