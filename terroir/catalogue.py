"""Registry of queries by name for the CLI. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from terroir.plans.amenities import queries as amenities
from terroir.plans.communes import queries as communes
from terroir.plans.crawl import queries as crawl
from terroir.plans.crime import queries as crime
from terroir.plans.listings import queries as listings
from terroir.plans.market import queries as market
from terroir.plans.reviews import queries as reviews
from terroir.plans.territory import queries as territory
from terroir.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        territory,
        crime,
        market,
        amenities,
        listings,
        reviews,
        crawl,
        communes,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
