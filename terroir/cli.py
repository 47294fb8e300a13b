"""Run a job or a query by name. The exit code is 0 on success, 1 on failure and 2 on wrong usage."""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from terroir.catalogue import QUERIES
from terroir.functions.text import STOP_WORDS, french_stop_words
from terroir.operators.models import CallPolicy, Model
from terroir.plans.amenities import facilities, tiles
from terroir.plans.communes.fact_store import DATASETS, FactStore
from terroir.plans.communes.site import Site
from terroir.plans.crawl import frontier, inventory
from terroir.plans.listings import loading
from terroir.plans.reviews import instalments, sentiment, store
from terroir.session import build_session
from terroir.sources.appendable import AppendableTable, DatabaseTable
from terroir.sources.pages import (
    LISTING_BUCKET,
    REVIEW_BUCKET,
    filter_by_bucket,
    read_object_tree,
)
from terroir.sources.shelves import ShelvedTable
from terroir.sources.tables import SCHEMAS, read_table, read_tables
from terroir.sources.trees import INVENTORY_SCHEMA
from terroir.sources.versioned import VersionedTable

log = logging.getLogger("terroir")

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv` and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "inventory", None) and not options.pages_folder:
        parser.error("--inventory needs --pages-folder")
    if options.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(
            build_session(f"terroir {options.command}", options.master), options
        )
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def query(spark: SparkSession, options: Options) -> None:
    """Run a query on a data folder, and show its first rows or write them all as Parquet."""
    function = QUERIES[options.name]
    result = function(
        spark,
        options.data,
        **dict(_parse_parameter(function, setting) for setting in options.set),
    )
    _output_result(result.filter(options.where) if options.where else result, options)


def load_listings(spark: SparkSession, options: Options) -> None:
    """Append the listings on saved result pages that are not stored yet."""
    objects = _read_saved_pages(spark, options, LISTING_BUCKET)
    loading.load_listings(
        objects,
        _get_listings_table(spark, options),
        options.quarantine,
        datetime.now(UTC),
        options.by_commune,
    )


def smoke_listings(spark: SparkSession, options: Options) -> None:
    """Try the listing load on the first three objects, into a test table."""
    objects = _read_saved_pages(spark, options, LISTING_BUCKET)
    log.info(
        "appended %d listings",
        loading.smoke_load(
            objects, _get_listings_table(spark, options), datetime.now(UTC)
        ),
    )


def load_reviews(spark: SparkSession, options: Options) -> None:
    """Write the reviews on saved review pages into the store."""
    stop_words = (
        _parse_stop_words(options.stop_words) if options.stop_words else STOP_WORDS
    )
    store.load_reviews(
        _read_saved_pages(spark, options, REVIEW_BUCKET),
        _store(spark, options),
        options.index,
        stop_words,
    )


def score_reviews(spark: SparkSession, options: Options) -> None:
    """Have a model label the pending reviews: all at once, or the newest first, in instalments and within a budget."""
    documents = _store(spark, options)
    policy = _build_call_policy(options)
    limit = options.input_limit
    if (options.instalments, options.budget_chars) == (1, None):
        _require_replies(
            sentiment.score_pending(
                documents, options.model, options.indices, policy, limit
            )
        )
        return
    asked = store.filter_by_index_pattern(documents.read(), options.indices)
    plan = instalments.plan_scoring_batches(
        asked, options.instalments, options.budget_chars, limit
    )
    for report in instalments.score_batches(
        documents, plan, options.model, policy, limit
    ):
        _require_replies(report)


def relabel_reviews(spark: SparkSession, options: Options) -> None:
    """Have a model label every review anew."""
    documents = _store(spark, options)
    policy = _build_call_policy(options)
    _require_replies(
        sentiment.relabel_all(documents, options.model, policy, options.input_limit)
    )


def translate_reviews(spark: SparkSession, options: Options) -> None:
    """Translate the pending reviews and score the English text."""
    documents = _store(spark, options)
    policy = _build_call_policy(options)
    models = (options.translator, options.scorer)
    report = sentiment.translate_and_score(
        documents, *models, options.index, policy, options.translator_version
    )
    _require_replies(report)


def compact_reviews(spark: SparkSession, options: Options) -> None:
    """Fold the changes to each index of the store into a snapshot, which is faster to read."""
    log.info("rewrote %s", _store(spark, options).compact() or "nothing")


def refresh_site(spark: SparkSession, options: Options) -> None:
    """Load and score a crawl, and republish the area sidebars that it changes."""
    site = Site(spark, options.site)
    areas = read_table(spark, options.data, "maillage")
    if not site.sidebars.versions():
        site.start_from(
            areas, *read_tables(spark, options.data, "proprietes", "review_store")
        )
    objects = spark.read.schema(SCHEMAS["saved_pages"]).parquet(options.pages_table)
    _output_result(
        site.refresh(
            objects,
            areas,
            options.model,
            datetime.now(UTC),
            _build_call_policy(options),
        ),
        options,
    )


def area_facts(spark: SparkSession, options: Options) -> None:
    """Fetch one area's rows from the store that `area_facts_publish` has written."""
    _output_result(
        FactStore(spark, options.store).area_rows(
            options.dataset, options.level, options.code
        ),
        options,
    )


def amenity_tile(spark: SparkSession, options: Options) -> None:
    """Fetch one tile's markers from the layer that `amenity_map_tiles` has written."""
    _output_result(
        tiles.read_tiles(
            ShelvedTable(spark, options.layer), options.zoom, options.x, options.y
        ),
        options,
    )


def clean_facilities(spark: SparkSession, options: Options) -> None:
    """Turn raw healthcare CSV files into typed CSV."""
    facilities.export(
        facilities.read_records(spark, options.csv, options.legacy_encoding),
        options.output,
    )


def clean_cities(spark: SparkSession, options: Options) -> None:
    """Drop the placeholder and repeated lines of a city list in CSV."""
    cities = frontier.read_city_list(spark, options.csv, options.legacy_encoding)
    frontier.write_city_list(
        frontier.clean_city_list(cities, options.home_page), options.output
    )


def scan_pages(spark: SparkSession, options: Options) -> None:
    """Write down which objects of a bucket are readable pages."""
    objects = filter_by_bucket(
        _read_saved_pages(spark, options, options.bucket), options.bucket
    )
    inventory.build_object_inventory(objects).write.parquet(options.output)


def _output_result(result: DataFrame, options: Options) -> None:
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=60)


def _parse_parameter(function: Callable, setting: str) -> tuple[str, object]:
    """Read `name=value` as the type that the query declares: text, a model, an ISO time, or else JSON."""
    name, _, text = setting.partition("=")
    declared = typing.get_type_hints(function).get(name)
    if declared is None:
        raise ValueError(f"{function.__name__} has no parameter {name!r}")
    readers = {
        str: str,
        str | None: str,
        Model: pkgutil.resolve_name,
        datetime: datetime.fromisoformat,
    }
    readers[CallPolicy] = lambda fields: CallPolicy(**json.loads(fields))
    return name, (
        _parse_stop_words(text)
        if name == "stop_words"
        else readers.get(declared, json.loads)(text)
    )


def _parse_stop_words(text: str) -> list[str]:
    return french_stop_words() if text == "french" else json.loads(text)


def _build_call_policy(options: Options) -> CallPolicy:
    limits = {
        name: getattr(options, name)
        for name in ("concurrency", "in_flight", "calls_per_s", "chars_per_s")
    }
    return CallPolicy(save_every_s=options.save_every, **limits)


def _read_saved_pages(spark: SparkSession, options: Options, bucket: str) -> DataFrame:
    if options.pages_folder:
        keys = (
            spark.read.schema(INVENTORY_SCHEMA).parquet(options.inventory)
            if options.inventory
            else None
        )
        return read_object_tree(spark, options.pages_folder, bucket, keys)
    return spark.read.schema(SCHEMAS["saved_pages"]).parquet(options.pages_table)


def _get_listings_table(spark: SparkSession, options: Options) -> AppendableTable:
    if not options.database:
        return loading.open_listings_table(spark, options.table)
    connection = json.loads(options.database.read_text())
    url = connection.pop("url")
    own_settings = {"splits", "split_by", "rows_per_task", "connections"}
    reading = {name: connection.pop(name) for name in own_settings & connection.keys()}
    return DatabaseTable(
        spark, url, options.table, connection, **{"split_by": ["annonce_id"], **reading}
    )


def _store(spark: SparkSession, options: Options) -> VersionedTable:
    seed = (
        spark.read.schema(SCHEMAS["review_store"]).parquet(options.start_from)
        if options.start_from
        else None
    )
    return store.open_store(spark, options.store, seed)


def _require_replies(report: sentiment.ScoringReport) -> None:
    """A few failed calls are left for the next run, but a model that never answers is a failure."""
    if report.asked and report.failed == report.asked:
        raise RuntimeError(
            f"all {report.asked} model calls failed, for instance with {report.sample_error}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="terroir", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(
        job: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=shared
        )
        added.set_defaults(job=job)
        return added

    pages, table, reviews, index, calls, labels, files = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    source = pages.add_mutually_exclusive_group(required=True)
    source.add_argument("--pages-table", help="Parquet table of saved objects")
    source.add_argument("--pages-folder", help="folder tree of .html files")
    pages.add_argument(
        "--inventory",
        help="Parquet table of the folder's keys, to read in place of listing it",
    )
    table.add_argument(
        "--table",
        required=True,
        help="Parquet folder of listings, or table name with --database",
    )
    table.add_argument(
        "--database",
        type=Path,
        help="JSON file with a JDBC url, its options and how to split it",
    )
    reviews.add_argument("--store", required=True, help="folder of the review store")
    reviews.add_argument(
        "--start-from", help="Parquet table of documents that a new store starts with"
    )
    index.add_argument("--index", default=store.CURRENT_INDEX, help="index to write to")
    calls.add_argument(
        "--concurrency", type=int, help="number of tasks that call the model"
    )
    calls.add_argument(
        "--in-flight",
        type=int,
        default=CallPolicy.in_flight,
        help="calls at once in each task",
    )
    calls.add_argument(
        "--calls-per-s", type=float, help="most calls a second, over all tasks"
    )
    calls.add_argument(
        "--chars-per-s", type=float, help="most characters a second, over all tasks"
    )
    calls.add_argument(
        "--save-every",
        type=float,
        default=CallPolicy.save_every_s,
        help="seconds between saves",
    )
    files.add_argument("--csv", required=True, help="CSV file or folder to read")
    files.add_argument(
        "--legacy-encoding",
        help="encoding of the lines that are not UTF-8, such as cp1252",
    )
    files.add_argument("--output", required=True, help="new folder to write")
    factory = {
        "required": True,
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FACTORY",
    }
    labels.add_argument("--model", **factory)
    labels.add_argument(
        "--input-limit",
        type=int,
        default=sentiment.MODEL_INPUT_LIMIT,
        help="characters sent; 0 for whole texts",
    )

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--result",
        help="new folder for the result; without it the first rows are shown",
    )

    running = command(query, result)
    running.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name shown by `list`"
    )
    running.add_argument("--data", required=True, help="folder of the input tables")
    running.add_argument(
        "--where", help="SQL condition on the result, such as one area's code"
    )
    running.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    appending = command(load_listings, pages, table)
    appending.add_argument(
        "--quarantine", required=True, help="folder for overlong cards"
    )
    appending.add_argument(
        "--by-commune",
        action="store_true",
        help="look for stored ids only in the crawl's communes",
    )
    command(smoke_listings, pages, table)
    reviewing = command(load_reviews, pages, reviews, index)
    reviewing.add_argument(
        "--stop-words", help="`french` for the full list, or a JSON list of words"
    )

    scoring = command(score_reviews, reviews, calls, labels)
    scoring.add_argument(
        "--indices", default=store.ALL_INDICES, help="pattern of the indices to read"
    )
    scoring.add_argument(
        "--instalments", type=int, default=1, help="how often labels are published"
    )
    scoring.add_argument(
        "--budget-chars",
        type=int,
        help="most characters to send; the rest stays pending",
    )
    command(relabel_reviews, reviews, calls, labels)
    translating = command(translate_reviews, reviews, index, calls)
    translating.add_argument("--translator", **factory)
    translating.add_argument(
        "--translator-version",
        help="a name under which translations are kept and reused",
    )
    translating.add_argument("--scorer", **factory)
    command(compact_reviews, reviews)

    refreshing = command(refresh_site, calls, result)
    refreshing.add_argument(
        "--site",
        required=True,
        help="folder of the site's listings, reviews and sidebars",
    )
    refreshing.add_argument(
        "--data",
        required=True,
        help="folder of the area table, and of the tables to start from",
    )
    refreshing.add_argument(
        "--pages-table",
        required=True,
        help="Parquet table of the crawl's saved objects",
    )
    refreshing.add_argument("--model", **factory)
    fetching = command(area_facts, result)
    fetching.add_argument("store")
    fetching.add_argument("dataset", choices=DATASETS)
    fetching.add_argument("level")
    fetching.add_argument("code")
    tiling = command(amenity_tile, result)
    tiling.add_argument("layer")
    for coordinate in ("zoom", "x", "y"):
        tiling.add_argument(coordinate, type=int)

    command(clean_facilities, files)
    command(clean_cities, files).add_argument(
        "--home-page", default=frontier.HOME_PAGE, help="placeholder URL"
    )
    scanning = command(scan_pages, pages)
    scanning.add_argument("--bucket", default=LISTING_BUCKET)
    scanning.add_argument("--output", required=True, help="new folder to write")
    return parser
