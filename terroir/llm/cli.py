"""Run a job on a Parquet table of documents. The exit code is 0 on success, 1 on failure and 2 on wrong usage."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from terroir.llm import divergence, minhash, queries, releases
from terroir.llm.manifest import Manifest, build_manifest
from terroir.llm.signatures import MinHash
from terroir.session import build_session

log = logging.getLogger("terroir.llm")

Options = argparse.Namespace

_FOLDERS = {
    "documents": "Parquet table of documents",
    "manifest": "folder of the release's manifest",
    "later_manifest": "folder of a later release's manifest",
    "result": "new folder to write",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv` and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return (
            options.job(
                build_session(f"terroir.llm {options.command}", options.master), options
            )
            or 0
        )
    except Exception:
        log.exception("%s failed", options.command)
        return 1


def drop_similar(spark: SparkSession, options: Options) -> None:
    """Write one document, with all its columns, of each group of near copies."""
    settings = MinHash(options.shingle_words, options.percent)
    minhash.drop_similar_texts(
        spark.read.parquet(options.documents), settings
    ).write.parquet(options.result)


def seal(spark: SparkSession, options: Options) -> None:
    """Write the manifest of a release, and print its root."""
    manifest = build_manifest(spark.read.parquet(options.documents))
    if (root := manifest.root()) is None:
        raise ValueError(f"{options.documents} has no rows to seal")
    manifest.write(options.result)
    print(root)


def check_copy(spark: SparkSession, options: Options) -> int:
    """Write how a copy differs from a release's manifest, and fail unless it has the trusted root."""
    released = Manifest.read(spark, options.manifest)
    copy = spark.read.parquet(options.documents)
    report = releases.check_copy(released, copy, options.root)
    report.changes.write.parquet(options.result)
    if not report.is_genuine:
        log.error("the copy has the root %s, not %s", report.root, options.root)
    return 0 if report.is_genuine else 1


def compare(spark: SparkSession, options: Options) -> None:
    """Write the ids that were added, removed or changed from one release to a later one."""
    old, new = (
        Manifest.read(spark, folder)
        for folder in (options.manifest, options.later_manifest)
    )
    releases.changes(old, new).write.parquet(options.result)


def audit_sources(spark: SparkSession, options: Options) -> None:
    """Write how far the sources of each language are apart, and the terms that each favours."""
    docs = spark.read.parquet(options.documents)
    report = divergence.audit_sources(
        docs, options.min_documents, options.smoothing, options.top_terms
    )
    report.write.parquet(options.result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="terroir.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for folder in (*folders, "result"):
            added.add_argument(folder, help=_FOLDERS[folder])
        return added

    dropping = command(drop_similar, "documents")
    dropping.add_argument(
        "--shingle-words",
        type=int,
        default=MinHash.shingle_words,
        help="words in a shingle",
    )
    dropping.add_argument(
        "--percent",
        type=int,
        default=MinHash.percent,
        help="least similarity of near copies",
    )
    command(seal, "documents")
    command(check_copy, "documents", "manifest").add_argument(
        "--root", required=True, help="the publisher's root"
    )
    command(compare, "manifest", "later_manifest")
    auditing = command(audit_sources, "documents")
    auditing.add_argument(
        "--min-documents",
        type=int,
        default=queries.MIN_TERM_DOCUMENTS,
        help="needed to keep a term",
    )
    auditing.add_argument(
        "--smoothing",
        type=int,
        default=queries.TERM_SMOOTHING,
        help="added to every count",
    )
    auditing.add_argument(
        "--top-terms",
        type=int,
        default=queries.TOP_TERMS,
        help="terms listed for each source",
    )
    return parser
