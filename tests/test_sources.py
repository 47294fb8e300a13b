"""Tests for versioned tables, keyed merges, directory trees, databases and the shared workspace."""

import os
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from terroir import workspace
from terroir.operators.evaluation import spread
from terroir.operators.joins import replace_by_key, update_columns, upsert_columns
from terroir.plans.crawl.inventory import build_object_inventory
from terroir.plans.listings.loading import open_listings_table, load_listings
from terroir.plans.listings.queries import listing_sql_scan
from terroir.plans.reviews.store import load_reviews, open_store
from terroir.sources import trees
from terroir.sources.appendable import DatabaseTable
from terroir.sources.pages import select_pages, read_object_tree
from terroir.sources.sql import run_sql
from terroir.sources.versioned import VersionedTable
from tests.html_samples import card, page, review_html
from tests.support import (
    FIXED_TIMESTAMP,
    make_dataframe,
    make_stored_object,
    collect_scan_metric,
    collect_sorted_tuples,
)

SCHEMA = "part string, id int, value string"


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (replace_by_key, [(1, None, None), (2, None, "z"), (3, "c", "w")]),
        (upsert_columns, [(1, "a", None), (2, None, "z"), (3, "c", "w")]),
        (update_columns, [(1, "a", None), (3, "c", "w")]),
    ],
)
def test_replace_upsert_and_update_semantics(spark, merge, expected):
    target_df = make_dataframe(
        spark, "id int, text string, label string", [(1, "a", "x"), (3, "c", "w")]
    )
    updates_df = make_dataframe(spark, "id int, label string", [(1, None), (2, "z")])
    assert collect_sorted_tuples(merge(target_df, updates_df, ["id"])) == expected


def test_upserts_write_only_changes_until_snapshot_threshold(spark, tmp_path):
    seed_df = make_dataframe(spark, SCHEMA, [("01", 1, "seed"), ("", 1, "seed")])
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["part", "id"],
        ["part"],
        seed_df,
        changes_per_snapshot=2,
    )
    expected = {("01", 1): "seed", ("", 1): "seed"}
    for i, key in enumerate([2, 1, 1, 3, 2]):
        table.upsert(make_dataframe(spark, SCHEMA, [("01", key, f"v{i}")]))
        expected["01", key] = f"v{i}"
        assert collect_sorted_tuples(table.read()) == sorted(
            (*key, value) for key, value in expected.items()
        )
    assert [name.split("-")[1] for name in table.versions()] == [
        "snapshot",
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]


def test_repeated_patches_do_not_rewrite_other_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["part", "id"], ["part"], changes_per_snapshot=3
    )
    table.publish(
        make_dataframe(
            spark,
            SCHEMA,
            [
                (part, key, "old")
                for part in ("busy", "quiet/é", "")
                for key in range(3)
            ],
        )
    )
    table.upsert(
        make_dataframe(spark, SCHEMA, [("quiet/é", 1, "once"), ("new", 1, "once")])
    )
    other_partitions = {
        path for path in tmp_path.glob("*/part=*") if path.name != "part=busy"
    }
    for i in range(40):
        table.patch(
            make_dataframe(spark, SCHEMA, [("busy", i % 2, f"v{i}")]), update_columns
        )
    assert {
        path for path in tmp_path.glob("*/part=*") if path.name != "part=busy"
    } == other_partitions
    assert max(map(len, table.layout().values())) <= 4
    changed_rows = [
        ("busy", 0, "v38"),
        ("busy", 1, "v39"),
        ("new", 1, "once"),
        ("quiet/é", 1, "once"),
    ]
    assert (
        collect_sorted_tuples(table.read().filter("value != 'old'")) == changed_rows
        and table.read().count() == 10
    )


def test_patch_does_not_read_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["part", "id"], ["part"])
    table.publish(make_dataframe(spark, SCHEMA, [("", 1, "old"), ("b", 1, "old")]))
    # Deliberately corrupt this partition so that any read of it fails.
    for file in tmp_path.glob("*/part=b/*.parquet"):
        file.write_bytes(b"no longer Parquet")
    table.patch(make_dataframe(spark, SCHEMA, [("", 1, "new")]), update_columns)
    table.patch(make_dataframe(spark, SCHEMA, []), update_columns)
    assert collect_sorted_tuples(table.read().filter("part = ''")) == [("", 1, "new")]


def test_patch_updates_null_partition(spark, tmp_path):
    schema = "year int, id int, value string, label string"
    table = VersionedTable(spark, str(tmp_path), schema, ["year", "id"], ["year"])
    table.publish(
        make_dataframe(spark, schema, [(None, 1, "a", None), (2024, 1, "b", None)])
    )
    for label, merge in [("updated", update_columns), ("upserted", upsert_columns)]:
        table.patch(
            make_dataframe(spark, "year int, id int, label string", [(None, 1, label)]),
            merge,
        )
        assert collect_sorted_tuples(table.read()) == [
            (None, 1, "a", label),
            (2024, 1, "b", None),
        ]


def test_unchanged_partitions_are_scanned_separately_from_merged_partitions(
    spark, tmp_path, settings
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["part", "id"], ["part"])
    table.publish(
        make_dataframe(
            spark,
            SCHEMA,
            [("busy", 1, "old"), *(("quiet", key, "old") for key in range(100))],
        )
    )
    table.upsert(make_dataframe(spark, SCHEMA, [("busy", 1, "new")]))
    settings({"spark.sql.adaptive.enabled": "false"})
    assert sorted(collect_scan_metric(table.read(), "numOutputRows"))[-2:] == [1, 100]


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["part", "id"], ["part"])
    table.publish(
        make_dataframe(
            spark, SCHEMA, [("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old")]
        )
    )
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 1, "new")]))
    before = table.read()
    assert (table.compact(), table.compact()) == (["part=a"], [])
    first_version, _, last_version = table.versions()
    assert table.layout() == {"part=a": [last_version], "part=b": [first_version]}
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(before)
        == [("a", 1, "new"), ("a", 2, "old"), ("b", 1, "old")]
    )


def test_partition_columns_must_be_key_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="among the keys"):
        VersionedTable(spark, str(tmp_path), SCHEMA, ["id"], ["part"])


def test_publish_is_atomic_on_write_failure(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.publish(
        make_dataframe(spark, SCHEMA, [("a", 1, "first")]), receipts=spark.range(1)
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.publish(
            make_dataframe(spark, SCHEMA, [("a", 1, "second")]),
            spark.range(1).select(F.raise_error("stopped").cast("long")),
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1, "first")]
    assert collect_sorted_tuples(table.receipts("id bigint")) == [(0,)]


def write_files(root: Path, bodies: dict[str, bytes]) -> str:
    for key, body in bodies.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)
        os.utime(root / key, (FIXED_TIMESTAMP.timestamp(),) * 2)
    return f"{root}/"


def test_read_object_tree_preserves_keys_and_tolerates_bad_files(spark, tmp_path):
    # The invalid UTF-8 bytes in one page body and one filename are synthetic.
    bodies = {
        "lot 1/année=2025/01004_L'Île 100%.html": b"caf\xc3\xa9\xff",
        "gone.html": b"x",
        "photo.png": b"x",
    }
    root = write_files(tmp_path / "mes pages", {**bodies, "bad\udcff.html": b"x"})
    objects = read_object_tree(spark, root, "web-scraping")
    Path(root, "gone.html").unlink()
    assert collect_sorted_tuples(
        build_object_inventory(objects),
        "object_key",
        "status",
        "n_chars",
        "dropped_bytes",
    ) == [
        ("bad\ufffd.html", "unreadable", None, None),
        ("gone.html", "unreadable", None, None),
        ("lot 1/année=2025/01004_L'Île 100%.html", "page", 4, 1),
        ("photo.png", "not_html", None, None),
    ]


def test_directory_and_table_sources_produce_same_inventory_and_loaded_rows(
    spark, tmp_path
):
    names = [
        "a-1.html",
        "_x-2.html",
        ".x-3.html",
        "_dir/y-4.html",
        ".dir/_deep/z-5.html",
    ]
    bodies = {
        name: page(card(price=f"{i + 1} €"), review_html(str(i), "calme")).encode()
        for i, name in enumerate(names)
    }
    root = write_files(
        tmp_path / "pages", bodies := {**bodies, "empty.html": b"", "_SUCCESS": b""}
    )

    def load_and_collect(name, read_objects) -> list:
        listings = open_listings_table(spark, f"{tmp_path}/{name}/l")
        store = open_store(spark, f"{tmp_path}/{name}/r")
        load_listings(
            objects := read_objects("web-scraping"),
            listings,
            f"{tmp_path}/{name}/q",
            FIXED_TIMESTAMP,
        )
        load_reviews(read_objects("comment"), store)
        return [
            collect_sorted_tuples(df)
            for df in (build_object_inventory(objects), listings.read(), store.read())
        ]

    tree_results = load_and_collect(
        "tree", lambda bucket: read_object_tree(spark, root, bucket)
    )
    assert list(map(len, tree_results)) == [7, 5, 5]
    assert tree_results == load_and_collect(
        "table",
        lambda bucket: make_dataframe(
            spark,
            "saved_pages",
            [make_stored_object(*entry, bucket) for entry in bodies.items()],
        ),
    )


def test_read_object_tree_uses_inventory_instead_of_directory_listing(spark, tmp_path):
    def read_with_inventory(*entries):
        objects = read_object_tree(
            spark,
            root,
            "comment",
            make_dataframe(spark, trees.INVENTORY_SCHEMA, entries),
        )
        return collect_sorted_tuples(objects, "object_key", "body", "saved_at")

    root = write_files(
        tmp_path, {"a.html": b"a", "lot/b..html": b"b", "unlisted.html": b"c"}
    )
    later = FIXED_TIMESTAMP + timedelta(days=1)
    duplicate_entries = [("a.html", 1, later), ("a.html", 9, FIXED_TIMESTAMP)]
    assert read_with_inventory(
        *duplicate_entries,
        ("lot/b..html", None, None),
        ("lost.html", 1, later),
        (None, 1, later),
    ) == [
        ("a.html", b"a", later),
        ("lost.html", None, later),
        ("lot/b..html", b"b", None),
    ]
    assert read_with_inventory() == []
    with pytest.raises(ValueError, match="leads out"):
        read_with_inventory(("lot/../../other.html", 1, later))


def test_load_reads_each_page_once_without_shuffling(spark, tmp_path, monkeypatch):
    def read_spy(filesystem, path):
        with open(tmp_path / "opened", "a") as log:
            log.write(f"{Path(path).name}\n")
        return Path(path).read_bytes()

    monkeypatch.setattr(trees, "_content", read_spy)
    root = write_files(
        tmp_path / "pages",
        dict.fromkeys(["1_a.html", "b/2_b.html", "c.txt"], page(card()).encode()),
    )
    objects = read_object_tree(spark, root, "web-scraping")
    load_listings(
        objects,
        open_listings_table(spark, f"{tmp_path}/listings"),
        f"{tmp_path}/q",
        FIXED_TIMESTAMP,
    )
    assert sorted((tmp_path / "opened").read_text().split()) == ["1_a.html", "2_b.html"]
    assert spread(pages := select_pages(objects, "web-scraping")) is pages


def test_listings_round_trip_through_jdbc(spark, tmp_path):
    # Derby ships with Spark and runs in memory in the Spark JVM, so no server or port is needed.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    options = {"createTableColumnTypes": "annonce_id VARCHAR(16), titre VARCHAR(255)"}
    partition_predicates = ['"prix" < 200000', '"prix" >= 200000']
    table = DatabaseTable(
        spark,
        "jdbc:derby:memory:listings;create=true",
        "listings",
        options,
        partition_predicates,
    )
    table.append(make_dataframe(spark, "proprietes", []))
    objects = make_dataframe(
        spark,
        "saved_pages",
        [make_stored_object("01004_a.html", page(card(), card(price="90 000 €")))],
    )
    assert [
        load_listings(objects, table, str(tmp_path), FIXED_TIMESTAMP).listings_appended
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_tuples(
        listing_sql_scan(spark, str(tmp_path), database=table), "prix"
    ) == [(250_000.0,)]


def test_run_sql_queries_temp_view(spark):
    spark.range(5).createOrReplaceTempView("five_numbers")
    assert collect_sorted_tuples(
        run_sql(spark, "SELECT id FROM five_numbers WHERE id = :wanted", {"wanted": 3})
    ) == [(3,)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(name.startswith(checkpoint_uri) for name in files)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = workspace.materialize(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with workspace.scratch_scope():
        assert workspace.materialize(outer_df).count() == 3
        assert set(checkpoint_dir.iterdir()) > before
    assert set(checkpoint_dir.iterdir()) == before


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
