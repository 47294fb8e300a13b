"""Tables partitioned for selective reads return the same rows as a full scan while reading only a few files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from terroir.operators.z_order import with_z_order
from terroir.plans.amenities import tiles
from terroir.plans.amenities.queries import amenity_map_tiles
from terroir.plans.communes.fact_store import DATASETS, FactStore
from terroir.plans.communes.queries import area_facts_publish
from terroir.plans.market import name_index
from terroir.plans.market.facts import filter_by_commune_name
from terroir.plans.territory import map_index
from terroir.plans.territory.drawing import Viewport, filter_areas_by_viewport
from terroir.sources.shelves import ShelvedTable
from terroir.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    records,
    collect_scan_metric,
    read_table_rows,
    collect_sorted_tuples,
)


def make_partition_counter(*keys: str):
    return lambda df: df.groupBy("shelf", *keys).count()


def get_scanned_file_fraction(df, table: ShelvedTable) -> float:
    return len(df.inputFiles()) / len(table.rows().inputFiles())


def test_hot_key_spans_partitions_and_rare_key_stays_in_one(spark, tmp_path):
    table = ShelvedTable(spark, str(tmp_path), rows_per_shelf=1000)
    table.publish(
        spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id"),
        ["key"],
        make_partition_counter("key"),
    )
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(
                make_partition_counter()(table.rows())
            )
        )
        < 2000
    )
    assert [
        len(table.shelves_where(F.col("key") == key).inputFiles())
        for key in (3, 20_000)
    ] == [0, 1]


def test_duplicate_rows_span_multiple_partitions(spark, tmp_path):
    table = ShelvedTable(spark, str(tmp_path))
    table.publish(
        spark.range(0, 9000, 1, 30).selectExpr("IF(id % 3 = 0, 0, id) AS key"),
        ["key"],
        make_partition_counter("key"),
    )
    partition_counts = [
        count
        for (count,) in collect_sorted_tuples(
            table.catalogue().filter("key = 0"), "count"
        )
    ]
    assert sum(partition_counts) == 3000 and max(partition_counts) <= 1000


def test_publish_replaces_previous_version_atomically(spark, tmp_path):
    table = ShelvedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.rows()
    table.publish(spark.range(3), ["id"], make_partition_counter())
    first_version = table.rows()
    with pytest.raises(ZeroDivisionError):
        table.publish(spark.range(4), ["id"], lambda _: 1 / 0)
    assert table.rows().count() == 3
    table.publish(spark.range(5), ["id"], make_partition_counter())
    assert (first_version.count(), table.rows().count()) == (3, 5)


def test_z_order_interleaves_bits(spark):
    cells = [(0, 0), (1, 0), (0, 1), (5, 3), (2**31 - 1, 0), (123_456_789, 2**31 - 1)]
    result = with_z_order(
        make_dataframe(spark, "x int, y int", cells), F.col("x"), F.col("y"), 31, "z"
    )
    assert collect_sorted_tuples(result) == sorted(
        (
            x,
            y,
            int("".join(high + low for high, low in zip(f"{y:031b}", f"{x:031b}")), 2),
        )
        for x, y in cells
    )


def test_small_viewport_prunes_files_and_keeps_areas_with_null_centre(spark, tmp_path):
    centre_expr = "IF(id % 500 = 0, NULL, format_string('[%s, %s]', id DIV 200 / 10 - 10, id % 200 / 10 - 10)) AS centre"
    areas = spark.range(40_000).selectExpr(
        "string(id) AS code", "'commune' AS niveau", "'Val' AS libelle", centre_expr
    )
    index = ShelvedTable(spark, str(tmp_path), rows_per_shelf=800)
    map_index.publish_areas(index, areas)
    # The first viewport straddles the largest discontinuities of the Z-order curve.
    viewports = [
        Viewport("origin", -0.2, 0.2, -0.2, 0.2),
        Viewport("town", 4, 4.5, 7, 7),
        Viewport("sea", 50, 60, 0, 9),
    ]
    for viewport in viewports:
        result = map_index.read_viewports(index, [viewport])
        expected = filter_areas_by_viewport(areas, [viewport])
        assert_same_rows(result.select(*expected.columns), records(expected))
        assert (
            result.filter("lat IS NULL").count() == 80
            and get_scanned_file_fraction(result, index) <= 0.12
        )


def test_name_search_uses_dynamic_partition_pruning(
    spark, sample_dir, tmp_path, settings
):
    index = ShelvedTable(spark, str(tmp_path))
    raw_sales = read_table(spark, sample_dir, "valeurs_foncieres")
    name_index.publish_sales(index, raw_sales)
    search_term = max(
        (name or "" for (name,) in collect_sorted_tuples(raw_sales, "nom_commune")),
        key=len,
    )[1:]
    settings({"spark.sql.adaptive.enabled": "false"})
    result = name_index.search_sales(index, [search_term, search_term])
    (scan,) = (
        line
        for line in get_executed_plan(result).splitlines()
        if "FileScan" in line and "id_mutation" in line
    )
    assert (
        "dynamicpruning" in scan
        and "Contains" not in scan
        and 0 < collect_scan_metric(result, "numFiles")[0] <= 3
    )
    assert_same_rows(
        result.drop("text"), records(filter_by_commune_name(raw_sales, search_term))
    )


def test_normalized_search_ignores_case_and_accents(spark, tmp_path):
    index = ShelvedTable(spark, str(tmp_path))
    names = ["L'Île", "L'Île", "L'ILE", "Lille", "100%", None]
    name_index.publish_sales(
        index,
        make_dataframe(
            spark, "valeurs_foncieres", [{"nom_commune": name} for name in names]
        ),
    )
    assert collect_sorted_tuples(name_index.suggest_names(index, ["'ile"], True)) == [
        ("'ile", "L'ILE", 1),
        ("'ile", "L'Île", 2),
    ]
    assert collect_sorted_tuples(
        name_index.search_sales(index, ["%", "'ile"]), "nom_commune"
    ) == [("100%",)]
    assert name_index.search_sales(index, []).isEmpty()


def test_fact_store_reads_single_area_or_map_layer(spark, sample_dir, tmp_path, run):
    catalogue = records(area_facts_publish(spark, sample_dir, f"{tmp_path}/store"))
    store = FactStore(spark, f"{tmp_path}/store")
    code = "69001"
    for name, dataset in DATASETS.items():
        rows, result = read_table_rows(sample_dir, dataset.table), store.area_rows(
            name, "commune", code
        )
        keyed_rows = [
            {"niveau": "commune", "code": row.get("code_commune"), **row}
            for row in rows
        ]
        assert_same_rows(
            result,
            [
                row
                for row in keyed_rows
                if (row["niveau"], row["code"]) == ("commune", code)
            ],
        )
        assert (
            0
            < len(result.inputFiles())
            <= len(list(Path(store.root, name).glob("*/rows/shelf=*"))) / 4
        )
        stored_count = sum(
            entry["n_rows"] for entry in catalogue if entry["dataset"] == name
        )
        assert stored_count + store.set_aside(name).count() == len(rows)

    layer = store.crime_layer("departement", "all", "2024")
    offences = read_table(spark, sample_dir, "reputations")
    expected = offences.filter(
        "niveau = 'departement' AND unite_de_compte = 'all' AND annee = '2024'"
    )
    assert_same_rows(layer, records(expected))
    assert (
        len(layer.inputFiles()) <= 2 and store.area_rows("tax", "dep", "69").isEmpty()
    )

    store.publish("crime", offences)
    assert_same_rows(store.catalogue(), catalogue)
    assert (
        run(f"area-facts {store.root} tax departement 69 --result {tmp_path}/tax") == 0
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/tax"), "niveau", "code")
    ) == {("departement", "69")}


def test_tile_read_does_not_scan_entire_zoom_level(spark, sample_dir, tmp_path, run):
    layer = records(amenity_map_tiles(spark, sample_dir, str(tmp_path)))
    table = ShelvedTable(spark, str(tmp_path))
    assert (
        len(
            {
                sum(row["amenities"] for row in layer if row["zoom"] == zoom)
                for zoom in range(5, 15)
            }
        )
        == 1
    )
    max_zoom_rows = [row for row in layer if row["zoom"] == 14]
    x, y = max((row["tile_x"], row["tile_y"]) for row in max_zoom_rows)
    tile = tiles.read_tiles(table, 14, x, y)
    assert_same_rows(
        tile, [row for row in max_zoom_rows if (row["tile_x"], row["tile_y"]) == (x, y)]
    )
    assert_same_rows(
        all_tiles := tiles.read_tiles(table, 14, 0, 0, 2**14, 2**14), max_zoom_rows
    )
    assert (
        len(tile.inputFiles()) < len(all_tiles.inputFiles())
        and run(f"amenity-tile {tmp_path} 14 {x} {y}") == 0
    )


def test_build_layer_returns_expected_markers_and_clusters(spark):
    valid_points = [
        ("10", "-10", "b"),
        (" 20,0\xa0", "-20", None),
        ("10", "-10", "a"),
        ("85", "-180", "c"),
        ("-1", "1", "d"),
    ]
    invalid_points = [
        ("85.1", "0", "x"),
        ("0", "180", "x"),
        ("NaN", "0", "x"),
        ("", None, "x"),
    ]
    rows = [
        {"latitude": lat, "longitude": lon, "nom": name, "typequ": "C1"}
        for lat, lon, name in valid_points + invalid_points
    ]
    tables = make_dataframe(spark, "equipements", rows), make_dataframe(
        spark, "equipements_type", [("C1", "É")]
    )
    assert collect_sorted_tuples(
        tiles.build_layer(*tables, min_zoom=1, max_zoom=2, most_markers=3)
    ) == [
        (1, 0, 0, 1, 4, 31.25, -55.0, None, None, None),
        (1, 1, 1, 1, 1, -1.0, 1.0, "C1", "É", "d"),
        (2, 0, 0, 1, 1, 85.0, -180.0, "C1", "É", "c"),
        (2, 1, 1, 1, 1, 10.0, -10.0, "C1", "É", "a"),
        (2, 1, 1, 2, 1, 10.0, -10.0, "C1", "É", "b"),
        (2, 1, 1, 3, 1, 20.0, -20.0, "C1", "É", None),
        (2, 2, 2, 1, 1, -1.0, 1.0, "C1", "É", "d"),
    ]
