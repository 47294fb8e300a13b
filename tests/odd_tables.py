"""Generate small tables of edge cases: nulls, NaN, ties, duplicates, unusual whitespace and malformed text.

All rows, including the deliberately corrupted bytes and records, are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from terroir.plans.amenities.facilities import HEADER
from tests.html_samples import card, heading, page, review_html, listing_card_html

NAN, INFINITY = float("nan"), float("inf")
NBSP = "\N{NO-BREAK SPACE}"
THIN = "\N{NARROW NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Region 11 shares its code with a département. Département 38 and region 52 are missing; 99 has no child areas.
PARENT_AREAS = [
    ("110000000", "11", "region"),
    ("010000000", "01", "region"),
    ("990000000", "99", "region"),
    ("111100000", "11", "departement"),
    ("112A00000", "2A", "departement"),
    ("019700000", "971", "departement"),
    ("524400000", "44", "departement"),
    ("115500000", "55", "departement"),
]
COMMUNE_IDS = [
    *(f"111111{n:03d}" for n in range(1, 25)),
    *(f"112A2A{n:03d}" for n in range(1, 9)),
    *(f"0197971{n:02d}" for n in range(1, 4)),
    "113838001",
    "524444001",
]
CODES = [
    *["11001"] * 20,
    *["11002"] * 6,
    *(i[4:] for i in COMMUNE_IDS[::2]),
    "38001",
    "99999",
    "1001",
    "",
    None,
]
AREAS = [
    *(("commune", code) for code in CODES),
    *((level, code) for _, code, level in PARENT_AREAS[:6]),
    (None, "11001"),
    ("", "11"),
]
NAMES = [
    "Val Brun",
    "VAL BRUN",
    "Val Brunet",
    "Le Val Brun",
    "Brun-du-Val",
    "Saint-Val",
    "Bourg-en-Val",
    "BOURG-EN-X",
    "L'Île aux Bœufs",
    f"E{ACUTE}cole",
    "École",
    "a%b",
    "l_x",
    "Ay",
    "Y",
    f"Val{NBSP}Brun",
    "",
    None,
]
DAYS = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2022, 6, 5),
    date(2023, 1, 3),
    date(2024, 2, 29),
    None,
]
TRANSACTION_TYPES = ["Vente", "Vente", "vente ", "Échange", "all", "", None]
YEARS = ["2019", "2021", "2023", "2024", "2024", "24", " 2024", None]
TEXTS = [
    "Calme, calme dans le cœur du métro",
    "BRUIT et bruit, très sale",
    "agréable et propre ×÷× 😀",
    "calme mais bruit",
    f"insécurité, inse{ACUTE}curite{ACUTE}",
    "ŸVES İle l'été 2024",
    "x " * 2000 + "bruit sale",
    "Les DANS",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all the platform's tables to `output_dir`, using fixed seeds for deterministic output."""
    builders = [
        maillage,
        reputations,
        fonciers,
        valeurs_foncieres,
        taxe_fonciers,
        equipements,
        equipements_type,
        proprietes,
        review_store,
        villes,
        healthcare_csv,
        saved_pages,
    ]
    for builder in builders:
        pq.write_table(
            builder(random.Random(builder.__name__)),
            output_dir / f"{builder.__name__}.parquet",
        )


def _random_columns(rng: random.Random, count: int, **choices: list) -> dict[str, list]:
    return {name: rng.choices(values, k=count) for name, values in choices.items()}


def _random_areas(rng: random.Random, count: int, areas=AREAS) -> dict[str, list]:
    levels, codes = zip(*rng.choices(areas, k=count), strict=True)
    return {"code": list(codes), "niveau": list(levels)}


def _random_timestamps(rng: random.Random, count: int, step_minutes: int) -> pa.Array:
    start = datetime(2025, 4, 5, 12, tzinfo=UTC)
    offsets = [
        timedelta(
            minutes=step_minutes * rng.randrange(30), microseconds=rng.choice([0, 0, 1])
        )
        for _ in range(count)
    ]
    return pa.array([start + offset for offset in offsets], pa.timestamp("us", "UTC"))


def _random_amounts(rng: random.Random, count: int, *amounts: str) -> pa.Array:
    return pa.array(
        rng.choices([*map(Decimal, amounts), None], k=count), pa.decimal128(18, 2)
    )


def _random_integers(rng: random.Random, count: int, *values: int) -> pa.Array:
    return pa.array(rng.choices([*values, None], k=count), pa.int32())


def _with_duplicates(columns: dict) -> pa.Table:
    table = pa.table(columns)
    return pa.concat_tables(
        [table, table.slice(0, len(table) // 4), *[table.slice(3, 1)] * 20]
    )


def _make_polygon_ring(num_points: int, closed: bool) -> list[list[float]]:
    points = [[45 + i / 1000, 4 - i / 500] for i in range(num_points)]
    return [*points[:-1], points[0]] if closed else points


def maillage(rng):
    areas = [*PARENT_AREAS, *((i, i[4:], "commune") for i in COMMUNE_IDS)]
    point_formats = [
        lambda lat, lon: {"type": "Point", "coordinates": [[lat, lon]]},
        lambda lat, lon: {"coordinates": [lon, lat]},
        lambda lat, lon: [lat, lon],
        lambda lat, lon: {"x": lon, "y": lat},
    ]
    centres = [
        json.dumps(
            rng.choice(point_formats)(
                46.47 + rng.randrange(9) * 0.031, 2.4 + rng.randrange(3) * 0.053
            )
        )
        for _ in areas
    ]
    centres[12:24] = [
        None,
        '{"coordinates": [[46.5, 2',
        '{"coordinates": []}',
        "[91, 0]",
        '["46.5", "2.5"]',
        "[46.5, 2.5, 1]",
        '{"x": 2.5}',
        "[46.5, 2.5] end",
        '{"x": true, "y": 1}',
        "[4.65e1, 2]",
        "[60, 179.99]",
        "[60, -179.99]",
    ]
    polygons = [
        [_make_polygon_ring(size, closed)]
        for size in (5, 100, 101, 200, 201, 202)
        for closed in (True, False)
    ]
    shapes = [
        *(json.dumps({"type": "Polygon", "coordinates": rings}) for rings in polygons),
        json.dumps(
            {
                "coordinates": [polygons[0] + polygons[5], polygons[9]],
                "type": "MultiPolygon",
            }
        ),
        json.dumps({"type": "Polygon", "coordinates": polygons[0]})[:-1],
        '{"type": "Point", "coordinates": [[45, 4]]}',
        '{"type": "Polygon", "coordinates": [[]]}',
        None,
    ]
    ids, codes, levels = zip(*areas, strict=True)
    columns = {
        "id": ids,
        "code": codes,
        "niveau": levels,
        **_random_columns(rng, len(areas), libelle=NAMES),
    }
    return pa.table({**columns, "shape": (shapes * 3)[: len(areas)], "centre": centres})


def reputations(rng, count=900):
    crime_columns = _random_columns(
        rng,
        count,
        annee=YEARS,
        indicateur=["Vols", "Dégradations"],
        unite_de_compte=["all", "all", "victime", "véhicule", None],
        nombre=[0, 0, 1, 3, 16, 80, 400, -5, None],
        taux_pour_mille=[0.0, 0.5, 1.25, 7.0, 7.0, NAN, None],
    )
    return _with_duplicates({**_random_areas(rng, count), **crime_columns})


def fonciers(rng, count=300):
    amounts = _random_amounts(
        rng,
        count,
        "0",
        "2.50",
        "-2.50",
        "100000.49",
        "100000.49",
        "-0.50",
        "9999999999999.99",
    )
    transaction_columns = _random_columns(
        rng, count, date_mutation=DAYS, nature_mutation=TRANSACTION_TYPES
    )
    return _with_duplicates(
        {
            **_random_areas(rng, count),
            **transaction_columns,
            "somme_valeur_fonciere": amounts,
        }
    )


def valeurs_foncieres(rng, count=900):
    return _with_duplicates(
        {
            **_random_columns(
                rng,
                count,
                id_mutation=range(300),
                date_mutation=DAYS,
                nature_mutation=TRANSACTION_TYPES,
            ),
            "valeur_fonciere": _random_amounts(
                rng, count, "0", "1", "90000", "150000.50", "150000.50", "420000"
            ),
            **_random_columns(
                rng,
                count,
                code_commune=CODES,
                nom_commune=NAMES,
                type_local=["Maison", "Appartement", "maison", None],
            ),
            "surface_bati": _random_integers(rng, count, 0, 30, 45, 70, 120),
            **_random_columns(
                rng,
                count,
                latitude=[46.5, 46.51, 46.53, 46.6, 91.0, NAN, None],
                longitude=[2.4, 2.41, 2.46, -180.0, None],
            ),
            "published_at": _random_timestamps(rng, count, 600),
        }
    )


def taxe_fonciers(rng, count=300):
    tax_columns = _random_columns(
        rng,
        count,
        exercice=YEARS,
        somme=[0.0, 100.0, 101.0, 0.495, 1.005, -2.5, NAN, INFINITY, None],
    )
    return _with_duplicates(
        {**_random_areas(rng, count, [*AREAS, *[("dep", "11")] * 5]), **tax_columns}
    )


def equipements(rng, count=400):
    return _with_duplicates(
        _random_columns(
            rng,
            count,
            code_commune=CODES,
            typequ=["A1", "C1", "C2", "c1", "F1", "Z9", "", None],
            longitude=["2.4", "2,45", f" 2.5{NBSP}", "181", "NaN", "ND", " ", "", None],
            latitude=["46.5", "46,52", "46.55", "4d", "", None],
            nom=["École", "Zoo", "école", "", None],
        )
    )


def equipements_type(_):
    return pa.table(
        {
            "cod_mod": ["A1", "C1", "C2", "G1"],
            "lib_mod": ["Poste", "École", None, "Hôtel"],
        }
    )


def proprietes(rng, count=900):
    return pa.table(
        {
            "annonce_id": [f"{rng.getrandbits(64):016x}" for _ in range(count)],
            **_random_columns(
                rng,
                count,
                titre=[
                    "Maison à vendre",
                    "Maison à vendre proche de l'école",
                    "Studio à LOUER",
                    "",
                    None,
                ],
                prix=[
                    90_250.0,
                    95_000.0,
                    100_000.0,
                    105_264.0,
                    300_000.0,
                    0.0,
                    NAN,
                    INFINITY,
                    None,
                ],
                surface=[49.9, 50.0, 50.9, 51.0, 53.0, 0.0, NAN, None],
            ),
            "pieces": _random_integers(rng, count, 2, 2, 3),
            **_random_columns(
                rng,
                count,
                ville=["Valmont (01500)"] * 4 + ["valmont", None],
                source=["a.html", None],
                code_commune=CODES,
                taille_terrain=[500.0, NAN, None],
                prix_m2=[
                    *map(float, range(1900, 2200, 25)),
                    3.0,
                    9e4,
                    0.0,
                    NAN,
                    INFINITY,
                    None,
                ],
            ),
            "created_at": _random_timestamps(rng, count, 420),
            "updated_at": pa.nulls(count, pa.timestamp("us", "UTC")),
        }
    )


def review_store(rng, count=240):
    indices = [
        "city-comments-v1",
        "city-comments-v2",
        "city-comments-v10",
        "other index",
    ]
    ids, idx = zip(
        *rng.sample([(str(n), index) for n in range(100) for index in indices], count),
        strict=True,
    )
    ratings = [
        [("Sécurité", 4), ("sécurité", 1)],
        [("Sécurité", 2), ("Loisirs", None)],
        [],
        None,
    ]
    return pa.table(
        {
            "comment_id": ids,
            "idx": idx,
            **_random_columns(
                rng,
                count,
                author=["ana", "Ana", "", None],
                note_total=[1.0, 4.5, NAN, None],
            ),
            "notes": pa.array(
                rng.choices(ratings, k=count), pa.map_(pa.string(), pa.int32())
            ),
            **_random_columns(rng, count, date=DAYS, text_fr=TEXTS),
            "likes": _random_integers(rng, count, 0, 7),
            "dislikes": _random_integers(rng, count, 1),
            **_random_columns(
                rng,
                count,
                top=[True, False, None],
                code_commune=CODES,
                sentiment=[
                    "positive",
                    "negative",
                    "neutral",
                    "positif",
                    "Positive",
                    "",
                    None,
                    None,
                ],
            ),
        }
    )


def villes(rng, count=260):
    base_url = "https://www.annonces.example/"
    url_suffixes = [
        "",
        "x",
        "x?locations=A%C3%A9+b",
        "x?locations=&locations=B#c",
        "?relocations=C",
        "?locations=%E9",
        "#?locations=D",
    ]
    names = [
        *NAMES,
        " val brun ",
        "brun  val",
        "al",
        "zz",
        *(f"Ville {n}" for n in range(30)),
    ]
    return pa.table(
        {
            "line_no": rng.sample(range(-5, 1000), count),
            **_random_columns(
                rng,
                count,
                libelle=names,
                url=[*(base_url + suffix for suffix in url_suffixes), None],
                code=[*CODES, f"{THIN}11003\t", " ", "11"],
            ),
        }
    )


def healthcare_csv(rng, count=150):
    dates = [
        "2024-03-01",
        "2024-03-01T00:30:00+02:00",
        "2024-03-01 23:30:00",
        "2024-03-01T23:30Z",
        "3/4/2024",
        "31/02/2024",
        "2023-02-29",
        "2024",
        "",
    ]
    choices = {
        "type": ["hospital", "pharmacy", ""],
        "nom": [
            '"Le ""Grand""; centre"',
            '"Deux\nlignes"',
            " espacé ",
            'Salle 5" large',
            '""',
            "",
        ],
        "urgence": ["yes", " YES ", "no", "true", "1", ""],
        "acces_handicapes": ["Yes", "limited", ""],
        "capacite": ["12", "20-30 lits", "environ 5", "variable", "9" * 30, ""],
        "code_departement": ["01", "2A", ""],
        "osm_point": [
            "46.5, 2.4",
            "46.5,2.4",
            " -12 , .5",
            "46.6,2.45",
            "95,200",
            "45.5",
            "45.5,x",
            "1,2,3",
            "NaN,1",
            "",
        ],
        "osm_id": ["12", "12.0", "13", "14", "12.5", "way/3", ""],
        "osm_date_creation": dates,
        "osm_date_maj": dates,
        "osm_versions": ["3", "3.00", "n/a", ""],
    }
    rows = [
        [rng.choice(choices.get(name, ["007", ""])) for name in HEADER.values()]
        for _ in range(count)
    ]
    csv_records = [
        ";".join(rng.choice([row] * 8 + [row[:5], [*row, ""], [*row, "", "", "x"]]))
        for row in rows
    ]
    csv_records[0], csv_records[70], csv_records[71] = (
        BOM + ";".join(HEADER),
        ";".join(HEADER),
        "",
    )
    file_names = ["a.csv"] * 70 + ["b.csv"] * (count - 70)
    return pa.table(
        {
            "record_no": range(1, 2 * count, 2),
            "file_name": file_names,
            "record_text": csv_records,
        }
    )


def _random_search_results_page(rng) -> str:
    titles = [
        f"Maison - Saint-Val - 289{THIN}000&nbsp;€ - 4 pièces - jardin",
        "Maison - Val - sur demande - x",
        "",
        None,
    ]
    listing_cards = [
        listing_card_html(
            rng.choice(titles),
            card(
                price=rng.choice(
                    [
                        f"250{THIN}000{NBSP}€",
                        "12&nbsp;000&nbsp;000 €",
                        "900 € par mois",
                        "€",
                        None,
                    ]
                ),
                title=rng.choice(
                    [
                        "Maison à vendre",
                        "<b>STUDIO</b> à <em>louer",
                        "Terrain",
                        "Duplex " + "x" * 250,
                        None,
                    ]
                ),
                facts=rng.choice(
                    [
                        "4 PIÈCES, 78,3 m², 1 059 m² de terrain",
                        "<span>1 200</span> m&sup2;<!-- 9 m² -->",
                        "0m²",
                        "3pièces",
                        None,
                    ]
                ),
                city=rng.choice(
                    [
                        "Val Brun (01500)",
                        f"{NBSP}Centre, <b>VAL BRUN</b>",
                        "École",
                        "y" * 101,
                        "",
                        None,
                    ]
                ),
            ),
        )
        for _ in range(rng.choice([0, 2, 5, 17]))
    ]
    headings = [
        "9 biens – Val Brun, Centre,  01500 – neuf",
        "3 biens &ndash; <b>Ay</b> ",
        "biens - Val, 01500",
        "biens –",
    ]
    return page(
        rng.choice([*map(heading, headings), ""]),
        f"<script>'{card()}'</script><!-- {card()} -->",
        *listing_cards,
    )


def _random_review_page(rng) -> str:
    reviews = [
        review_html(
            comment_id=rng.choice([*map(str, range(90, 110)), "", None]),
            text=rng.choice([*TEXTS, " bruit<br/>\n <b>&lt;sale&gt;</b> "]),
            author=rng.choice(["ana", f"{NBSP}Bob <i>B</i>", "", None]),
            day=rng.choice(["3/4/2024", "29/02/2024", "31/02/2024", "hier", None]),
            rating=rng.choice(["4,5", "3.0", "2", "NaN", "4/5", None]),
            criteria=rng.choices(
                [
                    ("Sécurité", 4),
                    ("Sécurité", " 2 "),
                    ("Sécurité", "?"),
                    ("Éducation", 3),
                    ("Vie", "3,5"),
                ],
                k=rng.randrange(5),
            ),
            likes=rng.choice(["12", "beaucoup", None]),
            classes=rng.choice(["", "topcommentaire", "topcommentaires"]),
        )
        for _ in range(rng.randrange(6))
    ]
    footers = [
        '<div class="bas pagination"></div>',
        '<div class="pagination-vide"></div>',
        '<ul class="pagination"></ul>',
        "",
    ]
    return page(*reviews, rng.choice(footers), '<!-- <div class="pagination"> -->')


def saved_pages(rng):
    objects = {}
    for n in range(40):
        key = f"{rng.choice(['', 'lot 1/é_x/'])}{rng.choice(CODES) or 'unknown-commune'}_Val_page1_page{n}_2025.html"
        objects["web-scraping", key] = _random_search_results_page(rng).encode()
        key = f"{rng.choice(['', 'a-b/'])}saint-val-{rng.choice(CODES[15:32])}{rng.choice(['', '-page=2'])}.html"
        objects["comment", key] = _random_review_page(rng).encode()
    for bucket in ("web-scraping", "comment", "other"):
        html_template = page(
            card(title="Mai|son \N{REPLACEMENT CHARACTER}"), review_html(text="cal|me")
        )
        corrupted = html_template.encode().replace(b"|", b"\xff\xc3")
        objects |= {
            (bucket, "00-1.HTML"): corrupted,
            (bucket, "00-2.html"): corrupted,
            (bucket, "lost.html"): None,
            (bucket, "void.html"): b"",
        }
    buckets, keys = zip(*objects, strict=True)
    return pa.table(
        {
            "object_key": keys,
            "bucket_name": buckets,
            "body": list(objects.values()),
            "saved_at": _random_timestamps(rng, len(keys), 30),
        }
    )
