"""Brute-force reference implementations of logic that SQL cannot express, independent of the library code."""

import csv
import hashlib
import io
import json
import re
from datetime import UTC, datetime
from decimal import Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np

SPACE = "[ \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}]"
DECIMAL = r"\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*"


def geodesic_distance(lat1, lon1, lat2, lon2):
    """Return the distance in metres between points in degrees (Vincenty inverse, WGS-84). Arrays broadcast."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = (np.arctan((1 - f) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
    delta_lon = lam = np.radians((np.subtract(lon2, lon1) + 180) % 360 - 180)
    for _ in range(12):
        sin_s = np.hypot(
            np.cos(u2) * np.sin(lam),
            np.cos(u1) * np.sin(u2) - np.sin(u1) * np.cos(u2) * np.cos(lam),
        )
        cos_s = np.sin(u1) * np.sin(u2) + np.cos(u1) * np.cos(u2) * np.cos(lam)
        sigma = np.arctan2(sin_s, cos_s)
        sin_a = np.cos(u1) * np.cos(u2) * np.sin(lam) / np.maximum(sin_s, 1e-300)
        cos2_a = 1 - sin_a**2
        cos_m = cos_s - 2 * np.sin(u1) * np.sin(u2) / np.maximum(cos2_a, 1e-12)
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        lam = delta_lon + (1 - c) * f * sin_a * (
            sigma + c * sin_s * (cos_m + c * cos_s * (2 * cos_m**2 - 1))
        )
    u = cos2_a * (a * a - b * b) / (b * b)
    coeff_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    coeff_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    inner = cos_s * (2 * cos_m**2 - 1) - coeff_b / 6 * cos_m * (
        4 * sin_s**2 - 3
    ) * (4 * cos_m**2 - 3)
    return b * coeff_a * (sigma - coeff_b * sin_s * (cos_m + coeff_b / 4 * inner))


def distance_matrix(origins: list[dict], targets: list[dict]) -> np.ndarray:
    """Return the pairwise geodesic distances between rows with `lat` and `lon` fields."""
    src, dst = (
        np.array([[row["lat"], row["lon"]] for row in rows]).reshape(-1, 2)
        for rows in (origins, targets)
    )
    return geodesic_distance(src[:, :1], src[:, 1:], dst[:, 0], dst[:, 1])


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        small, large = sorted(
            (component_by_node[left], component_by_node[right]), key=len
        )
        if small is not large:
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return component_by_node


def is_valid_coordinate(lat, lon) -> bool:
    return (
        all(type(value) in (int, float) for value in (lat, lon))
        and abs(lat) <= 90
        and abs(lon) <= 180
    )


def filter_geolocated(areas: list[dict]) -> list[dict]:
    """Return the areas whose centre parses to valid coordinates, adding `lat` and `lon`."""
    result = []
    for area in areas:
        match attempt(json.loads, area["centre"]):
            case (
                {"coordinates": [[lat, lon]]}
                | {"coordinates": [lon, lat]}
                | [lat, lon]
                | {"x": lon, "y": lat}
            ):
                if is_valid_coordinate(lat, lon):
                    result.append({**area, "lat": float(lat), "lon": float(lon)})
    return result


def attempt(func, *args):
    try:
        return func(*args)
    except (TypeError, ValueError):
        return None


def parse_decimal(text: str | None) -> float | None:
    match = re.fullmatch(DECIMAL, (text or "").replace(",", "."))
    return float(match[1]) if match else None


def parse_day_first_date(text: str | None):
    parsed = attempt(datetime.strptime, text, "%d/%m/%Y")
    return parsed and parsed.date()


class _TreeBuilder(HTMLParser):
    """HTML parser that builds an element tree with text nodes stored as `#text` leaves."""

    def __init__(self):
        super().__init__()
        self.path = [Element("#root")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in ("br", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def pages(objects: list[dict], bucket: str) -> list[tuple[dict, Element]]:
    """Parse the HTML objects in a bucket into (object, root element) pairs."""
    result = []
    for obj in objects:
        if (
            obj["bucket_name"] == bucket
            and obj["body"] is not None
            and obj["object_key"].endswith(".html")
        ):
            builder = _TreeBuilder()
            builder.feed(obj["body"].decode(errors="ignore"))
            builder.close()
            result.append(
                ({**obj, "name": obj["object_key"].rsplit("/", 1)[-1]}, builder.path[0])
            )
    return result


def find_by_test_id(root: Element, test_id: str) -> list[Element]:
    return root.findall(f".//*[@data-testid='{test_id}']")


def find_by_class(
    root: Element, class_name: str, tag: str | None = None
) -> list[Element]:
    return [
        element
        for element in root.iter(tag)
        if class_name in element.get("class", "").split()
    ]


def first_text(elements: list[Element], separator: str) -> str | None:
    return (
        separator.join(filter(None, map(str.strip, elements[0].itertext())))
        if elements
        else None
    )


def whole_text(elements: list[Element]) -> str:
    return "".join(elements[0].itertext()) if elements else ""


def _parse_number_before_unit(text: str, unit: str) -> float | None:
    match = re.search(rf"(\d+(?:{SPACE}\d{{3}})*(?:[.,]\d+)?){SPACE}?{unit}", text)
    return float(re.sub(SPACE, "", match[1]).replace(",", ".")) if match else None


def cards(objects: list[dict]) -> list[dict]:
    result = []
    for obj, root in pages(objects, "web-scraping"):
        for card_no, card in enumerate(
            find_by_test_id(root, "cardmfe-description-box-text-test-id"), start=1
        ):
            labels = [
                e.get("aria-label")
                for e in card.iter()
                if re.fullmatch(r"[\d\s]+€", e.get("aria-label", ""))
            ]
            lines = [
                div for div in card.findall(".//div") if "css-" in div.get("class", "")
            ]
            title_pattern = "(?i)vendre|louer|appartement|maison|duplex|studio"
            rooms_match = re.search(r"(?i)(\d+)\s+pièce", whole_text([card]))
            result.append(
                {
                    "source": obj["object_key"],
                    "card_no": card_no,
                    "code_commune": obj["name"].split("_")[0],
                    "titre": first_text(
                        [
                            div
                            for div in lines
                            if re.search(title_pattern, whole_text([div]))
                        ],
                        "",
                    ),
                    "prix": (
                        attempt(float, re.sub(r"\D", "", labels[0])) if labels else None
                    ),
                    "surface": _parse_number_before_unit(whole_text([card]), "m²"),
                    "pieces": int(rooms_match[1]) if rooms_match else None,
                    "ville": first_text(
                        find_by_test_id(card, "cardmfe-description-box-address"), ""
                    ),
                    "taille_terrain": _parse_number_before_unit(
                        whole_text(find_by_test_id(card, "classified-card-key-facts")),
                        "m² de terrain",
                    ),
                    "saved_at": obj["saved_at"],
                }
            )
    return result


def plain_number(number: float | None) -> str:
    formatted = "None" if number is None else format(Decimal(repr(number)), "f")
    return formatted + ".0" if formatted.isdigit() else formatted


def listings(all_cards: list[dict]) -> list[dict]:
    """Deduplicate cards by listing ID, taking each listing's fields from its first card."""
    cards_by_listing = {}
    for card in sorted(all_cards, key=lambda card: (card["source"], card["card_no"])):
        key = f"{plain_number(card['prix'])}_{plain_number(card['surface'])}_{card['code_commune']}_{card['ville']}"
        cards_by_listing.setdefault(
            hashlib.md5(key.encode()).hexdigest()[:16], []
        ).append(card)
    return [
        {
            **drop_keys(first, "card_no", "saved_at"),
            "annonce_id": listing_id,
            "prix_m2": (
                first["prix"] / first["surface"]
                if first["surface"] and first["prix"] is not None
                else None
            ),
            "cards": 1 + len(duplicates),
            "first_seen": min(card["saved_at"] for card in (first, *duplicates)),
            "last_seen": max(card["saved_at"] for card in (first, *duplicates)),
        }
        for listing_id, (first, *duplicates) in cards_by_listing.items()
    ]


def exceeds_length_limits(card: dict) -> bool:
    limits = {"titre": 255, "ville": 100, "source": 500, "code_commune": 10}
    return any(len(card[name] or "") > limit for name, limit in limits.items())


def new_listings(objects: list[dict], existing_listings: list[dict]) -> list[dict]:
    known_ids = {row["annonce_id"] for row in existing_listings}
    valid = listings(
        [card for card in cards(objects) if not exceeds_length_limits(card)]
    )
    return [
        drop_keys(row, "cards", "first_seen", "last_seen")
        for row in valid
        if row["annonce_id"] not in known_ids
    ]


def _parse_votes(review: Element, vote_type: str) -> int:
    spans = [
        span
        for e in find_by_class(review, "pouce")
        if e.get("data-pouce") == vote_type
        for span in e.findall(".//span")
    ]
    return attempt(int, first_text(spans, " ")) or 0


def reviews(objects: list[dict]) -> list[dict]:
    result = []
    for obj, root in pages(objects, "comment"):
        name_parts = [None, *obj["name"].removesuffix(".html").split("-")]
        commune_code = name_parts[-2] if "page" in name_parts[-1] else name_parts[-1]
        for review_no, review in enumerate(
            find_by_class(root, "commentaire", "div"), start=1
        ):
            author, date, rating = (
                first_text(find_by_class(review, name), " ")
                for name in ("auteur", "date", "note_total")
            )
            spans = [
                span
                for block in find_by_class(review, "notes", "div")
                for span in block.findall(".//span[@title]")
            ]
            scores = {
                s.get("title"): value
                for s in spans
                if (value := attempt(int, whole_text([s]))) is not None
            }
            result.append(
                {
                    "source": obj["object_key"],
                    "review_no": review_no,
                    "comment_id": review.get("data-pouce")
                    or f"{commune_code}-{author}-{date}",
                    "code_commune": commune_code,
                    "author": author,
                    "note_total": parse_decimal(rating),
                    "notes": ";".join(
                        f"{title}={value}" for title, value in sorted(scores.items())
                    ),
                    "review_date": parse_day_first_date(date),
                    "text_fr": first_text(
                        find_by_class(review, "description", "p"), " "
                    ),
                    "likes": _parse_votes(review, "1"),
                    "dislikes": _parse_votes(review, "0"),
                    "is_top": "topcommentaire" in review.get("class").split(),
                    "saved_at": obj["saved_at"],
                }
            )
    return result


def tokens(text: str | None) -> list[str]:
    stop_words = "avec dans des est les mais nous pas pour que qui sur une".split()
    return [
        word
        for word in map(str.lower, re.findall("[A-Za-zÀ-ÿ]{3,}", text or ""))
        if word not in stop_words
    ]


def expected_store_after_load(objects: list[dict], documents: list[dict]) -> list[dict]:
    """Return the review store after upserting the parsed reviews, with each document's `action`."""
    store = {
        (row["idx"], row["comment_id"]): {
            **row,
            "review_date": row["date"],
            "is_top": row["top"],
            "action": "kept",
            "tokens": None,
            "source": None,
        }
        for row in documents
    }
    existing_keys = set(store)
    for row in sorted(
        reviews(objects),
        key=lambda row: (row["saved_at"], row["source"], row["review_no"]),
    ):
        key = ("city-comments-v2", row["comment_id"])
        action = "replaced" if key in existing_keys else "inserted"
        store[key] = {
            **row,
            "idx": key[0],
            "action": action,
            "tokens": " ".join(tokens(row["text_fr"])),
            "sentiment": None,
        }
    return list(store.values())


def _parse_facility_date(text: str | None):
    timestamp = attempt(datetime.fromisoformat, text)
    if timestamp:
        return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).date()
    return parse_day_first_date(text)


def facilities(raw_records: list[dict]) -> list[dict]:
    columns = (
        "type nom operateur urgence acces_handicapes heures_ouverture capacite beneficiaire telephone no_finess "
        "type_finess no_naf no_siret commune code_commune departement code_departement region code_region point "
        "osm_id osm_url osm_date_creation osm_date_maj osm_versions osm_contributeurs"
    ).split()
    result = []
    for record in raw_records:
        text = record["record_text"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        fields = next(csv.reader(io.StringIO(text, newline=""), delimiter=";"), [])
        if not fields or len(fields) > len(columns) or text.startswith("Type;Nom;"):
            continue
        row = dict.fromkeys(columns) | {
            name: field or None for name, field in zip(columns, fields, strict=False)
        }
        for name in ("urgence", "acces_handicapes"):
            row[name] = {"yes": True, "no": False}.get(
                (row[name] or "").strip().lower()
            )
        for name in ("osm_id", "osm_versions"):
            row[name] = (
                int(Decimal(row[name]))
                if re.fullmatch(r"\d+(\.0*)?", row[name] or "")
                else None
            )
        for name in ("osm_date_creation", "osm_date_maj"):
            row[name] = _parse_facility_date(row[name])
        digits = re.search(r"\d+", row["capacite"] or "")
        row["capacite"] = int(digits[0]) if digits and int(digits[0]) < 2**63 else None
        point = re.fullmatch(f"{DECIMAL},{DECIMAL}", row.pop("point") or "")
        row["lat"], row["lon"] = map(float, point.groups()) if point else (None, None)
        result.append({"record_no": record["record_no"], **row})
    return result


def drop_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


def only(rows: list[dict], columns) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]
