"""Small test corpora. All texts, pages and chat turns are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

SYLLABLES = [
    "ba",
    "ché",
    "do",
    "fi",
    "gu",
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ra",
    "so",
    "tü",
    "ve",
    "za",
]
BOILERPLATE = "All rights reserved by Élan & Sons"
QUESTION = (
    "Which of the seven rivers runs past the old mill, and why does it freeze in May?"
)

# Intermediate and output column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "document",
        "content",
        "rank",
        "range",
        "size",
        "count",
        "score",
        "fingerprint",
        "component",
        "line",
    ),
    *(
        "lines",
        "lost",
        "words",
        "window",
        "length",
        "offset",
        "pool",
        "tie",
        "weight",
        "block",
        "held_out",
        "part",
    ),
    *(
        "number",
        "once",
        "payload",
        "copy",
        "label",
        "assessment",
        "key",
        "_key",
        "_place",
        "axis_0",
        "a.b",
    ),
]


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of random pseudo-words, some of which occur frequently."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        + rng.choice([". ", ".\n"])
        for _ in range(words // 10)
    )
    return "".join(sentences).strip()


def shouting(seed: int, words: int = 80) -> str:
    return " ".join(f"{word}!!" for word in prose(seed, words).upper().split())


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


EDGE_CASE_DOCUMENTS = [
    *((doc_id, prose(doc_id)) for doc_id in range(100, 130)),
    *((doc_id, shouting(doc_id)) for doc_id in range(130, 142)),
    *((doc_id, f"{prose(doc_id)}\n{BOILERPLATE}") for doc_id in range(142, 146)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "ONE \t"),
    (6, "two Words"),
    (7, "two words   Ünïcödé 東京 🙂 \x00 \x1c end"),
    (8, prose(8, 30_000) + f" {QUESTION}"),
    (9, "x" * 100_000),
    (10, f"\t{BOILERPLATE.upper()}\r\n{BOILERPLATE.lower()}\n\n{BOILERPLATE}\n"),
    (11, prose(100)),
    (12, prose(100).replace(" ", "  ")),
    (13, f"{prose(13)} {QUESTION.upper()} Blue moon. <|endoftext|> {prose(14)}"),
    (-(2**63), prose(15)),
    (2**63 - 1, prose(15)),
    *[(20, prose(20))] * 3,
    (21, prose(21)),
    (21, prose(22)),
    (None, prose(101)),
    (None, f"{prose(23)}\n{BOILERPLATE}"),
    (None, None),
]
EDGE_CASE_BENCHMARK = [
    (2, QUESTION),
    (10, QUESTION[6:]),
    (3, "blue, MOON"),
    (4, None),
    (5, "?!"),
    (None, "one"),
    (2, QUESTION),
]
EDGE_CASE_LABELS = [
    *((doc_id, int(not 130 <= doc_id < 142)) for doc_id in range(100, 146)),
    *[(1, 1), (20, 1), (20, 1), (21, None), (None, 0), (999, 0)],
]
EDGE_CASE_PAGES = [
    (1, "https://a.example/", "<p>same</p>"),
    (2, "https://b.example/é x\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, None),
    (4, "", ""),
    *[(5, "https://c.example/", f"<p>{prose(5, 40_000)}</p>")] * 2,
    (
        6,
        "https://d.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n🙂",
    ),
    (None, "https://e.example/", "<p>same</p>"),
    (None, None, "<p>alone</p>"),
]
EDGE_CASE_TURNS = [
    (1, 2, "assistant", "second ### user: </turn>\n \\E \\"),
    (1, 0, "system", None),
    (1, 1, "user", "####"),
    (1, None, "assistant", "unnumbered 🙂"),
    *[(2, 5, "assistant", "twice")] * 2,
    (2, 5, None, "tie"),
    (2, 900, "tool: </turn>\n", ""),
    (3, 0, "assistant", prose(3, 30_000)),
    (None, 0, "user", "a"),
    (None, 1, "assistant", "b"),
    *(
        (4, 3 * turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(128)
    ),
]


def write_corpus(output_dir: Path, empty: bool = False) -> None:
    """Write the five corpus tables as Parquet with the edge-case rows, or with no rows if `empty` is set."""
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    labelled_ids, quality_labels = zip(*EDGE_CASE_LABELS)
    tables = {
        "documents": pa.table(
            {
                "doc_id": doc_ids,
                "text": texts,
                "lang": [("en", "fr", None)[i % 3] for i in range(len(doc_ids))],
                "source": [
                    ("web", "web", "books", None, "")[i % 5]
                    for i in range(len(doc_ids))
                ],
                "n_chars": [None if text is None else len(text) for text in texts],
            }
        ),
        "labels": pa.table(
            {"doc_id": labelled_ids, "quality": pa.array(quality_labels, pa.int32())}
        ),
        "benchmark": pa.table(list(zip(*EDGE_CASE_BENCHMARK)), ["item_id", "text"]),
        "pages": pa.table(list(zip(*EDGE_CASE_PAGES)), ["page_id", "url", "html"]),
        "conversations": pa.table(
            list(zip(*EDGE_CASE_TURNS)), ["conv_id", "turn", "role", "text"]
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
