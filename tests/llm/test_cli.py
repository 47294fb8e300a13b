"""Tests for the CLI that runs the training-data jobs. All documents are synthetic."""

import pytest

from terroir.llm import cli
from terroir.llm.corpus import SCHEMAS
from tests.llm import plain
from tests.llm.corpora import prose
from tests.support import assert_same_rows, make_dataframe, collect_sorted_tuples

TEXTS = [prose(1, 200), f"{prose(1, 200)} more", prose(2), None]
ROWS = [
    {
        "doc_id": i,
        "text": text,
        "lang": "en",
        "source": ("web", "books")[i % 2],
        "n_chars": len(text or ""),
    }
    for i, text in enumerate(TEXTS)
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that returns the exit code. `@` expands to a directory containing the `docs` table."""
    make_dataframe(spark, SCHEMAS["documents"], ROWS).write.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_detects_rows_removed_from_sealed_release_by_deduplication(
    spark, run, tmp_path, capsys
):
    assert run("seal @docs @first") == 0
    root = capsys.readouterr().out.strip()
    assert root == plain.build_merkle_proofs(ROWS)[0]["root"]
    assert (run("drop-similar @docs @distinct"), run("seal @distinct @second")) == (
        0,
        0,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/distinct"), [ROWS[0], *ROWS[2:]])

    assert run("compare @first @second @compared") == 0
    assert run(f"check-copy @docs @first @intact --root {root}") == 0
    assert run(f"check-copy @distinct @first @lost --root {root}") == 1
    reports = [
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in ("compared", "intact", "lost")
    ]
    assert reports == [[(1, 1, 0, "removed")], [], [(1, 1, 0, "removed")]]


def test_audit_sources_applies_cli_options(spark, run, tmp_path):
    assert (
        run("audit-sources @docs @report --min-documents 2 --smoothing 1 --top-terms 3")
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), plain.source_divergence(ROWS, 2, 1, 3)
    )


def test_fails_on_missing_table_or_invalid_options(run):
    assert (
        run("seal @absent @manifest"),
        run("drop-similar @docs @out --percent 0"),
    ) == (1, 1)
