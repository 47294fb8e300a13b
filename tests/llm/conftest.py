"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd-corpus")
    write_corpus(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty-corpus")
    write_corpus(directory, empty=True)
    return str(directory)


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
