import pytest

from tests.llm.corpora import awkward_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("awkward-corpus"), **awkward_corpus())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["small_plant", "awkward", "empty"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
