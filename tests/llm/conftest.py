import pytest

from tests.llm.corpus import mixed_corpus, prose, write_corpus_tables


@pytest.fixture(scope="session")
def benchmark_items():
    """Return synthetic benchmark items covering long and short texts, shared n-grams, wordless texts and null IDs."""
    passage = prose("passage", 70).split()
    return [
        (10, " ".join(passage[:30])),
        (9, ", ".join(passage[10:40])),
        (9, " ".join(passage[50:63])),
        (9, " ".join(passage[50:63])),
        (2, "HA-ha ha!"),
        (3, "One"),
        (4, " ".join(prose("long", 9000).split()[-14:])),
        (5, "?!"),
        (6, None),
        (7, "two words here and more"),
        (None, prose("copy", 8)),
    ]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, benchmark_items):
    return write_corpus_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=mixed_corpus().items(),
        benchmark=benchmark_items,
    )
