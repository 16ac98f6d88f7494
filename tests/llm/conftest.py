import pytest

# Invented documents with the oddities that every operator must survive.
WORDS = ("the of and river stone table window garden light paper silver morning letter market ocean "
         "forest yellow seven number engine bridge castle summer winter").split()


def prose(seed: int, n: int) -> str:
    """Invented prose: n words in an order fixed by the seed."""
    out, x = [], seed * 7919 + 17
    for _ in range(n):
        x = (x * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(x >> 8) % len(WORDS)] + ("" if (x >> 16) % 3 else str((x >> 12) % 500)))
    return " ".join(out)


def odd_documents() -> list[tuple]:
    """Null, empty, blank, very short, very long and repeated texts; a null and a repeated id."""
    a, b = prose(1, 300), prose(2, 260)
    return [
        (1, a), (2, a), (3, a.upper()), (4, b), (5, b + " one more"), (6, None), (7, ""), (8, " \t\n "),
        (9, "word"), (10, "one two three"), (11, "one two three"), (12, prose(3, 9000)), (13, "x" * 3000),
        (14, "Ünïcode ß   <|endoftext|> a  b\n\n c"), (15, "### $$$ 12 34"), (16, prose(4, 80) + "\n" + prose(4, 80)),
        (4, b), (None, "text without an id " + prose(5, 60)), (17, a[:900] + " " + prose(6, 200)), (18, "\0 a\0b"),
    ]


SCHEMA = "doc_id long, text string, n_words string, shard string, lang string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd documents with further columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", "y", "en") for i, t in odd_documents()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def sf001(spark):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
