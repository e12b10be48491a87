import pytest

# Made up for the tests: ordinary, empty, repeated and odd texts.
PROSE = "the quick brown fox jumps over a lazy dog and the old cat is asleep near the warm fire"
ODD_DOCS = [
    (1, PROSE, "en", "a"), (2, PROSE.upper(), "en", "a"), (3, PROSE + "\n", "en", "b"),
    (4, None, None, None), (5, "", "en", "b"), (6, " \t\n", "en", "b"), (7, PROSE, "en", "a"),
    (8, "a  b\n\n c é ß 漢字 \x1c 12's", "de", "b"), (9, " ".join(f"w{i}" for i in range(9000)), "en", "a"),
    (None, "no id", "en", "a"), (None, "no id", "en", "a"), (1, "same id", "fr", None),
    (10, "x", "fr", "c"), (10, "x", "fr", "c")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, repeats and, as an extra column, a name that operators use themselves."""
    return spark.createDataFrame([(*r, k) for k, r in enumerate(ODD_DOCS)],
                                 "doc_id long, text string, lang string, source string, rank int"
                                 ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
