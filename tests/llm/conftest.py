"""Small document tables built for the tests: copies, odd rows and clashing column names."""

import random

import pytest

SCHEMA = "doc_id long, text string, row string, kept boolean, count long, lang string"


@pytest.fixture(scope="session")
def made_up(spark):
    """Invented texts with exact and near copies, nulls, blanks, one very long text and extra columns."""
    draw = random.Random(3)
    words = [f"word{number}" for number in range(400)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 120))) for _ in range(60)]
    for text in texts[:25]:
        parts = text.split()
        parts[draw.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), text.replace(" ", "\t \n"), text.upper()]
    texts += [None, "", None, "", " \n ", "one", "One", "one two", "word1 " * 30000, "é ü ß 漢字"]
    rows = [(place * 7 % len(texts), text, "r", None, None, "xx") for place, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
