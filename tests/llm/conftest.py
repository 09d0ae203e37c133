import random

import pytest

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti"]


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents with nulls, empty, repeated and long texts, near copies and a clashing column."""
    base = prose(1, 120)
    texts = [base, base, base.replace(" ", "\n", 3), base + " " + prose(2, 3), prose(3, 60), prose(4, 6000), "", None,
             "one", "one two", " \t\n", prose(5, 40) + "\n" + prose(5, 40), "1 2 3 ... \u00e9\u00e8 \u4e2d\u6587", base + " " + prose(6, 40)]
    rows = [(i, t, "xx", "here", float(i)) for i, t in enumerate(texts)]
    rows += [(None, base, None, None, None), (None, None, None, None, None), (4, texts[4], "xx", "here", 4.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words double")
