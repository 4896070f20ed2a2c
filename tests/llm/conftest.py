"""Small invented text tables for the text operators."""

import random

import pytest

WORDS = "river stone lamp gather window quiet seven orange paper travel under winter copper garden follow silver mountain letter".split()


def prose(seed, words):
    """Invented text for a test."""
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "s", "ing", "ed"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, copies, near copies, a very long text and a column that operators may want to use."""
    long = "\n".join(prose(i, 40) for i in range(900))
    base = prose(1, 120)
    texts = [None, "", "  \n ", "word", "WORD", base, base, base.upper(), base.replace("river", "lake", 1), long, long + " end",
             "same line that stands in many documents here\n" + prose(2, 60), "same line that stands in many documents here\n" + prose(3, 60),
             "same line that stands in many documents hare\n" + prose(4, 60), "x" * 70_000, "é" * 50 + " ñandú", "漢字" * 30, prose(5, 200)]
    rows = [(3 * i - 6, text, "en", [None, "b", "a"][i % 3], len(text or ""), i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int").repartition(3)
