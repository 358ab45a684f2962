"""Documents invented for the tests: prose, copies and odd rows."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the ing er on and st th ea or ti".split(), "de": "ein sch ung der ie ch ü au keit ge".split()}


def prose(seed, words, lang="en"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Texts with nulls, blanks, repeats, symbols, other scripts and one very long text."""
    long = prose(1, 40_000)
    return [
        None, "", " \n\t ", "...", "One", "one TWO three", prose(2, 300), prose(2, 300), prose(2, 299) + " changed",
        prose(3, 120, "de"), "日本語 の 文章 です", "a\x00b \x1f c\x0bd\x0ce f g", "<|endoftext|> end", "😀 smile 😀",
        long, long + " tail", *(prose(s, s % 90, "en" if s % 3 else "de") for s in range(10, 60)),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with extra columns whose names operators use themselves."""
    rows = [(i, t, ("de" if i % 3 == 0 else "en") if i % 5 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    extra = ", bits string, rank string, length string, body string, score string, items string, root string, task string"
    return spark.createDataFrame([(*r, *["x"] * 8) for r in rows], COLUMNS + extra).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
