"""Small tables that the tests make up, odd rows included."""

import random

import pytest

SYLLABLES = {"xa": "ka to mi ra ne so lu vi pe da".split(), "yb": "grum flix zorp wunk drib queg jast hov".split()}


def make_words(seed: int, n: int, lang: str = "xa") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts with copies, near copies, shared passages, NULLs, blanks and one very long text."""
    base = [" ".join(make_words(i, 60)) for i in range(12)]
    shared = " ".join(make_words(99, 20))
    near = base[0].split(" ")
    near[30] = "changed"
    texts = base + [base[1], base[1].replace(" ", "\n"), base[2] + "  ", " ".join(near), f"{base[3]} {shared} end",
                    f"start {shared} {base[4]}", f"{shared}\t{shared}", None, None, "", " \t\r\n", "é", "1 2 3 !!!",
                    "a\x00b   c d", "one two", " ".join(make_words(7, 30_000)), "  lead  double   triple ", "x <|endoftext|> y"]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base[1]), (None, "only here")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts beside columns that the operators use for their own results."""
    rows = [(i, t, "x", "y", 1, 2) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, shard string, size int, found int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
