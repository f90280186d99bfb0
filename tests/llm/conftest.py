"""Small made-up documents with odd rows: nulls, blanks, copies, long texts and clashing column names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard int, items int"
WORDS = {"aa": "the with and from this that would there about which".split(), "bb": "der die und mit nicht eine einer werden auch nach".split()}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "er", str(rng.randrange(99))]) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(4)
    texts = [(sentence(rng, lang, rng.choice([3, 40, 150])), lang) for lang in ("aa", "bb") for _ in range(60)]
    passage = sentence(rng, "aa", 90)  # long enough to be a repeated passage
    texts += [(sentence(rng, "aa", 60) + " " + passage + " " + sentence(rng, "aa", 60), "aa") for _ in range(8)]
    base = sentence(rng, "bb", 200).split()
    for k in range(12):  # near copies with a few words changed
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
        texts.append((" ".join(copy), "bb"))
    texts += [(None, None), ("", "aa"), (" \t\n", None), ("!!! 123", "bb"), ("Ünï çødé 日本語", None), ("ab" * 3000, "aa")]
    texts += [(sentence(rng, "aa", 9000), "aa")] + [texts[5]] * 20
    return [(i, t, lang, (None, "a", "b", "Z")[i % 4] if i % 3 else "a", "clash", 7, 7) for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
