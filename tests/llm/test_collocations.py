"""Collocations against plain counting on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, most: int, least: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    found = set()
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            score, _, left, right = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in count.items() if len(p) == 1)
        found |= {(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])}
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    stock = ["New York", "new york city", "one of the", "é ü", "日本 語", "a", "b", "c.", "d,", "e\n", "f\t", "G", "in spite of all", "!?", "x-y"]
    rows = [(" ".join(rng.choices(stock, [9, 5, 5, 3, 3, *[2] * 7, 5, 1, 1], k=rng.choice([2, 30, 200]))), rng.choice(["aa", "bb", None])) for _ in range(150)]
    return rows + [(None, "aa"), ("", "aa"), (" \t.", None), ("late rare pair " * 40, "aa"), ("only here", "cc")] + rows[:5] * 3


@pytest.mark.parametrize("row_words, run_bytes, shards", [(1 << 20, 1 << 20, 4), (300, 50, 3), (40, 7, 5)])
def test_equals_plain_counting(spark, texts, tmp_path, row_words, run_bytes, shards):
    table = spark.createDataFrame([(t, lang, 1, 2) for t, lang in texts], "text string, lang string, n int, shard int").repartition(3)
    found = collocations.mine_collocations(table, f"{tmp_path}/words", most=60, least=30, row_words=row_words, run_bytes=run_bytes, shards=shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == plain_collocations(texts, 60, 30)


def test_no_documents(spark, no_docs, tmp_path):
    assert collocations.mine_collocations(no_docs, f"{tmp_path}/words").count() == 0


def test_keys_equal_those_of_spark(spark):
    words = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, (50, 3))
    table = spark.createDataFrame(words.tolist(), "a long, b long, c long")
    keys = collocations.next_key(words[:, 0].view(np.uint64))
    for k in (1, 2):
        keys = collocations.next_key(words[:, k].copy().view(np.uint64), keys)
    both = table.select(F.xxhash64("a", "b", "c"), F.xxhash64(F.array("a", "b", "c"))).collect()
    assert [r[0] for r in both] == [r[1] for r in both] == keys.view(np.int64).tolist()
