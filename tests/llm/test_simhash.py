"""SimHash fingerprints and their links against plain versions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tickwise.llm import simhash

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id that steps of at most three bits reach, by id."""
    found, left = {}, sorted(prints)
    while left:
        todo, least = [left[0]], left[0]
        left = left[1:]
        while todo:
            at = todo.pop()
            found[at] = least
            near = [i for i in left if (prints[i] ^ prints[at]).bit_count() <= 3]
            left = [i for i in left if i not in set(near)]
            todo += near
    return found


def test_registered_columns_equal_a_plain_version(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    least = plain_components(prints)
    found = simhash.document_fingerprints(spark, str(tmp_path))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert {tuple(r) for r in found.collect()} == {(i, f"{p:016x}", least[i]) for i, p in prints.items()}


def test_long_texts_are_read_in_runs():
    rng = random.Random(2)
    for n in (1, 2, 3, 4, 90):
        text = " \n".join(rng.choice(["a", "Bc", "é" * 30, "def"]) for _ in range(n))
        assert simhash.fingerprint(text.encode(), 7) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [simhash.CROWD, 4])
def test_links_connect_all_close_fingerprints(spark, crowd):
    rng = random.Random(3)
    prints = {0: 0, 1: (1 << 64) - 1}
    for _ in range(30):
        centre = rng.getrandbits(64)
        for _ in range(12):  # some meet directly, some only through others, some not at all
            prints[len(prints)] = centre
            for bit in rng.sample(range(64), rng.randrange(4)):
                centre ^= 1 << bit
    signed = [(i, p - (p >> 63 << 64)) for i, p in prints.items()]
    table = spark.createDataFrame(signed, "id long, fingerprint long")
    distinct = table.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    links = simhash.fingerprint_links(distinct, crowd).collect()
    linked = {p: {p} for _, p in signed}
    for a, b in links:
        both = linked[a] | linked[b]
        for p in both:
            linked[p] = both
    names = dict(reversed([(p, i) for i, p in signed]))
    assert {i: min(names[x] for x in linked[p]) for i, p in signed} == plain_components(prints)


def test_odd_tables(spark, no_docs):
    assert simhash.simhash_components(no_docs).count() == 0
    odd = spark.createDataFrame([(None, "one two three"), (4, "one two three"), (4, "one two three"), (None, None), (None, " ")], "doc_id long, text string")
    found = sorted((tuple(r)[0] or 0, tuple(r)[2] or 0) for r in simhash.simhash_components(odd).collect())
    assert found == [(0, 0), (0, 0), (0, 4), (4, 4), (4, 4)]
