"""Word collocations of each language by dynamic itemset counting.

The corpus is stored once as numbered words, dealt out to shards. The shards are
then scanned in turn, again and again. Words are counted from the first scan on; a
longer phrase joins in as soon as both phrases that it has with one word less have
been seen often enough so far, and leaves after it has met every shard once. Pairs
thus start while words are still being counted, triples while pairs are, and the
count of every frequent phrase is exact.

Which phrases are frequent so far is told to the tasks by a filter of fixed size.
It may let further phrases be counted, never fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.text_arrays import LOWER, byte_set, mix, prefix_sums, span_hashes, word_spans
from tickwise.plans.workspace import new_warehouse

LONGEST, LEAST, SHARDS = 4, 30, 2
#: Words of one stored row, and bytes of text that are numbered at once.
ROW_WORDS, RUN_BYTES = 1 << 19, 1 << 20
#: Most bits of the filter of frequent phrases; a small corpus gets one for every second word.
FILTER_BITS = 1 << 28

_BREAK = byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_WORD = ~(_BREAK | byte_set((0x20, 0x20), (0x09, 0x09)))
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
_STORED = "lang string, place long, size int, carried int, new int, words binary, names array<long>, spelled array<string>, shard int"


def _runs(data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that end between words."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data):
            outside = np.flatnonzero(~_WORD[data[end : end + size]])
            if len(outside):
                end += int(outside[0])
                break
            end += size
        yield start, min(end, len(data))
        start = end


def _numbered(data: np.ndarray, salt: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some text as numbers, with 0 between pieces; then each word's number, start and end."""
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), _WORD)
    names = mix(span_hashes(prefix_sums(data), starts, ends) ^ salt) | np.uint64(1)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    new = np.diff(breaks[np.concatenate([starts, [len(data)]])], prepend=0) > 0  # a break before the word, or after the last
    line = np.zeros(len(names) + np.count_nonzero(new), np.uint64)
    line[np.arange(len(names)) + np.cumsum(new[:-1])] = names
    return line, names, starts, ends


def _store(row_words: int, run_bytes: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into rows of numbered words of one language, each with the spelling of its words."""

    def rows(lang: str, texts: pa.Array) -> Iterator[tuple]:
        data = LOWER[np.frombuffer(b"\n".join(t.as_buffer() for t in texts), np.uint8)]
        salt = mix(np.frombuffer(lang.encode().ljust(-(-len(lang.encode()) // 8) * 8 + 8, b"\0"), np.uint64)).sum(dtype=np.uint64)
        held, spelled, new, carried = [], {0: ""}, 0, np.zeros(0, np.uint64)
        for a, b in _runs(data, run_bytes):
            line, names, starts, ends = _numbered(data[a:b], salt)
            held.append(line)
            new += len(names)
            distinct, first = np.unique(names, return_index=True)
            raw = data[a:b].tobytes()
            for name, i in zip(distinct.tolist(), first.tolist(), strict=True):
                if name not in spelled:
                    spelled[name] = raw[starts[i] : ends[i]].decode()
            if new >= row_words or b == len(data):
                words = np.concatenate([carried, *held])
                distinct, codes = np.unique(words, return_inverse=True)
                codes = codes.astype(np.min_scalar_type(len(distinct)))
                yield lang, len(words), len(carried), new, codes.tobytes(), distinct.view(np.int64), [spelled[w] for w in distinct.tolist()]
                held, new, carried = [], 0, words[1 - LONGEST :]
                spelled = {0: ""} | {w: spelled[w] for w in carried.tolist()}

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        for batch in batches:
            langs = pc.fill_null(batch.column("lang"), "und")
            for lang in langs.unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(langs, lang)).drop_null().cast(pa.large_binary())
                for row in rows(lang, texts):
                    place += 1
                    kinds = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int32())
                    columns = [pa.array([x], kind) for x, kind in zip((row[0], place, *row[1:], ((place >> 32) + place) % shards), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "size", "carried", "new", "words", "names", "spelled", "shard"])

    return store


_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def next_key(words: np.ndarray, keys: np.ndarray | None = None) -> np.ndarray:
    """Keys of phrases that go on with one more word; equal to Spark's ``xxhash64`` of all their words."""
    h = (np.uint64(42) if keys is None else keys) + _P5 + np.uint64(8)
    h = _turn(h ^ _turn(words * _P2, 31) * _P1, 27) * _P1 + _P4
    h = (h ^ h >> np.uint64(33)) * _P2
    h = (h ^ h >> np.uint64(29)) * _P3
    return h ^ h >> np.uint64(32)


def _places(keys: Column, bits: int) -> Column:
    """Two places of the filter for each key."""
    return F.array(keys.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(keys, 32).bitwiseAND(F.lit(bits - 1)))


def _filter(frequent: DataFrame, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits that holds every ``key`` of a table."""
    place = frequent.select(F.explode(_places(F.col("key"), bits)).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = place.groupBy(F.shiftrightunsigned("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    held = np.zeros(bits // 64, np.uint64)
    held[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return held


def _holds(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mask, found = np.uint64(len(held) * 64 - 1), np.ones(len(keys), bool)
    for place in (keys & mask, keys >> np.uint64(32) & mask):
        found &= (held[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Row number and words of each stored row; then, for each length, the keys of all phrases and which of them to count.

    Not counted are those that cross the end of a piece or end in the row before.
    """
    for i in range(len(batch)):
        size, carried, codes = (batch.column(c)[i] for c in ("size", "carried", "words"))
        names = batch.column("names")[i].values.to_numpy().view(np.uint64)
        line = names[np.frombuffer(codes.as_buffer(), f"u{len(codes.as_buffer()) // max(1, size.as_py())}")] if size.as_py() else np.zeros(0, np.uint64)
        found, keys, whole = [], None, np.ones(len(line) + 1, bool)
        for length in range(1, min(LONGEST, len(line)) + 1):
            whole = whole[:-1] & (line[length - 1 :] != 0)
            keys = next_key(line[length - 1 :], None if keys is None else keys[:-1])
            found.append((keys, whole & (np.arange(len(keys)) + length > carried.as_py())))
        yield i, line, found


def _count(words_too: bool, now, before) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases that the filter ``now`` activates and that were not active a whole cycle ago."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, lengths in _phrases(batch):
                chosen = [keys[new] for keys, new in lengths[:1] if words_too]
                for (shorter, _), (keys, new) in zip(lengths, lengths[1:] if now else [], strict=False):
                    active = _holds(now.value, shorter)
                    new = new & active[:-1] & active[1:]
                    if before:
                        done = _holds(before.value, shorter)
                        new &= ~(done[:-1] & done[1:])
                    chosen.append(keys[new])
                for keys in chosen:
                    distinct, n = np.unique(keys, return_counts=True)
                    place = pa.repeat(batch.column("place")[i], len(n))
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n), place], ["key", "n", "place"])

    return count


def _name(places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Language and words of phrases, each from the one row that a filter of keys with places holds for it."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, line, lengths in _phrases(batch):
                place = np.array([batch.column("place")[i].as_py()], np.uint64)
                for length, (keys, new) in enumerate(lengths[1:], 2):
                    at = np.flatnonzero(new & _holds(places.value, next_key(place, next_key(keys))))
                    distinct, first = np.unique(keys[at], return_index=True)
                    at = at[first]
                    words = [pa.array(line[at + k].view(np.int64)) if k < length else pa.nulls(len(at), pa.int64()) for k in range(LONGEST)]
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.repeat(batch.column("lang")[i], len(at)), *words], ["key", "lang", *_WORDS])

    return name


def frequent_phrases(stored: DataFrame, folder: str, least: int = LEAST, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """Exact counts ``key, n`` of all words and phrases that occur ``least`` times or more, and ``key, lang, w1 .. w4`` of the phrases.

    The counts so far are kept in ``folder`` after each scan, without those that
    met every shard and stayed rare.
    """
    spark = stored.sparkSession
    total = stored.agg(F.sum("new")).first()[0] or 0
    bits = min(filter_bits, 1 << max(16, (total // 2).bit_length()))
    filters, counts = [], None
    for step in range(LONGEST * shards):
        now = filters[-1] if filters else None
        before = filters[step - shards - 1] if step > shards else None
        if before and np.array_equal(now.value, before.value):
            break  # no phrase is active any more
        scan = stored.where(F.col("shard") == step % shards).select("place", "size", "carried", "words", "names")
        found = scan.mapInArrow(_count(step < shards, now, before), "key long, n long, place long").withColumn("since", F.lit(step))
        found = found if counts is None else found.union(counts)
        found = found.groupBy("key").agg(F.sum("n").alias("n"), F.min("place").alias("place"), F.min("since").alias("since"))
        found.where((F.col("n") >= least) | (F.col("since") > step + 1 - shards)).write.parquet(f"{folder}/{step}")
        counts = spark.read.schema("key long, n long, place long, since int").parquet(f"{folder}/{step}")
        filters.append(spark.sparkContext.broadcast(_filter(counts.where(F.col("n") >= least), bits)))
    frequent = counts.where(F.col("n") >= least)
    filters.append(spark.sparkContext.broadcast(_filter(frequent.select(F.xxhash64("key", "place").alias("key")), bits)))
    named = stored.select("lang", "place", "size", "carried", "words", "names").mapInArrow(_name(filters[-1]), f"key long, lang string, {', '.join(f'{w} long' for w in _WORDS)}")
    named = named.distinct().join(frequent.select("key"), "key", "left_semi").checkpoint()
    for held in filters:
        held.destroy()
    return frequent.select("key", "n"), named


def _parts(words: Column, size: Column) -> Column:
    """``cut, left, right``: keys of both parts of a phrase cut after each of its words but the last."""
    return F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("cut"), F.xxhash64(F.slice(words, 1, k)).alias("left"), F.xxhash64(F.slice(words, k + 1, size - k)).alias("right")))


def score_phrases(frequent: DataFrame, named: DataFrame, cover: int = 80) -> DataFrame:
    """``lang, words, a, l, r, score`` of the phrases that no longer phrase stands for.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts at the cut with
    the lowest score, ``floor(2000000 * a / (l + r))``. A phrase goes if a longer
    frequent one holds it and has ``cover`` percent of its count.
    """
    words = F.array_compact(F.array(*_WORDS))
    phrases = named.join(frequent, "key").select("lang", "key", words.alias("words"), F.col("n").alias("a")).withColumn("size", F.size("words"))
    cuts = phrases.select("lang", "key", "words", "a", F.explode(_parts(F.col("words"), F.col("size"))).alias("c"))
    left = frequent.select(F.col("key").alias("_left"), F.col("n").alias("l"))
    right = frequent.select(F.col("key").alias("_right"), F.col("n").alias("r"))
    cuts = cuts.join(left, F.col("c.left") == F.col("_left")).join(right, F.col("c.right") == F.col("_right"))
    score = F.expr("cast(cast(2000000 as decimal(18,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)")
    scored = cuts.groupBy("lang", "key", "words", "a").agg(F.min(F.struct(score.alias("score"), F.col("c.cut").alias("cut"), "l", "r")).alias("best"))

    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.xxhash64(F.slice("words", i, n))))
    )
    longer = phrases.where("size > 2").select(F.explode(inner).alias("_held"), "a").groupBy("_held").agg(F.max("a").alias("_longer"))
    covered = F.expr(f"cast(100 as decimal(18,0)) * _longer >= cast({cover} as decimal(18,0)) * a")
    apart = scored.join(longer, F.col("key") == F.col("_held"), "left").where(F.col("_longer").isNull() | ~covered)
    return apart.select("lang", "words", "a", "best.l", "best.r", "best.score")


def mine_collocations(documents: DataFrame, folder: str, most: int = 2000, least: int = LEAST, row_words: int = ROW_WORDS, run_bytes: int = RUN_BYTES, shards: int = SHARDS) -> DataFrame:
    """Each language's ``most`` best phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split into pieces at ``.,;:!?`` and line breaks, and those into words
    at blanks and tabs; ``A-Z`` count as lower case. Documents without a language
    form ``und``; null texts hold no words. ``n`` is the language's number of words.
    Equal scores are ordered by count, then by the phrase's bytes. The numbered
    corpus and the counts are kept in ``folder``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    texts.mapInArrow(_store(row_words, run_bytes, shards), _STORED).write.partitionBy("shard").parquet(f"{folder}/words")
    stored = spark.read.schema(_STORED).parquet(f"{folder}/words")
    frequent, named = frequent_phrases(stored, f"{folder}/counts", least, shards)
    total = stored.groupBy("lang").agg(F.sum("new").alias("n"))
    order = [F.desc("score"), F.desc("a")]
    best = score_phrases(frequent, named).withColumn("_place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_place") <= most).checkpoint()

    needed = best.select(F.explode("words").alias("name")).distinct()
    spelled = stored.select(F.explode(F.arrays_zip("names", "spelled")).alias("s")).select("s.names", "s.spelled")
    spelled = spelled.join(needed, F.col("names") == F.col("name"), "left_semi").groupBy("names").agg(F.min("spelled").alias("spelled"))
    placed = best.select("*", F.posexplode("words").alias("at", "names")).join(spelled, "names")
    named = placed.groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "spelled"))).alias("s"))
    named = named.withColumn("phrase", F.array_join("s.spelled", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    ranked = named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most).join(total, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language: ``lang, rank, phrase, a, l, r, n, score``."""
    return mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_warehouse(spark, "numbered-words"))
