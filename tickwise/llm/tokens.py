"""Exact token counts of whole texts, however long.

A text longer than one chunk is encoded in overlapping chunks. Two neighbours
are spliced where both begin a word at the same character: from there on the
encoder only looks forward, so the later chunk continues exactly as the whole
text would. If an overlap has no such place, it is widened and tried again.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 15
OVERLAP = 256
#: Characters at a chunk's end that may still change with what follows; longer than any special string.
MARGIN = 64


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _encode(tokenizer, text: str, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every token of ``text[first:last]`` within the text, and which tokens begin a word."""
    encoding = tokenizer.encode(text[first:last], add_special_tokens=False)
    starts = np.array([s for s, _ in encoding.offsets], np.int64) + first
    words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
    return starts, np.diff(words, prepend=-2) != 0


def count_tokens(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text, encoding at most about ``chunk`` characters at once."""
    first, last, done, total = 0, min(chunk, len(text)), 0, 0
    tokens, begins = _encode(tokenizer, text, first, last)
    while last < len(text):
        common, shared = np.zeros(0, np.int64), overlap
        while not len(common) and last - shared > done:
            start, end = last - shared, min(last - shared + chunk, len(text))
            if end > last:
                later, later_begins = _encode(tokenizer, text, start, end)
                common = np.intersect1d(tokens[begins & (tokens < last - MARGIN) & (tokens > done)], later[later_begins])
            shared *= 2
        if len(common):
            splice = int(common[-1])
            total += int(np.count_nonzero((tokens >= done) & (tokens < splice)))
            done, last, tokens, begins = splice, end, later, later_begins
        else:  # one run without a word's beginning: encode it together with what follows
            last = min(last + max(chunk, last - done), len(text))
            tokens, begins = _encode(tokenizer, text, done, last)
    return total + int(np.count_nonzero(tokens >= done))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each whole text by the vocabulary file, without added special tokens; null counts as empty.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library that every
    executor can open under this path. The operator suits vocabularies whose
    words depend only on the text from their beginning on, as all that split
    texts with one pattern do.
    """

    def count(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(tokenizer_file)
        distinct = texts.dictionary_encode()  # copies are encoded once
        whole = distinct.dictionary.to_pylist()
        out = np.zeros(len(whole) + 1, np.int64)
        short: list[int] = []
        held = 0
        for i, text in enumerate(whole):
            if len(text) > CHUNK:
                out[i] = count_tokens(tokenizer, text)
            else:
                short.append(i)
                held += len(text)
            if short and (held > 1 << 19 or i == len(whole) - 1):
                out[short] = [len(e) for e in tokenizer.encode_batch([whole[k] for k in short], add_special_tokens=False)]
                short, held = [], 0
        return pa.array(out[distinct.indices.fill_null(len(whole)).to_numpy(zero_copy_only=False)])

    return F.arrow_udf(count, "long")(text)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed ``limit``: ``doc_id, n_bytes, n_tokens, over_limit``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
