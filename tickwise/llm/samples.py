"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a label's rows that are ranked on their own before the best of all are chosen.
PARTS = 64


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents for each label value.

    Takes the documents with the smallest hashes of their ids, so that reruns
    agree. An id that several rows share counts once, with the first of its texts.
    Only the chosen ids, at most ``rows`` for each label value, are broadcast; the
    texts stay where they are read.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    parts = Window.partitionBy(label, F.pmod(order[0], F.lit(PARTS))).orderBy(*order)
    enough = 3 * rows // (2 * PARTS) + 50  # hashes spread evenly: a part holds far fewer of the smallest ones
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", label)
        .distinct()
        .withColumn("_place", F.row_number().over(parts))
        .where(F.col("_place") <= enough)  # so that a common label's rows do not meet in one task
        .withColumn("_place", F.row_number().over(Window.partitionBy(label).orderBy(*order)))
        .where(F.col("_place") <= rows)
        .drop("_place")
    )
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", label).agg(F.min("text").alias("text")).select("doc_id", "text", label)
