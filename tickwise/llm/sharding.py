"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters all records over buckets that fit in memory, by a seeded
hash. The second gives each bucket a random order (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and deals the records out to the shards in turn. Built
from DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(documents: DataFrame, shards: int = 16, seed: int = 5, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All documents in random order, with ``shard`` and their place in it, ``slot`` (from 0, without gaps).

    Shards differ by at most one record. Input columns named ``shard`` or
    ``slot`` are replaced. Buckets hold about ``bucket_bytes`` of text; records
    that are equal in all columns fall into one bucket. Null and empty texts
    are records like all others.
    """
    documents = documents.drop("shard", "slot")
    total = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = -(-total // bucket_bytes) or 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int").alias("_bucket")

    # One row for each bucket; at 16 MB of text each, a 100 TB corpus has few enough to broadcast.
    sizes = documents.select(bucket).groupBy("_bucket").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")
    offsets = sizes.select("_bucket", before.alias("_offset"))

    record = F.struct(*(F.col(c) for c in documents.columns)).alias("_record")
    gathered = (
        documents.select(bucket, record)
        .repartition(buckets, "_bucket")
        .groupBy("_bucket")
        .agg(F.sort_array(F.collect_list("_record")).alias("_records"))
        .sortWithinPartitions("_bucket")  # the same order, and so the same shuffle, if a lost task runs again
    )
    dealt = gathered.join(F.broadcast(offsets), "_bucket").select("_offset", F.posexplode(F.shuffle("_records", F.lit(seed))).alias("_at", "_record"))
    place = F.col("_offset") + F.col("_at")
    return dealt.select("_record.*", (place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder for each shard; every bucket adds one file to each, in slot order."""
    shuffled.write.partitionBy("shard").mode("errorifexists").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``."""
    placed = shuffle_into_shards(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
