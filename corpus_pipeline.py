"""Prepare a training corpus: detect languages, drop near duplicates and benchmark text, mix sources, shard.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables, and returns documents; the last adds their shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.columns import free_name
from tickwise.llm.decontamination import with_benchmark_hits
from tickwise.llm.language import UNKNOWN, has_letter, predict_language, train_language_model
from tickwise.llm.mixing import mix_sources
from tickwise.llm.near_duplicates import near_duplicate_components
from tickwise.llm.sharding import shuffle_into_shards
from tickwise.plans.workspace import new_warehouse


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and, if there are languages to choose from, texts in which none stands out."""
    model = train_language_model(docs)
    if len(model.languages) < 2:
        return docs.where(has_letter(F.col("text")))
    name = free_name(docs, "_found")
    found = docs.withColumn(name, predict_language(F.col("text"), model))
    least = 1.1 / len(model.languages)  # a guess among all languages has a score of 1 / their number
    return found.where((F.col(f"{name}.lang_pred") != UNKNOWN) & (F.col(f"{name}.score") >= least)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component, the one with the smallest id.

    Rows may share an id or have none, so each is stored with a number of its own first.
    """
    path = new_warehouse(spark, "numbered")
    row = free_name(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    found = near_duplicate_components(numbered.select(place.alias("doc_id"), "text"))
    copies = found.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias(row))
    return numbered.join(copies, row, "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    packed = docs.select("text", F.struct("*").alias("_document"))  # keeps columns named like the search's results
    found = with_benchmark_hits(packed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select("_document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of the corpus."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("_document"))  # keeps columns named like the mix's results
    taken = mix_sources(packed).where("copies > 0")
    return taken.select("_document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 shards; adds ``shard`` and ``slot``."""
    return shuffle_into_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored and read again by the next stage."""
    folder = new_warehouse(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
