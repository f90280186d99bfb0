"""Mix sources to target weights with Pareto order sampling.

Each source gets a target in words. A document is first taken as many whole
times as its source's target holds the source; what is left of the target is a
sample without replacement, ranked by random odds over inclusion odds. Built
from DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Texts of this many words or more have full weight; shorter ones are taken less often.
FULL_WORDS = 200
#: Rank ranges of each source; only the range that the target ends in is ranked one by one.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row of totals, ``source, source_size``, for each source.

    Sources in code-point order, null last, get the weights in turn and share
    the total size by them. A target stops at ``most`` times its source's size
    and the excess is shared among the others by weight: with sources in the
    order of size over weight, the first ones are full up to the point where a
    full source would get less than its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")  # one row for each source, not for each document
    weigh = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("_weight", weigh.cast("double")).withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    share = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    rows = rows.withColumns({"_share": share, "_turn": F.row_number().over(before.rowsBetween(Window.unboundedPreceding, 0))})
    open_turn = F.when(F.col("_limit") > F.col("_share") * F.col("_weight"), F.struct("_turn", "_share"))
    level = F.min(open_turn).over(everything)["_share"]  # of the first source that is not full
    target = F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return rows.select(*sizes.columns, target.alias("target"))


def _weight(size: Column) -> Column:
    return F.least(size, F.lit(FULL_WORDS))


def _allotted(size: Column, hashed: Column) -> tuple[Column, Column]:
    """Certain copies (``whole``) and rank in the sample (``place``, from 0 to 1; null if nothing is left to draw for)."""
    copies = F.col("plan.expected") + F.col("plan.tilt") * (_weight(size) - F.col("plan.mean"))
    copies = F.greatest(F.least(copies, F.lit(float(MOST_COPIES))), F.lit(0.0))
    odds = copies - F.floor(copies)
    chance = (F.pmod(hashed, F.lit(1 << 52)) + 0.5) / (1 << 52)
    # Random odds over inclusion odds, brought to 0..1 without changing their order.
    rank = F.try_divide(chance / (1 - chance), odds / (1 - odds))
    return F.floor(copies).cast("int").alias("whole"), (rank / (1 + rank)).alias("place")


def _small(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark a checkpointed table for broadcast if it has few rows; else Spark chooses the join."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def mix_sources(documents: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``size, source_size, target, copies`` to every document, replacing columns of these names.

    ``copies`` says how often the mix takes the document, 0 to 3; documents of
    size 0 count as not taken. Its expected value is the same for all documents
    of a source except for a tilt towards texts of up to ``FULL_WORDS`` words:
    the longer of two such texts is taken more often. The tilt is as steep as the
    limits 0 and 3 allow and leaves the source's words at its target.

    The random order comes from id and text, so reruns agree and rows may lack an
    id or share one. Rows equal in both have one rank; where the sample ends among
    them, it takes as many of them as it needs, spread evenly over the input. A
    source's sample ends at one rank, which comes from word totals of rank ranges
    and a look at the one range that the target ends in, so that no source is ever
    sorted as a whole.
    """
    of_row = F.xxhash64(F.lit(seed), "doc_id", "text")
    narrow = documents.select("source", word_count(F.col("text")).alias("size"), of_row.alias("hash")).checkpoint()
    weighed = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _weight(F.col("size"))).alias("weighed"))
    same_source = F.col("source").eqNullSafe(F.col("plan.source"))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    tilt = F.least(expected, MOST_COPIES - expected) / FULL_WORDS
    mean = F.coalesce(F.try_divide("weighed", "source_size"), F.lit(0.0))
    parts = ["source", "source_size", "target", expected.alias("expected"), tilt.alias("tilt"), mean.alias("mean")]
    plan = source_targets(weighed).select(F.struct(*parts).alias("plan")).checkpoint()

    drawn = narrow.where("size > 0").join(_small(plan), same_source)
    drawn = drawn.select("source", "size", "plan.target", *_allotted(F.col("size"), F.col("hash")))
    drawn = drawn.withColumn("range", F.floor(F.col("place") * RANGES))
    words = drawn.groupBy("source", "target", "range").agg(F.sum("size").alias("all"), F.sum(F.col("size") * F.col("whole")).alias("certain"))
    source = Window.partitionBy("source")  # at most RANGES + 1 rows for each source
    words = words.withColumn("rest", F.col("target") - F.sum("certain").over(source)).where(F.col("range").isNotNull())
    words = words.withColumn("before", F.sum("all").over(source.orderBy("range")) - F.col("all"))
    last = words.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("all") >= F.col("rest")))
    last = last.select(F.struct("source", "range", "rest", "before").alias("plan")).checkpoint()
    ranks = drawn.join(_small(last), same_source & (F.col("range") == F.col("plan.range"))).groupBy("source", "plan", "place").agg(F.sum("size").alias("all"), F.count("*").alias("rows"))
    missing = F.col("plan.rest") - F.col("plan.before") - F.sum("all").over(source.orderBy("place")) + F.col("all")
    ends = ranks.withColumn("missing", missing).where((F.col("missing") > 0) & (F.col("missing") <= F.col("all")))
    share = F.round(F.col("missing") / F.col("all") * F.col("rows")) / F.col("rows")
    ends = ends.select(F.col("source").alias("of"), "place", share.alias("share"))
    plan = plan.join(ends, F.col("plan.source").eqNullSafe(F.col("of")), "left").select(F.struct("plan.*", F.col("place").alias("end"), "share").alias("plan"))

    # The golden ratio's multiples fall evenly between 0 and 1, whichever rows of a partition are equal.
    turn = F.pmod(F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) * 0.6180339887498949, F.lit(1.0))
    kept = [F.col(f"document.{c}") for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    packed = documents.select(F.struct(*documents.columns).alias("document"), "source", word_count(F.col("text")).alias("size"), of_row.alias("hash"), turn.alias("turn"))
    whole, place = _allotted(F.col("size"), F.col("hash"))
    mixed = packed.join(_small(plan.checkpoint()), same_source).select("document", "size", "turn", "plan", whole, place)
    sampled = (F.col("place") < F.col("plan.end")) | ((F.col("place") == F.col("plan.end")) & (F.col("turn") < F.col("plan.share")))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("int")).otherwise(0)
    return mixed.select(*kept, "size", "plan.source_size", "plan.target", copies.alias("copies"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
