"""The whole-history reports, refreshed after every load at a cost that follows the load.

A refresh reads the new loads and the totals that the refresh before left, never the
history. Everything it writes lies in a folder of its own number; the state, written
last, makes it count. A refresh that was stopped is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.times import parse_trade_date
from tickwise.operators.quotes import HISTORY_COLUMNS, quote_history_backfill, replay_runs, run_schedule
from tickwise.operators.running_totals import CARRIED, date_totals, group_totals, merge_totals, reports_from_totals, summaries_by_load, summary_columns, summary_from_dates
from tickwise.sinks import read_table_or_none, replace_table
from tickwise.sources.files import list_subfolders, path_exists

_NOTHING = dict.fromkeys(CARRIED, 0) | {"last_day": None, "newest": None, "mark": None}


def _write(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def refresh_history_reports(spark: SparkSession, loads: DataFrame, warehouse: str) -> DataFrame:
    """Take in whole ``loads`` of raw quotes, all newer than those before, and return the summaries of all loads so far.

    Each load extends the history as its daily run does. The summary after every load
    is kept, and the turnover, volume, volatility and gainers-and-losers reports are
    rebuilt from totals of the symbol-name groups.
    """
    root = f"{warehouse}/history_reports"
    done = [int(x) for x in list_subfolders(spark, root) if path_exists(spark, f"{root}/{x}/state/_SUCCESS")]
    last, path = max(done, default=0), f"{root}/{max(done, default=0) + 1}"
    before = spark.read.parquet(f"{root}/{last}/state").first().asDict() if done else _NOTHING

    runs = run_schedule(loads).withColumn("_run_td", F.greatest("_run_td", F.lit(before["newest"]).cast("date"))).checkpoint()
    mark = F.lit(before["mark"]).cast("timestamp_ntz")
    appended = _write(replay_runs(loads, runs, mark).select(*HISTORY_COLUMNS), f"{path}/history")
    new = group_totals(appended)
    earlier = spark.read.schema(new.schema).parquet(f"{root}/{last}/totals") if done else new.limit(0)
    totals = _write(merge_totals(earlier, new).select(*new.columns), f"{path}/totals")
    for name, report in reports_from_totals(totals).items():
        _write(report, f"{path}/reports/{name}")
    sums = _write(summaries_by_load(runs.select(F.col("_run").alias("loaded_at")), appended, earlier, before), f"{path}/loads")

    ends = appended.agg(F.max("trade_date").alias("last_day"), F.max("as_of_date").alias("mark")).first()
    newest = sums.orderBy(F.desc("loaded_at")).select(*CARRIED).first()
    if newest is not None:
        before = before | newest.asDict()
    day, stamp = ends.last_day or before["last_day"], ends["mark"] or before["mark"]
    state = spark.range(1).select(
        *(F.lit(before[c]).alias(c) for c in CARRIED),
        F.lit(day).cast("date").alias("last_day"),
        F.greatest(runs.select(F.max("_run_td")).scalar(), F.lit(before["newest"]).cast("date")).alias("newest"),
        F.lit(stamp).cast("timestamp_ntz").alias("mark"),
    )
    _write(state, f"{path}/state")
    every = spark.read.schema(sums.schema).parquet(*(f"{root}/{k}/loads" for k in [*done, last + 1]))
    return every.select("loaded_at", "appended_rows", *summary_columns())


def refresh_history_summary(spark: SparkSession, raw_quotes: DataFrame, warehouse: str) -> DataFrame:
    """The market summary over the whole history, with an approximate number of symbols.

    Totals and a sketch of the symbols are stored for each trade date. A refresh
    computes only the dates that loads since the last one have rows of, so late loads
    and corrections count too. A refresh without new loads gives the same summary.
    """
    path = f"{warehouse}/history_dates"
    stored = read_table_or_none(spark, path)
    last = None if stored is None else stored.agg(F.max("loaded_at")).first()[0]
    if last is None:
        totals = date_totals(quote_history_backfill(raw_quotes))
    else:
        day = parse_trade_date(F.col("trade_date"))
        loaded = raw_quotes.where(F.col("loaded_at") >= F.lit(last)).select(day.alias("day")).where("day is not null").distinct()
        days = [r.day for r in loaded.collect()]  # at most one for each day of the calendar
        rows = raw_quotes.where(F.col("trade_date").isin([d.isoformat() for d in days]))
        totals = stored.where(~F.col("trade_date").isin(days)).unionByName(date_totals(quote_history_backfill(rows)))
    replace_table(totals.repartition(1), path)  # one small row for each date
    return summary_from_dates(spark.read.schema(totals.schema).parquet(path))
