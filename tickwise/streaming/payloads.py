"""Quote API responses ingested continuously as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.sources.payloads import QUOTE_PAYLOAD_ROW_COLUMNS, quote_payload_rows
from tickwise.streaming.batches import read_batches, start_file_stream, write_batch

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def paths(warehouse: str) -> dict[str, str]:
    """Folders of the ingested rows and the checkpoint."""
    return {"raw": f"{warehouse}/raw/quote_payload_rows", "checkpoint": f"{warehouse}/_checkpoints/quote_payloads"}


def apply_payload_batch(spark: SparkSession, batch: DataFrame, batch_id: int, warehouse: str) -> None:
    """Parse the batch's payloads into raw quote rows and store them under the batch id.

    Payload ids already stored by earlier batches are skipped and repeated ones in
    the batch dropped, so a payload landed twice still contributes once; payloads
    without stocks add nothing.
    """
    p = paths(warehouse)
    rows = quote_payload_rows(batch.dropDuplicates(["payload_id"]))
    earlier = read_batches(spark, p["raw"], before=batch_id)
    if earlier is not None:
        rows = rows.join(earlier.select("payload_id").distinct(), "payload_id", "left_anti")
    write_batch(rows.select(*QUOTE_PAYLOAD_ROW_COLUMNS), p["raw"], batch_id)


def start_payload_stream(spark: SparkSession, landing: str, warehouse: str, available_now: bool = True):
    """Start or resume the ingest stream over the landing folder; returns the ``StreamingQuery``."""
    source = spark.readStream.schema(PAYLOAD_SCHEMA).parquet(landing)
    return start_file_stream(
        source, lambda df, bid: apply_payload_batch(spark, df, bid, warehouse), paths(warehouse)["checkpoint"], available_now
    )


def read_ingested(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """Every raw quote row ingested so far."""
    stored = read_batches(spark, paths(warehouse)["raw"])
    return None if stored is None else stored.select(*QUOTE_PAYLOAD_ROW_COLUMNS)
