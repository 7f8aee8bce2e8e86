"""Streaming ingest of landed quote lines into the bar and return tables.

Lines are read as a Structured Streaming source with a declared schema. Each
micro-batch (``foreachBatch``) is handled as a small batch job:

1. malformed lines are written to ``quarantine/batch=<id>`` (overwritten on a
   replay, so a retried batch leaves one copy);
2. the batch's winning line per (ticker, dt) is chosen exactly as in the batch
   ingest and merged into the bucketed bar table: per key the line of the
   latest download wins, whichever side it is on, so a file that lands late
   never overwrites a newer download and replaying a batch is a no-op;
3. optionally, trailing returns of the touched ticker buckets are recomputed
   from their full merged histories and written back by partition, which
   revises a return whenever its bar or its predecessor changed.

Progress is tracked in the checkpoint location, so a stopped query restarts
from the first unfinished batch without losing or repeating files, and the
final tables equal the batch ingest of all lines, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.series import with_returns
from tickwise.schemas import BAR_VALUES, QUOTE_LINES
from tickwise.sources import bar_table as B
from tickwise.sources import quotes as Q


def read_quote_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of quote lines from parquet files landing under ``source``.

    A micro-batch takes all files that have landed, or at most ``files_per_batch``.
    Each merge rewrites the buckets it touches, so few large batches cost less than many small ones.
    """
    stream = spark.readStream.schema(QUOTE_LINES)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", int(files_per_batch))
    return stream.parquet(source)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, bars_path: str, quarantine_path: str,
                returns_path: str | None = None, buckets: int = B.NARROW_BUCKETS) -> None:
    """Apply one micro-batch of quote lines to the bar (and return) tables."""
    Q.quarantine_bad_quote_lines(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    incoming = Q.latest_quote_bars(batch, keep_order=True)
    merged = B.merge_into(spark, bars_path, incoming, B.newest, buckets)
    if returns_path is not None:
        closes = merged.select("bucket", "ticker", "dt", "close").repartition("bucket")  # one file per bucket
        r = with_returns(closes, trailing="ret", forward=None, keys=("bucket", "ticker")).select("ticker", "dt", "ret", "bucket")
        (
            r.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(returns_path)
        )


def start_quote_stream(
    spark: SparkSession,
    lines: DataFrame,
    bars_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    returns_path: str | None = None,
    available_now: bool = True,
    buckets: int = B.NARROW_BUCKETS,
) -> StreamingQuery:
    """Start the ingest query; ``available_now`` drains what has landed, then stops."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, bars_path, quarantine_path, returns_path, buckets)

    w = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """The streamed bar table in the batch ingest's columns."""
    return spark.read.parquet(bars_path).select("ticker", "dt", *BAR_VALUES, "fetch_id")


def stream_returns(spark: SparkSession, returns_path: str) -> DataFrame:
    return spark.read.parquet(returns_path).select("ticker", "dt", "ret")
