"""Stream sinks and the runner used by the streaming jobs.

* Append-only results go to the Parquet file sink, whose commit log gives
  exactly-once files across restarts.
* Results that change (running totals) are written as an
  idempotent changelog: each micro-batch overwrites its own ``batch_id``
  folder, so a retried batch replaces itself, and readers take the latest
  version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MICRO_BATCH_INTERVAL = "5 seconds"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_append(stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = False,
                 interval: str = MICRO_BATCH_INTERVAL, partition_by: list[str] | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet table with exactly-once output."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start(sink_dir)


def start_console(stream: DataFrame, num_rows: int = 10, interval: str = MICRO_BATCH_INTERVAL,
                  name: str | None = None) -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch, untruncated, until stopped."""
    writer = (stream.writeStream.format("console").outputMode("append")
              .option("numRows", int(num_rows)).option("truncate", "false"))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(processingTime=interval).start()


def start_changelog(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = False,
                    interval: str = MICRO_BATCH_INTERVAL, name: str | None = None,
                    preview_rows: int = 0) -> StreamingQuery:
    """Write every micro-batch's updated rows to ``table_dir/batch_id=<id>``.

    The stream runs in update mode. A batch that is retried after a failure
    overwrites its own folder, so the changelog holds each batch once. The
    first ``preview_rows`` rows of each batch are printed, untruncated.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_dir}/batch_id={int(batch_id)}"
        batch.write.mode("overwrite").parquet(path)
        if preview_rows:
            batch.sparkSession.read.schema(batch.schema).parquet(path).show(preview_rows, truncate=False)

    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def latest_per_key(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in a changelog table."""
    log = spark.read.parquet(table_dir)
    rest = [c for c in log.columns if c not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_new")).select(*keys, "_new.*")


def run_until_idle(query: StreamingQuery) -> None:
    """Let a query with timed micro-batches catch up with its source, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
