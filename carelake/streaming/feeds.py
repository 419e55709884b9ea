"""Streaming readers and the micro-batch runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.versions import count_files, is_folder
from carelake.schema import RAW_SCHEMAS


#: Batches that a feed's files are dealt over. Each batch looks at what came before it, so
#: that a fixed number keeps this work in proportion to the feed, however many files it has.
BATCHES = 8


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``, oldest file first. The table is one
    file ``<name>.parquet`` or a folder of that name, to which a feed adds files;
    ``pattern`` chooses files by another name. Without ``files_per_batch`` a batch
    takes an eighth of the files there are, and one at least."""
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if pattern is None and is_folder(spark, table):
        folder, pattern = table, "*.parquet"
    if files_per_batch is None:
        files_per_batch = max(1, -(-count_files(spark, f"{folder}/{pattern or f'{name}.parquet'}") // BATCHES))
    return (spark.readStream.schema(RAW_SCHEMAS[name])
            .option("pathGlobFilter", pattern or f"{name}.parquet")
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(folder))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint: str, once: bool = True, mode: str = "append"):
    """Run ``handle(batch, epoch_id)`` on every micro-batch. With ``once``
    the query processes what is available and stops; otherwise it keeps
    running and the caller owns the returned query."""
    w = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if once:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()
