"""Running a file stream through an idempotent per-batch writer until the input is drained.

Every job here reads its input folder as a file stream with an explicit
schema and hands each micro-batch to a function that writes its output
under ``batch=<id>`` folders, overwriting that folder.  A batch replayed
after a failure (Spark re-runs a batch whose commit was not recorded in the
checkpoint) therefore replaces its own earlier partial output instead of
adding to it, and the checkpoint makes a restart continue where the last
committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def drain(
    spark: SparkSession,
    source_dir: str,
    schema,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> None:
    """Process everything available in ``source_dir`` in micro-batches, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
