"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.sources.tables import new_run_dir

#: Rows of up to three numbers that may be sent to all executors.
BROADCAST_ROWS = 1_000_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int):
    """Send at most ``rows`` rows at a time to Python for actions started inside the block."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def written(df: DataFrame, label: str, batch_rows: int = 2000, **options: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared run folder and read it back.

    Cuts the lineage: what follows reads the committed files and does not
    repeat the work when an executor is lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with arrow_batch_rows(spark, batch_rows):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if they are few enough; as they are, for a shuffle join, otherwise."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
