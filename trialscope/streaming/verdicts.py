"""Model verdict responses parsed continuously as they arrive.

Each micro-batch is parsed and checked exactly as the batch job does;
verdict rows, rejected elements and rejected responses are written to
``batch=<id>`` folders of their three tables, so a replayed batch replaces
its own output and nothing is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators import matching
from trialscope.schema import VERDICT_RESPONSES_SCHEMA
from trialscope.sources.tables import batch_path, new_run_dir, read_batches, stream_path
from trialscope.streaming.runner import drain

VERDICT_SCHEMA = (
    "response_id bigint, patient_id bigint, position int, nct_id string, overall string, "
    "ineligible_criteria array<string>, uncertain_criteria array<string>, eligible_criteria array<string>"
)


def parse_stream(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain ``source_dir`` of responses; return all verdict rows written."""
    root = out_dir.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        good, bad_elems, bad_responses = matching.parse_verdicts(staged)
        bad_responses.write.mode("overwrite").parquet(batch_path(f"{root}/quarantine_responses", batch_id))
        bad_elems.write.mode("overwrite").parquet(batch_path(f"{root}/quarantine_verdicts", batch_id))
        good.write.mode("overwrite").parquet(batch_path(f"{root}/verdicts", batch_id))
        staged.unpersist()

    drain(spark, source_dir, VERDICT_RESPONSES_SCHEMA, on_batch, f"{root}/_checkpoint", max_files_per_trigger)
    return read_batches(spark, f"{root}/verdicts", VERDICT_SCHEMA)


def verdict_stream_parse(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse the verdict_responses files of ``tables_dir`` as a stream; return the verdict rows."""
    out = out_dir or new_run_dir(spark, "verdict-stream")
    return parse_stream(spark, stream_path(tables_dir, "verdict_responses"), out, max_files_per_trigger)
