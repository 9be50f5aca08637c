"""The synonym cache kept filled as new search requests arrive.

Each micro-batch's searched conditions are checked against the cache as it
stood before the batch (the stored table plus what earlier batches
appended) and only new keys are expanded and appended, into the batch's
own folder.  A key arriving in several batches is appended by the first
one only; a replayed batch sees the same earlier batches and rewrites the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators import vocab
from trialscope.plans.vocabulary import CACHE_SCHEMA, Vocabulary
from trialscope.sources.tables import batch_path, new_run_dir, read_batches, read_table, stream_path
from trialscope.streaming.runner import drain

SEARCH_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, source string, keyword string, condition string, "
    "sponsor string, location string, statuses array<string>, study_types array<string>, "
    "sponsor_classes array<string>, sexes array<string>, phases array<string>, age string, "
    "healthy_volunteers string, has_results string, enrollment_min string, enrollment_max string, "
    "start_year_min string, start_year_max string, sort string, sort_dir string, page string, page_size string"
)


def prewarm_stream(
    spark: SparkSession,
    source_dir: str,
    stored_cache: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain ``source_dir`` of search requests, appending new cache keys; return all appended rows."""
    root = f"{cache_dir.rstrip('/')}/appended"
    stored = stored_cache.select("cache_key", "term")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        kw = vocab.keywords(batch)
        existing = stored.unionByName(read_batches(spark, root, CACHE_SCHEMA, below=batch_id))
        missing = kw.join(existing.select("cache_key").withColumnRenamed("cache_key", "keyword"), "keyword", "left_anti")
        rows = vocab.new_cache_rows(missing, existing, vocabulary.flat(missing))
        rows.write.mode("overwrite").parquet(batch_path(root, batch_id))

    drain(spark, source_dir, SEARCH_REQUESTS_SCHEMA, on_batch, f"{cache_dir.rstrip('/')}/_checkpoint", max_files_per_trigger)
    return read_batches(spark, root, CACHE_SCHEMA)


def synonyms_prewarm_stream(
    spark: SparkSession, tables_dir: str, cache_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the cache of ``tables_dir`` filled from its search_requests files read as a stream."""
    out = cache_dir or new_run_dir(spark, "synonym-stream")
    return prewarm_stream(
        spark,
        stream_path(tables_dir, "search_requests"),
        read_table(spark, tables_dir, "synonym_cache"),
        Vocabulary(spark, tables_dir),
        out,
        max_files_per_trigger,
    )
