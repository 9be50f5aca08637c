"""Streaming jobs: final state equals the batch jobs, across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import json
import os

from tests.conftest import spark_rows
from trialscope.operators import matching
from trialscope.plans import vocabulary as V
from trialscope.sources.tables import read_table
from trialscope.streaming import synonyms, verdicts


def _land(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` separate landed files."""
    df.repartition(parts).write.mode("append").parquet(folder)


def _drop_last_commit(checkpoint):
    """Forget the commit of the last batch, as if the job stopped right before recording it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_verdict_stream_equals_batch(spark, any_dir, tmp_path):
    responses = read_table(spark, any_dir, "verdict_responses")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(responses, landing, 3)
    verdicts.parse_stream(spark, landing, out, max_files_per_trigger=1)
    _drop_last_commit(os.path.join(out, "_checkpoint"))
    got = verdicts.parse_stream(spark, landing, out, max_files_per_trigger=1)
    good, bad_elems, bad_responses = matching.parse_verdicts(responses)
    assert spark_rows(got) == spark_rows(good)
    q = spark.read.parquet(os.path.join(out, "quarantine_verdicts", "batch=*"))
    assert spark_rows(q) == spark_rows(bad_elems)


def test_synonym_stream_equals_batch(spark, any_dir, tmp_path):
    requests = read_table(spark, any_dir, "search_requests")
    landing, cache = str(tmp_path / "landing"), str(tmp_path / "cache")
    _land(requests, landing, 4)
    args = (read_table(spark, any_dir, "synonym_cache"), V.Vocabulary(spark, any_dir), cache)
    synonyms.prewarm_stream(spark, landing, *args, max_files_per_trigger=1)
    _drop_last_commit(os.path.join(cache, "_checkpoint"))
    got = synonyms.prewarm_stream(spark, landing, *args, max_files_per_trigger=1)
    want = V.synonyms_prewarm(spark, any_dir, str(tmp_path / "batch-cache"))
    assert spark_rows(got) == spark_rows(want)


def test_streams_read_table_files(spark, sf_dir, tmp_path):
    got = verdicts.verdict_stream_parse(spark, sf_dir, str(tmp_path / "v"))
    good, _, _ = matching.parse_verdicts(read_table(spark, sf_dir, "verdict_responses"))
    assert spark_rows(got) == spark_rows(good)
    got = synonyms.synonyms_prewarm_stream(spark, sf_dir, str(tmp_path / "s"))
    assert spark_rows(got) == spark_rows(V.synonyms_prewarm(spark, sf_dir, str(tmp_path / "b")))
