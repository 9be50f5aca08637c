"""Registry documents ingested continuously into the trials table.

Each micro-batch of landed documents is validated (bad ones quarantined
with a reason), reduced to the newest version per study, flattened and
merged into the table by nct_id: a stored row is replaced only by a
document that ranks higher by (fetched_at, position, body), so an older
version landing late never overwrites a newer one.

The table is split into parts by a hash of nct_id.  A batch reads and rewrites only
the parts that its documents fall into, in a folder of its own; the table is made of
the newest version of each part.  A replayed batch starts from the parts of the
batches before it and rewrites the same folder with the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from trialscope.schema import REGISTRY_STUDIES_SCHEMA, TRIALS_COLUMNS, TRIALS_SCHEMA
from trialscope.sources.tables import batch_path, new_run_dir, newest_parts, stream_path
from trialscope.streaming.runner import drain

# Rank of a stored row beside its columns: fetched_at (kept as retrieved_at), position, body (kept as trial).
POSITION = "_position"
#: Parts of the table; more of them make each smaller, and each batch write more files.
PARTS = 32
STATE_SCHEMA = T.StructType([*TRIALS_SCHEMA.fields, T.StructField(POSITION, T.IntegerType())])


def merge_newest(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """One row per nct_id: the higher of stored and arriving rows by (retrieved_at, position, trial)."""
    both = stored.unionByName(arriving)
    order = ["retrieved_at", POSITION, "trial"]
    rest = [c for c in both.columns if c not in ("nct_id", *order)]
    best = F.max(F.struct(*order, *rest)).alias("best")
    return both.groupBy("nct_id").agg(best).select("nct_id", "best.*").select(*both.columns)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("nct_id"), F.lit(parts))


def _read_parts(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    paths = sorted(folders)
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)
