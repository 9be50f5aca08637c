"""Registry jobs: landed study documents to the trials table, and its upkeep.

Jobs that replace a table write a new committed version (see
``trialscope.sources.tables``) and return a DataFrame read back from it.
Where no output folder is given they write under the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.text import criteria_split as split_criteria
from trialscope.functions.text import age_days
from trialscope.operators import history, pages
from trialscope.schema import TRIALS_SCHEMA
from trialscope.sources.tables import ensure_checkpoint_dir, new_run_dir, read_current, read_table, staged, write_version


def _load_time(load_time: dt.datetime | None) -> dt.datetime:
    return load_time or dt.datetime.now(dt.timezone.utc)


def page_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every landed page in its fetch run, following page tokens."""
    studies = read_table(spark, tables_dir, "registry_studies").select(
        "run_id", "page_token", "next_page_token"
    )
    # Each doubling round is checkpointed, so the lineage stays one round deep.
    ensure_checkpoint_dir(spark)
    return pages.page_chain_order(studies)
