"""Direct reads of the trials table: result-list projection, one study's detail view, keyword files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.text import ustrip
from trialscope.schema import LIST_COLUMNS

# Columns of a single study's detail view: everything but the raw JSON, the
# derived mesh terms and the eligibility text, which is shown in its two parts.
DETAIL_COLUMNS = [
    "nct_id",
    "brief_title",
    "official_title",
    "overall_status",
    "study_type",
    "phases",
    "start_date",
    "primary_completion_date",
    "completion_date",
    "lead_sponsor",
    "lead_sponsor_class",
    "conditions",
    "keywords",
    "intervention_types",
    "interventions",
    "enrollment_count",
    "healthy_volunteers",
    "sex",
    "minimum_age_days",
    "maximum_age_days",
    "brief_summary",
    "inclusion_criteria",
    "exclusion_criteria",
    "locations",
    "secondary_outcomes",
    "has_results",
    "retrieved_at",
]


def list_columns(trials: DataFrame) -> DataFrame:
    """The columns of a result list; parquet reads only these."""
    return trials.select(*LIST_COLUMNS)


def trial_by_id(trials: DataFrame, nct_id: str) -> DataFrame:
    """The detail view of one study: at most one row.

    The equality is pushed into the parquet scan, so row groups whose
    nct_id statistics exclude the id are skipped; a table sorted by nct_id
    reads about one row group.
    """
    return trials.filter(F.col("nct_id") == F.lit(nct_id)).select(*DETAIL_COLUMNS).limit(1)


def keyword_file(spark: SparkSession, path: str) -> DataFrame:
    """(keyword): one keyword per line of a text file, stripped, blank lines dropped."""
    lines = spark.read.text(path)
    return lines.select(ustrip(F.col("value")).alias("keyword")).filter(F.col("keyword") != "")
