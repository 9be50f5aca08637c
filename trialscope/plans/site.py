"""Jobs behind the search site: display text, landing figures, and the audit of submitted SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators import display, sqlguard
from trialscope.sources.tables import read_table


def location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line site summary per trials row."""
    return display.location_summaries(read_table(spark, tables_dir, "trials"))


def labelize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of every coded value in the trials table."""
    return display.code_labels(read_table(spark, tables_dir, "trials"))


def trial_detail_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail-view text fields of every trials row."""
    return display.trial_detail_text(read_table(spark, tables_dir, "trials"))


def registry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total trials rows and the 25 busiest site cities."""
    return display.registry_stats(read_table(spark, tables_dir, "trials"))


def top_site_cities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most frequent site cities with site counts."""
    return display.top_site_cities_approx(read_table(spark, tables_dir, "trials"))


def sql_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of submitted SQL texts: allowed or refused, with the reason."""
    subs = read_table(spark, tables_dir, "sql_submissions")
    return sqlguard.guard(subs).select("submission_id", "allowed", "reason", "cleaned_sql")
