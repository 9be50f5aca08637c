"""Lead sponsors: spellings of one name, and how they keep up with posting results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.text import WS, partial_date

#: Days from a trial's primary completion until its results are expected.
RESULTS_DAYS = 365


def sponsor_key(name: Column) -> Column:
    """A sponsor's name without case, white space and punctuation."""
    return F.regexp_replace(F.lower(name), f"[{WS}\\p{{P}}]+", "")


def name_variants(trials: DataFrame) -> DataFrame:
    """(sponsor_key, lead_sponsor, n, group_n, preferred): every spelling of names that are spelled in several ways.

    ``preferred`` is the most frequent spelling.  Rows are counted per spelling first, so a
    sponsor of very many trials is a few rows afterwards.
    """
    spelled = trials.where("lead_sponsor is not null").groupBy("lead_sponsor").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("sponsor_key")
    counted = spelled.withColumn("sponsor_key", sponsor_key(F.col("lead_sponsor"))).select(
        "sponsor_key", "lead_sponsor", "n",
        F.sum("n").over(group).alias("group_n"),
        F.min_by("lead_sponsor", F.struct(-F.col("n"), "lead_sponsor")).over(group).alias("preferred"),
        F.count(F.lit(1)).over(group).alias("spellings"),
    )
    return counted.where("spellings > 1").drop("spellings")


def due_trials(trials: DataFrame, as_of: dt.date) -> DataFrame:
    """(nct_id, lead_sponsor, due_date, overdue) of ended interventional trials whose results were due before ``as_of``."""
    due = F.date_add(partial_date(F.col("primary_completion_date")), RESULTS_DAYS)
    ended = trials.where("study_type = 'INTERVENTIONAL' and overall_status in ('COMPLETED', 'TERMINATED')")
    rows = ended.select("nct_id", "lead_sponsor", due.alias("due_date"), (~F.coalesce("has_results", F.lit(False))).alias("overdue"))
    return rows.where(F.col("due_date") < F.lit(as_of))


def overdue_by_sponsor(due: DataFrame) -> DataFrame:
    """(sponsor_key, lead_sponsor, n_due, n_overdue, pct_overdue) for each sponsor of ``due_trials``, under its usual spelling."""
    spelled = due.groupBy("lead_sponsor").agg(F.count(F.lit(1)).alias("n"), F.count_if("overdue").alias("late"))
    usual = F.min_by("lead_sponsor", F.struct(-F.col("n"), "lead_sponsor")).alias("lead_sponsor")
    scored = spelled.groupBy(sponsor_key(F.col("lead_sponsor")).alias("sponsor_key")).agg(
        usual, F.sum("n").alias("n_due"), F.sum("late").alias("n_overdue")
    )
    return scored.withColumn("pct_overdue", F.col("n_overdue") / F.col("n_due"))
