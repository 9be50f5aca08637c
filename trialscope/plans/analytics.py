"""Analytic jobs over the trials table: exploration and drug programmes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators import explore, maintenance, programs, sites, sponsors, vocab
from trialscope.plans.vocabulary import Vocabulary
from trialscope.sources.tables import new_run_dir, read_table, staged

# The as-of date of stale recruiting and overdue results when none is given.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trials")


def results_by_class(spark, tables_dir):
    return explore.results_by_class(_trials(spark, tables_dir)).select(
        "lead_sponsor_class", "pct_with_results", "n"
    )


def healthy_conditions(spark, tables_dir):
    return explore.healthy_conditions(_trials(spark, tables_dir))


def single_age(spark, tables_dir):
    return explore.single_age(_trials(spark, tables_dir))


def type_by_year(spark, tables_dir):
    return explore.type_by_year(_trials(spark, tables_dir))


def top_sponsors(spark, tables_dir):
    return explore.top_sponsors(_trials(spark, tables_dir))


def phase1_large(spark, tables_dir):
    return explore.phase1_large(_trials(spark, tables_dir))


def sex_restricted(spark, tables_dir):
    return explore.sex_restricted(_trials(spark, tables_dir))


def phase_on_observational(spark, tables_dir):
    return explore.phase_on_observational(_trials(spark, tables_dir))


def stale_recruiting(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF):
    return explore.stale_recruiting(_trials(spark, tables_dir), as_of)


def status_spread(spark, tables_dir):
    return explore.status_spread(_trials(spark, tables_dir))


def tiny_enrollment(spark, tables_dir):
    return explore.tiny_enrollment(_trials(spark, tables_dir))


def many_conditions(spark, tables_dir):
    return explore.many_conditions(_trials(spark, tables_dir))


def title_length(spark, tables_dir):
    return explore.title_length(_trials(spark, tables_dir))


def buzzwords(spark, tables_dir):
    return explore.buzzwords(_trials(spark, tables_dir))


def mesh_ancestors(spark, tables_dir):
    return explore.mesh_ancestors(_trials(spark, tables_dir))


def drug_programs(spark, tables_dir):
    return programs.drug_programs(_trials(spark, tables_dir))


def phase_funnel(spark, tables_dir):
    return programs.phase_funnel(programs.drug_programs(_trials(spark, tables_dir)))


def multi_phase_programs(spark, tables_dir):
    return programs.multi_phase_programs(programs.drug_programs(_trials(spark, tables_dir)))


def na_only_programs(spark, tables_dir):
    return programs.na_only_programs(programs.drug_programs(_trials(spark, tables_dir)))


def program_phase_pivot(spark, tables_dir):
    return programs.program_phase_pivot(programs.drug_programs(_trials(spark, tables_dir)))


def phase_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later-phase trial that continues each drug trial's programme."""
    return programs.phase_successors(programs.drug_programs(_trials(spark, tables_dir)))


def phase_transition_time(spark, tables_dir):
    return programs.phase_transition_time(programs.drug_programs(_trials(spark, tables_dir)))


def phase_transition_time_approx(spark, tables_dir):
    return programs.phase_transition_time_approx(programs.drug_programs(_trials(spark, tables_dir)))


def sponsor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead sponsors spelled in several ways, with each spelling's rows and the preferred one."""
    return sponsors.name_variants(_trials(spark, tables_dir))


def results_overdue(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Share of each lead sponsor's due results that are overdue; the overdue trials are written aside with their due date."""
    out = out_dir or new_run_dir(spark, "results-overdue")
    due = staged(sponsors.due_trials(maintenance.dedupe_trials(_trials(spark, tables_dir)), as_of), "due-results")
    due.where("overdue").drop("overdue").write.mode("errorifexists").parquet(f"{out.rstrip('/')}/trials")
    return sponsors.overdue_by_sponsor(due)


def site_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials, sites and sponsors that recruit now for each condition in each city."""
    vocabulary = Vocabulary(spark, tables_dir)
    names = vocab.heading_names(vocabulary.descriptors, vocabulary.concepts, vocabulary.terms)
    return sites.recruiting_by_place(maintenance.dedupe_trials(_trials(spark, tables_dir)), names)
