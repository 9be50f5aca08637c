"""Exploratory questions over the trials table: portfolio mix and data quality.

Each function takes the trials DataFrame and returns the answer DataFrame.
Every trials row counts, repeated rows included.  Top-k answers carry a
unique tie-break so that they are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import year_month_year

# Condition words that make a sex restriction expected rather than notable.
SEX_LINKED_TERMS = [
    "pregnan",
    "prostate",
    "ovarian",
    "uterine",
    "cervical",
    "testic",
    "menopaus",
    "breast",
    "gynecolog",
]


def results_by_class(trials: DataFrame) -> DataFrame:
    """Share of trials with posted results per lead sponsor class."""
    return trials.groupBy("lead_sponsor_class").agg(
        (F.count_if(F.col("has_results") == F.lit(True)) / F.count(F.lit(1))).alias("pct_with_results"),
        F.count(F.lit(1)).alias("n"),
    )


def healthy_conditions(trials: DataFrame, k: int = 25) -> DataFrame:
    """Conditions most often named by trials accepting healthy volunteers."""
    rows = trials.filter(F.col("healthy_volunteers") == F.lit(True)).select(
        F.explode("conditions").alias("condition")
    )
    return rows.groupBy("condition").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("condition").asc()
    ).limit(k)


def single_age(trials: DataFrame) -> DataFrame:
    """Trials admitting exactly one age (minimum = maximum days, above zero)."""
    return trials.filter(
        (F.col("minimum_age_days") == F.col("maximum_age_days")) & (F.col("minimum_age_days") > 0)
    ).select("nct_id", "brief_title", "minimum_age_days", "sex")


def type_by_year(trials: DataFrame) -> DataFrame:
    """Intervention-type mix per start year, over 'YYYY-MM' start dates only."""
    rows = trials.select(
        year_month_year(F.col("start_date")).alias("start_year"),
        F.explode("intervention_types").alias("intervention_type"),
    ).filter(F.col("start_year").isNotNull())
    return rows.groupBy("start_year", "intervention_type").agg(F.count(F.lit(1)).alias("n"))


def top_sponsors(trials: DataFrame, k: int = 20) -> DataFrame:
    """Lead sponsors with the most trials (exact text; null is one group)."""
    return (
        trials.groupBy("lead_sponsor")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("lead_sponsor").asc_nulls_first())
        .limit(k)
    )


def phase1_large(trials: DataFrame, min_enrollment: int = 1000) -> DataFrame:
    """Phase 1 trials enrolling more than ``min_enrollment``, one row per PHASE1 element."""
    rows = trials.filter(F.col("enrollment_count") > min_enrollment).select(
        "nct_id", "brief_title", "phases", "enrollment_count", F.explode("phases").alias("phase")
    )
    return (
        rows.filter(F.col("phase") == "PHASE1")
        .select("nct_id", "brief_title", "phases", "enrollment_count")
        .orderBy(F.col("enrollment_count").desc())
    )


def sex_restricted(trials: DataFrame, k: int = 25) -> DataFrame:
    """Most frequent conditions of sex-restricted trials that are not obviously sex-linked."""
    linked = "|".join(SEX_LINKED_TERMS)
    rows = trials.filter(F.col("sex").isNotNull() & (F.col("sex") != "ALL")).select(
        "sex", F.explode("conditions").alias("condition")
    )
    rows = rows.filter(~F.coalesce(F.lower(F.col("condition")).rlike(linked), F.lit(False)))
    return (
        rows.groupBy("sex", "condition")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("sex").asc(), F.col("condition").asc())
        .limit(k)
    )


def phase_on_observational(trials: DataFrame) -> DataFrame:
    """Observational studies that nevertheless carry phase labels."""
    return trials.filter((F.col("study_type") == "OBSERVATIONAL") & (F.size("phases") > 0)).select(
        "nct_id", "study_type", "phases"
    )


def stale_recruiting(trials: DataFrame, as_of: dt.date, years: int = 5) -> DataFrame:
    """Trials still recruiting although they started ``years`` or more before ``as_of``."""
    year = F.when(
        F.col("start_date").rlike("^[0-9]{4}"), F.substring("start_date", 1, 4).try_cast("int")
    )
    return trials.filter(
        (F.col("overall_status") == "RECRUITING") & (year <= F.lit(as_of.year - years))
    ).select("nct_id", "brief_title", "start_date", "overall_status")


def status_spread(trials: DataFrame) -> DataFrame:
    """Number of trials per overall status (null is one group)."""
    return trials.groupBy("overall_status").agg(F.count(F.lit(1)).alias("n"))


def tiny_enrollment(trials: DataFrame) -> DataFrame:
    """Trials with zero or one enrolled participant (negative counts included)."""
    return trials.filter(F.col("enrollment_count") <= 1).select(
        "nct_id", "brief_title", "start_date", "study_type", "enrollment_count"
    )


def many_conditions(trials: DataFrame, k: int = 25) -> DataFrame:
    """Trials listing the most conditions at once."""
    return (
        trials.select("nct_id", "brief_title", F.size("conditions").alias("num_conditions"), "conditions")
        .orderBy(F.col("num_conditions").desc(), F.col("nct_id").asc())
        .limit(k)
    )


def title_length(trials: DataFrame) -> DataFrame:
    """Average official and brief title length (code points) per lead sponsor class."""
    return (
        trials.filter(F.col("official_title").isNotNull())
        .groupBy("lead_sponsor_class")
        .agg(
            F.avg(F.length("official_title")).alias("avg_official_title_len"),
            F.avg(F.length("brief_title")).alias("avg_brief_title_len"),
            F.count(F.lit(1)).alias("n"),
        )
    )


# Summary phrases counted per start year, by theme.
BUZZWORDS = {
    "ai_ml_mentions": ["artificial intelligence", "machine learning"],
    "wearable_mentions": ["wearable"],
    "telehealth_mentions": ["telehealth", "telemedicine"],
}


def buzzwords(trials: DataFrame) -> DataFrame:
    """Yearly counts of summaries mentioning AI/ML, wearables or telehealth ('YYYY-MM' starts)."""
    summary = F.lower(F.col("brief_summary"))
    rows = trials.select(year_month_year(F.col("start_date")).alias("start_year"), summary.alias("s")).filter(
        F.col("start_year").isNotNull()
    )

    def mentions(words):
        hit = None
        for w in words:
            e = F.col("s").contains(w)
            hit = e if hit is None else hit | e
        return F.count_if(F.coalesce(hit, F.lit(False)))

    return rows.groupBy("start_year").agg(
        *[mentions(words).alias(name) for name, words in BUZZWORDS.items()],
        F.count(F.lit(1)).alias("total_trials"),
    )


def mesh_ancestors(trials: DataFrame) -> DataFrame:
    """Broader vocabulary terms kept only in each trial's raw JSON, beside its conditions."""
    anc = F.expr(
        "try_variant_get(try_parse_json(trial), '$.derivedSection.conditionBrowseModule.ancestors', "
        "'array<variant>')"
    )
    rows = trials.select("nct_id", "brief_title", "conditions", anc.alias("anc")).filter(
        F.col("anc").isNotNull()
    )
    terms = F.expr(
        "transform(filter(anc, e -> schema_of_variant(try_variant_get(e, '$.term')) = 'STRING'), "
        "e -> try_variant_get(e, '$.term', 'string'))"
    )
    return rows.select("nct_id", "brief_title", "conditions", terms.alias("mesh_ancestor_terms"))
