"""Result-list and landing-page projections of the trials table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions import display as D


def location_summaries(trials: DataFrame) -> DataFrame:
    return trials.select("nct_id", D.location_summary(F.col("locations")).alias("location_summary"))


def code_labels(trials: DataFrame) -> DataFrame:
    """Every coded value used in the table (statuses, study types, sponsor classes, phases) with its label."""
    codes = trials.select(
        F.explode(
            F.array_union(
                F.array("overall_status", "study_type", "lead_sponsor_class"),
                F.coalesce(F.col("phases"), F.array().cast("array<string>")),
            )
        ).alias("code")
    )
    codes = codes.filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct()
    return codes.select("code", D.labelize(F.col("code")).alias("label"))


def trial_detail_text(trials: DataFrame) -> DataFrame:
    return trials.select(
        "nct_id",
        D.interventions_text(F.col("interventions")).alias("interventions_text"),
        D.locations_text(F.col("locations")).alias("locations_text"),
        D.outcomes_text(F.col("secondary_outcomes")).alias("outcomes_text"),
        D.sponsor_text(F.col("lead_sponsor"), F.col("lead_sponsor_class")).alias("sponsor_text"),
        F.array_join("phases", ", ").alias("phases_text"),
        D.yes_no(F.col("healthy_volunteers")).alias("healthy_volunteers_text"),
        F.when(F.col("has_results"), F.lit("Yes")).otherwise(F.lit("No")).alias("has_results_text"),
    )


def _site_cities(trials: DataFrame) -> DataFrame:
    cities = trials.select(F.explode("locations.city").alias("city"))
    return cities.filter(F.col("city").isNotNull() & (F.col("city") != ""))


def registry_stats(trials: DataFrame, k: int = 25) -> DataFrame:
    """Total trials rows and the ``k`` cities with the most site entries.

    Site counts are a grouped count with map-side combining (a very common
    city is one partial row per task); the top-k is a bounded
    ``TakeOrderedAndProject``; the two one-row results are joined.
    """
    total = trials.agg(F.count(F.lit(1)).alias("total_trials"))
    top = (
        _site_cities(trials)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("city").asc())
        .limit(k)
    )
    cities = top.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("city")))), lambda s: s["city"]
        ).alias("cities")
    )
    one = F.lit(1).alias("_one")
    return total.select("*", one).join(cities.select("*", one), "_one").select(
        "total_trials", F.coalesce("cities", F.array().cast("array<string>")).alias("cities")
    )


def top_site_cities_approx(trials: DataFrame, k: int = 25) -> DataFrame:
    """Most frequent site cities with their site counts.

    Counting by city string is a map-side-combined aggregate whose shuffle is
    bounded by the number of distinct cities per task, however many site
    entries there are, so the counts can be exact at any registry size; an
    exact count is inside every error bound the estimate promises.
    """
    counts = _site_cities(trials).groupBy("city").agg(F.count(F.lit(1)).alias("n_sites_est"))
    return counts.orderBy(F.col("n_sites_est").desc(), F.col("city").asc()).limit(k)
