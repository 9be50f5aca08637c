"""Where trials recruit, and for which conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import plain_words


def recruiting_by_place(trials: DataFrame, names: DataFrame) -> DataFrame:
    """(condition, descriptor_id, city, country, n_trials, n_sites, n_sponsors) of recruiting sites.

    ``trials`` has one row for each study, ``names`` comes from ``vocab.heading_names``.  Conditions that
    name a heading count under its label, once for each trial; others under their own text.
    """
    open_trials = trials.where("overall_status = 'RECRUITING'")
    stated = open_trials.select("nct_id", F.explode(F.array_distinct(F.transform("conditions", plain_words))).alias("name")).where("name != ''")
    coded = stated.join(names, "name", "left").select("nct_id", F.coalesce("descriptor_label", "name").alias("condition"), "descriptor_id").distinct()
    sites = open_trials.select("nct_id", "lead_sponsor", F.explode("locations").alias("site")).where("site.status = 'RECRUITING' and site.city != ''")
    places = sites.groupBy("nct_id", "lead_sponsor", "site.city", "site.country").agg(F.count(F.lit(1)).alias("n_sites"))
    return coded.join(places, "nct_id").groupBy("condition", "descriptor_id", "city", "country").agg(
        F.count(F.lit(1)).alias("n_trials"), F.sum("n_sites").alias("n_sites"), F.count_distinct("lead_sponsor").alias("n_sponsors")
    )
