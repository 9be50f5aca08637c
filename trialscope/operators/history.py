"""Status history of studies from the documents of successive fetch runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STATUS = "try_variant_get(doc, '$.protocolSection.statusModule.overallStatus', 'string')"
_PHASES = "coalesce(try_variant_get(doc, '$.protocolSection.designModule.phases', 'array<string>'), array())"


def last_told(valid: DataFrame, moment: list[str], order: list[str], told: Column) -> DataFrame:
    """(moment..., place, told): what the last document of each moment says.

    ``valid`` holds parsed documents with their ``body``.  The last one is the greatest by
    ``order`` (kept as the struct ``place``), then by body.  Bodies are only compared, and so only
    shuffled, where documents equal in the rest disagree.
    """
    seen = valid.select(*moment, F.struct(*order).alias("place"), told.alias("told"), "body")
    places = seen.groupBy(*moment, "place").agg(F.min("told").alias("least"), F.max("told").alias("told"))
    agreed = F.col("least").eqNullSafe(F.col("told")).alias("agreed")
    last = places.groupBy(*moment).agg(F.max_by(F.struct("place", "told", agreed), "place").alias("last")).select(*moment, "last.*")
    tied = seen.join(last.where("not agreed").select(*moment, "place"), [*moment, "place"], "left_semi")
    settled = tied.groupBy(*moment, "place").agg(F.max_by("told", "body").alias("told"))
    return last.where("agreed").drop("agreed").unionByName(settled)


def observed_status(valid: DataFrame) -> DataFrame:
    """(nct_id, fetched_at, overall_status): what each study's last document of a moment says."""
    told = last_told(valid, ["nct_id", "fetched_at"], ["position", "run_id"], F.struct(F.expr(_STATUS).alias("overall_status")))
    return told.select("nct_id", "fetched_at", "told.overall_status")


def changes_over_runs(valid: DataFrame) -> DataFrame:
    """(nct_id, runs, first_fetched_at, last_fetched_at, status_changes, phase_changes) over the runs that fetched a study."""
    told = F.struct(F.expr(_STATUS).alias("status"), F.expr(_PHASES).alias("phases"))
    versions = last_told(valid, ["nct_id", "run_id"], ["fetched_at", "position"], told).select("nct_id", "run_id", "place.fetched_at", "told")
    before = F.lag("told").over(Window.partitionBy("nct_id").orderBy("fetched_at", "run_id"))
    steps = versions.withColumn("before", before)

    def changed(field: str) -> Column:
        return F.count_if(F.col("before").isNotNull() & ~F.col(f"told.{field}").eqNullSafe(F.col(f"before.{field}")))

    return steps.groupBy("nct_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        changed("status").alias("status_changes"),
        changed("phases").alias("phase_changes"),
    )


def status_periods(observed: DataFrame) -> DataFrame:
    """(nct_id, overall_status, valid_from, valid_to): neighbouring observations of equal status as one period.

    A period ends where the study's next one starts; the last one has no end.  A null status is a status of its own.
    """
    by_time = Window.partitionBy("nct_id").orderBy("fetched_at")
    changed = F.lag(F.lit(1)).over(by_time).isNull() | ~F.col("overall_status").eqNullSafe(F.lag("overall_status").over(by_time))
    starts = observed.withColumn("changed", changed).where("changed")
    return starts.select("nct_id", "overall_status", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"))
