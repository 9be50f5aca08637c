"""One search with its filters given as values.

The filters become a predicate over the trials table, with the values as literals, so
that Spark pushes the simple ones into the parquet scan and reads only the columns
that the search needs.  Values mean the same as in logged requests (``search``), which
supplies their checks and normal forms.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.functions.text import like_contains
from trialscope.operators import search
from trialscope.schema import LIST_COLUMNS


@dataclass(frozen=True)
class SearchFilters:
    """Filters, sorting and paging as typed on the search screen; None or empty means not given."""

    keyword: str | None = None
    condition: str | None = None
    sponsor: str | None = None
    location: str | None = None
    statuses: tuple[str, ...] = ()
    study_types: tuple[str, ...] = ()
    sponsor_classes: tuple[str, ...] = ()
    sexes: tuple[str, ...] = ()
    phases: tuple[str, ...] = ()
    age: str | None = None
    healthy_volunteers: str | None = None
    has_results: str | None = None
    enrollment_min: str | None = None
    enrollment_max: str | None = None
    start_year_min: str | None = None
    start_year_max: str | None = None
    sort: str | None = None
    sort_dir: str | None = None
    page: str | None = None
    page_size: str | None = None


def as_request(spark: SparkSession, filters: SearchFilters) -> DataFrame:
    """The filter set as a table with a single logged request."""
    fields = {k: list(v) if isinstance(v, tuple) else v for k, v in asdict(filters).items()}
    types = ", ".join(f"{k} {'array<string>' if isinstance(v, list) else 'string'}" for k, v in fields.items())
    return spark.createDataFrame([(0, "web", *fields.values())], f"request_id long, source string, {types}")


def checked_spec(spark: SparkSession, filters: SearchFilters) -> Row:
    """Normal form of the filters; ValueError where a value is not valid."""
    request = as_request(spark, filters)
    verdict = search.validate_requests(request).first()
    if not verdict.valid:
        raise ValueError(f"invalid {verdict.reason}: {getattr(filters, verdict.reason)!r}")
    return search.normalised(request).first()


def condition_patterns(spark: SparkSession, filters: SearchFilters, cache: DataFrame) -> list[str]:
    """LIKE patterns of the condition's search terms: those cached for it, else the typed text; none without a condition."""
    typed = search.condition_text(as_request(spark, filters)).first()
    if typed is None:
        return []
    cached = cache.where(F.col("cache_key") == F.lit(typed.key)).select(like_contains(F.col("term")).alias("pattern")).distinct().collect()
    return sorted(r.pattern for r in cached) or [typed.pattern]


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests)


def predicate(spec: Row, conditions: list[str]) -> Column:
    """The filters of ``spec`` as a condition on trials rows; absent filters leave no trace in it."""

    def has(text: Column, patterns: list[str]) -> Column:
        return _any([F.lower(text).like(p) for p in patterns])

    tests = []
    if spec.q_kw is not None:
        tests.append(_any([has(F.col(c), [spec.q_kw]) for c in ("brief_title", "official_title", "brief_summary")]))
    if conditions:
        tests.append(_any([F.exists(c, lambda term: has(term, conditions)) for c in ("conditions", "keywords", "mesh_terms")]))
    if spec.q_sponsor is not None:
        tests.append(has(F.col("lead_sponsor"), [spec.q_sponsor]))
    if spec.q_location is not None:
        tests.append(F.exists("locations", lambda site: _any([has(site[c], [spec.q_location]) for c in ("city", "state", "country")])))
    for column, values in {
        "overall_status": spec.q_statuses, "study_type": spec.q_study_types, "lead_sponsor_class": spec.q_sponsor_classes, "sex": spec.q_sexes,
    }.items():
        if values:
            tests.append(F.col(column).isin(values))
    if spec.q_phases:
        tests.append(F.arrays_overlap("phases", F.array(*[F.lit(p) for p in spec.q_phases])))
    if spec.q_age_days is not None:
        low, high = F.col("minimum_age_days"), F.col("maximum_age_days")
        tests.append(low.isNull() | (low < 0) | (low <= spec.q_age_days))
        tests.append(high.isNull() | (high < 0) | (high >= spec.q_age_days))
    for column, value in {"healthy_volunteers": spec.q_healthy_volunteers, "has_results": spec.q_has_results}.items():
        if value is not None:
            tests.append(F.col(column) == F.lit(value))
    year = F.substring("start_date", 1, 4).try_cast("bigint")
    for column, least, most in (
        (F.col("enrollment_count"), spec.q_enrollment_min, spec.q_enrollment_max), (year, spec.q_start_year_min, spec.q_start_year_max),
    ):
        if least is not None:
            tests.append(column >= least)
        if most is not None:
            tests.append(column <= most)
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def result_order(spec: Row) -> list[Column]:
    """Sort columns of the result; only rows equal in all list columns tie."""
    first = search.availability_rank(F.col("overall_status")) if spec.sort_col == "availability" else F.col(spec.sort_col)
    rest = ["nct_id", "overall_status", *(c for c in LIST_COLUMNS if c not in ("nct_id", "overall_status"))]
    return [first.desc_nulls_last() if spec.sort_desc else first.asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in rest)]


def result_page(trials: DataFrame, spec: Row, conditions: list[str]) -> DataFrame:
    """(rank, total, list columns) of the requested page; no rows past the end.

    The total reads the filters' columns only.  Each task keeps no more rows than the page ends at.
    """
    matches = trials.where(predicate(spec, conditions))
    total = matches.count()
    skipped = (spec.page - 1) * spec.page_size
    order = result_order(spec)
    page = matches.select(*LIST_COLUMNS).orderBy(*order).offset(min(skipped, total)).limit(spec.page_size)
    # The page holds at most ``search.PAGE_SIZE_MAX`` rows, so one task numbers them.
    rank = (F.row_number().over(Window.orderBy(*order)) + F.lit(min(skipped, total))).cast("bigint")
    return page.select(rank.alias("rank"), F.lit(total).cast("bigint").alias("total"), *LIST_COLUMNS)
