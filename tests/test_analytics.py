"""Analytic jobs compared with independent DuckDB statements of the same questions."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from trialscope.operators import sponsors
from trialscope.plans import analytics as A
from trialscope.plans import analytics_sql as Q

CASES = [
    (A.results_by_class, Q.RESULTS_BY_CLASS_SQL),
    (A.healthy_conditions, Q.HEALTHY_CONDITIONS_SQL),
    (A.single_age, Q.SINGLE_AGE_SQL),
    (A.type_by_year, Q.TYPE_BY_YEAR_SQL),
    (A.top_sponsors, Q.TOP_SPONSORS_SQL),
    (A.phase1_large, Q.PHASE1_LARGE_SQL),
    (A.sex_restricted, Q.SEX_RESTRICTED_SQL),
    (A.phase_on_observational, Q.PHASE_ON_OBSERVATIONAL_SQL),
    (A.stale_recruiting, Q.STALE_RECRUITING_SQL),
    (A.status_spread, Q.STATUS_SPREAD_SQL),
    (A.tiny_enrollment, Q.TINY_ENROLLMENT_SQL),
    (A.many_conditions, Q.MANY_CONDITIONS_SQL),
    (A.title_length, Q.TITLE_LENGTH_SQL),
    (A.buzzwords, Q.BUZZWORDS_SQL),
    (A.mesh_ancestors, Q.MESH_ANCESTORS_SQL),
    (A.sponsor_name_variants, Q.SPONSOR_NAME_VARIANTS_SQL),
    (A.results_overdue, Q.RESULTS_OVERDUE_SQL),
    (A.site_competition, Q.SITE_COMPETITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, any_dir, job, sql):
    assert_same_rows(job(spark, any_dir), duck(any_dir), sql)


def test_funnel_never_rises(spark, sf_dir):
    counts = [r.programs_reaching_this_phase_or_later for r in A.phase_funnel(spark, sf_dir).orderBy("phase_ord").collect()]
    assert counts == sorted(counts, reverse=True)


def test_na_only_parts_sum(spark, any_dir):
    r = A.na_only_programs(spark, any_dir).collect()[0]
    assert r.na_only_programs + r.programs_with_a_real_phase == r.total_programs


def test_spellings_of_a_sponsor(spark):
    names = ["Acme, Inc.", "ACME Inc", "ACME Inc", "acme\u00a0inc ", "Acme+ Inc", "Other", None]
    trials = spark.createDataFrame([(n,) for n in names], "lead_sponsor string")
    got = {tuple(r) for r in sponsors.name_variants(trials).collect()}
    assert got == {("acmeinc", n, c, 4, "ACME Inc") for n, c in {"Acme, Inc.": 1, "ACME Inc": 2, "acme\u00a0inc ": 1}.items()}


def test_overdue_trials_are_listed(spark, sf_dir, tmp_path):
    scores = A.results_overdue(spark, sf_dir, out_dir=str(tmp_path / "out")).collect()
    listed = spark.read.parquet(str(tmp_path / "out" / "trials"))
    assert listed.columns == ["nct_id", "lead_sponsor", "due_date"]
    assert listed.count() == sum(r.n_overdue for r in scores) > 0
