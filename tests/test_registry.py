"""Registry and site jobs compared with DuckDB statements, plus laws of the writing jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, spark_rows
from trialscope.functions.text import age_days, criteria_split
from trialscope.operators import history
from trialscope.plans import registry as R
from trialscope.plans import registry_sql as RQ
from trialscope.plans import site as S
from trialscope.plans import site_sql as SQ
from trialscope.schema import TRIALS_COLUMNS, TRIALS_SCHEMA
from trialscope.sources.tables import read_table

CASES = [
    (R.page_chain_order, RQ.PAGE_CHAIN_ORDER_SQL),
    (S.location_summary, SQ.LOCATION_SUMMARY_SQL),
    (S.labelize, SQ.LABELIZE_SQL),
    (S.trial_detail_text, SQ.TRIAL_DETAIL_TEXT_SQL),
    (S.registry_stats, SQ.REGISTRY_STATS_SQL),
    (S.sql_guard, SQ.SQL_GUARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, any_dir, job, sql):
    assert_same_rows(job(spark, any_dir), duck(any_dir), sql)


def test_age_examples(spark):
    cases = {
        "18 Years": 6570, "6 Months": 180, "2 Weeks": 14, "18Years": 6570, " 1 year ": 365,
        " 5 days": 5, "1.5 Years": -1, "30 Minutes": -1, "N/A": -1, "Age 18 Years": -1, "": -1, None: -1,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", age_days(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_criteria_examples(spark):
    cases = [
        ("Inclusion Criteria:\n- a\n\nExclusion Criteria:\n- b\n", "- a", "- b"),
        ("  inclusion criteria\n- a\nEXCLUSION CRITERIA\n- b", "- a", "- b"),
        ("Exclusion Criteria:\n- b", "Exclusion Criteria:\n- b", None),
        ("- a\nExclusion Criteria: none\n- b", "- a\nExclusion Criteria: none\n- b", None),
        ("- a\n Exclusion Criteria: \n- b\nExclusion Criteria:\n- c", "- a", "- b\nExclusion Criteria:\n- c"),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    inc, exc = criteria_split(F.col("t"))
    got = [(r.i, r.e) for r in df.select(inc.alias("i"), exc.alias("e")).collect()]
    assert got == [(i, e) for _, i, e in cases]


def study(nct_id, **status):
    """A made-up study document."""
    return {"protocolSection": {"identificationModule": {"nctId": nct_id}, "statusModule": status}}
