"""Matching jobs compared with brute-force DuckDB statements, plus unit checks on odd input."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from trialscope.operators import matching
from trialscope.plans import matching as M
from trialscope.plans import matching_sql as Q

CASES = [
    (M.patients_validate, Q.PATIENTS_VALIDATE_SQL),
    (M.patient_candidates, Q.PATIENT_CANDIDATES_SQL),
    (M.match_prompt, Q.MATCH_PROMPT_SQL),
    (M.trials_by_ids, Q.TRIALS_BY_IDS_SQL),
    (M.verdict_parse, Q.VERDICT_PARSE_SQL),
    (M.match_merge, Q.MATCH_MERGE_SQL),
    (M.match_summary, Q.MATCH_SUMMARY_SQL),
    (M.patient_prefill, Q.PATIENT_PREFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, any_dir, job, sql):
    assert_same_rows(job(spark, any_dir), duck(any_dir), sql)


def test_float_text_like_python(spark):
    values = [34.0, 7.25, 100.0, 0.5, 1e-05, 0.0001, 0.00015, 0.001, 0.0, 129.99999999999997, 1e-10, 45.1]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(matching.python_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_verdict_checks(spark):
    # Made-up model responses for the test, one per kind of defect.
    ok = '{"nct_id": "NCT1", "overall": "Eligible", "ineligible_criteria": [], "uncertain_criteria": ["a"], "eligible_criteria": ["b", "c"]}'
    rows = [
        (1, 9, ["NCT1"], '{"results": [' + ok + "]}"),
        (2, 9, ["NCT1"], '{"results": [' + ok.replace("NCT1", "NCT2") + "]}"),
        (3, 9, ["NCT1"], '{"results": [' + ok.replace("Eligible", "eligible") + "]}"),
        (4, 9, ["NCT1"], '{"results": [' + ok.replace('["b", "c"]', '["b", 3]') + "]}"),
        (5, 9, ["NCT1"], '{"results": [' + ok.replace('"overall"', '"verdict"') + "]}"),
        (6, 9, ["NCT1"], '{"results": [1, ' + ok + "]}"),
        (7, 9, ["NCT1"], '{"results": {"nct_id": "NCT1"}}'),
        (8, 9, ["NCT1"], '{"results": [' + ok),
        (9, 9, ["NCT1"], "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "response_id long, patient_id long, sent_nct_ids array<string>, body string")
    good, elems, whole = matching.parse_verdicts(df)
    assert sorted((r.response_id, r.position) for r in good.collect()) == [(1, 0), (6, 1)]
    reasons = {(r.response_id, r.position): r.reason for r in elems.collect()}
    assert reasons == {
        (2, 0): "nct_id not sent",
        (3, 0): "invalid overall",
        (4, 0): "invalid criteria",
        (5, 0): "unexpected keys",
        (6, 0): "not an object",
    }
    assert {r.response_id: r.reason for r in whole.collect()} == {
        7: "no results array",
        8: "invalid json",
        9: "not an object",
    }


def test_screening_of_candidates(spark):
    # Made-up replies of the model, most of them with a defect.
    def reply(overall="Eligible", **changes):
        return json.dumps({"overall": overall, "ineligible_criteria": [], "uncertain_criteria": [], "eligible_criteria": ["a"], **changes})

    cands = spark.createDataFrame([(1, ["N1", "N2", "N2", "N3", "N4"]), (2, ["N1"]), (3, []), (4, None)], "patient_id long, nct_ids array<string>")
    answers = [
        (1, 1, "N1", 5, "end_turn", reply("Uncertain")),
        (2, 1, "N1", 5, "end_turn", reply()),
        (3, 1, "N1", 9, "refusal", None),
        (4, 1, "N2", 1, "end_turn", reply("eligible")),
        (5, 1, "N2", 2, "max_tokens", reply()[:-9]),
        (6, 1, "N3", 1, "end_turn", reply(eligible_criteria="a")),
        (7, 2, "N9", 1, "end_turn", reply()),
        (8, 2, "N1", 1, "end_turn", "[]"),
    ]
    rows = [(i, p, n, dt.datetime(2024, 1, day), stop, body) for i, p, n, day, stop, body in answers]
    typed = matching.parse_answers(spark.createDataFrame(rows, "answer_id long, patient_id long, nct_id string, answered_at timestamp, stop_reason string, body string"))
    got = matching.screening_results(matching.screened_pairs(cands), typed).orderBy("patient_id", "nct_id").collect()
    assert [(r.patient_id, r.nct_id, r.state, r.problem, r.overall, r.eligible_criteria) for r in got] == [
        (1, "N1", "judged", None, "Eligible", ["a"]),
        (1, "N2", "failed", "cut off", None, None),
        (1, "N3", "failed", "invalid eligible_criteria", None, None),
        (1, "N4", "open", None, None, None),
        (2, "N1", "failed", "no json object", None, None),
    ]


def test_every_reply_is_used_or_written_aside(spark, any_dir, tmp_path):
    results = M.eligibility_screening(spark, any_dir, str(tmp_path / "out"))
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    answers = spark.read.parquet(f"{any_dir}/screening_answers.parquet")
    judged = results.where("state = 'judged'").select("patient_id", "nct_id")
    usable = answers.join(aside.select("answer_id"), "answer_id", "left_anti")
    assert {tuple(r) for r in usable.select("patient_id", "nct_id").collect()} == {tuple(r) for r in judged.collect()}
    listed = M.patient_candidates(spark, any_dir).selectExpr("patient_id", "explode(array_distinct(nct_ids)) nct_id")
    assert sorted(map(tuple, listed.collect())) == sorted((r.patient_id, r.nct_id) for r in results.collect())


def test_cost_of_a_request(spark):
    prompts = spark.createDataFrame([(1, "two words"), (2, "")], "patient_id long, prompt_body string")
    cost = {r.patient_id: r for r in matching.request_cost(prompts, 5.0, 25.0, 1000, instructions="One, two 1234").collect()}
    assert [cost[i].input_tokens for i in (1, 2)] == [5 + 3, 5]
    assert cost[1].input_cost == pytest.approx(8 * 5 / 1e6)
    assert cost[1].max_total_cost == pytest.approx(8 * 5 / 1e6 + 0.025)
