"""Matching jobs: patient profiles, candidate trials, screening prompts and model verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import matching
from trialscope.sources.tables import new_run_dir, read_table, staged

# Price of screening, per million tokens, and the output-token ceiling of one request.
INPUT_PRICE_PER_MTOK = 5.00
OUTPUT_PRICE_PER_MTOK = 25.00
MAX_OUTPUT_TOKENS = 32000


def _valid_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = matching.validate_patients(read_table(spark, tables_dir, "patients"))
    return checked.filter("valid")


def patients_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every patient marked valid or rejected with its reason; rejected profiles are written aside."""
    checked = matching.validate_patients(read_table(spark, tables_dir, "patients")).drop("condition")
    out = out_dir or new_run_dir(spark, "patients")
    checked.filter(~F.col("valid")).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/quarantine")
    return checked


def patient_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials passing each valid patient's condition, sex and age; ids when at most twenty."""
    return matching.candidates(
        _valid_patients(spark, tables_dir),
        read_table(spark, tables_dir, "synonym_cache"),
        read_table(spark, tables_dir, "trials"),
    )


def match_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening prompt body of every patient with one to twenty candidates."""
    valid = _valid_patients(spark, tables_dir)
    trials = read_table(spark, tables_dir, "trials")
    cands = matching.candidates(valid, read_table(spark, tables_dir, "synonym_cache"), trials)
    return matching.prompt_bodies(valid, cands, trials)


def match_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price of each screening request: input tokens, input cost, output ceiling, total."""
    return matching.request_cost(
        match_prompt(spark, tables_dir), INPUT_PRICE_PER_MTOK, OUTPUT_PRICE_PER_MTOK, MAX_OUTPUT_TOKENS
    )


def trials_by_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening columns of the trials sent with each verdict request, in sent order."""
    responses = read_table(spark, tables_dir, "verdict_responses")
    slots = responses.select("response_id", F.posexplode("sent_nct_ids").alias("position", "nct_id"))
    unique = matching.screening_rows(read_table(spark, tables_dir, "trials"), slots)
    return slots.join(unique, "nct_id").select(
        "response_id", F.col("position").cast("int").alias("position"), *matching.SCREENING_COLUMNS
    )


def verdict_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed verdict rows of all model responses; rejected responses and elements written aside."""
    out = out_dir or new_run_dir(spark, "verdicts")
    good, bad_elems, bad_responses = matching.parse_verdicts(read_table(spark, tables_dir, "verdict_responses"))
    bad_responses.write.mode("errorifexists").parquet(f"{out}/quarantine_responses")
    bad_elems.write.mode("errorifexists").parquet(f"{out}/quarantine_verdicts")
    good.write.mode("errorifexists").parquet(f"{out}/verdicts")
    return spark.read.schema(good.schema).parquet(f"{out}/verdicts")


def eligibility_screening(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model's verdict on every patient and candidate trial, from its recorded replies.

    Pairs without a usable reply are listed too, as "failed" or "open".  Replies with a problem,
    and those on trials that are no candidates of the patient, are written aside with the reason.
    """
    out = (out_dir or new_run_dir(spark, "screening")).rstrip("/")
    pairs = staged(matching.screened_pairs(patient_candidates(spark, tables_dir)), "screened-pairs")
    answers = staged(matching.parse_answers(read_table(spark, tables_dir, "screening_answers")), "screening-replies")
    stray = answers.join(pairs, ["patient_id", "nct_id"], "left_anti").withColumn("problem", F.lit("no candidate"))
    bad = answers.join(pairs, ["patient_id", "nct_id"], "left_semi").where("problem is not null")
    columns = ["answer_id", "patient_id", "nct_id", "answered_at", "problem", "body"]
    stray.select(*columns).unionByName(bad.select(*columns)).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return matching.screening_results(pairs, answers)


def match_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last verdict for each sent candidate, ranked Eligible, Uncertain, Ineligible."""
    responses = read_table(spark, tables_dir, "verdict_responses")
    good, _, _ = matching.parse_verdicts(responses)
    return matching.merge_verdicts(responses, good)


def match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible, uncertain and ineligible counts per response not rejected whole."""
    responses = read_table(spark, tables_dir, "verdict_responses")
    good, _, bad_responses = matching.parse_verdicts(responses)
    return matching.verdict_counts(responses, good, bad_responses)


def patient_prefill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient profiles with the values read from uploaded files merged in."""
    return matching.prefill(read_table(spark, tables_dir, "patients"))
