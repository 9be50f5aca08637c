"""Patient-to-trial matching: profiles, hard-criteria candidates, prompts and verdicts.

Candidates are found for a whole table of patients at once.  A patient's
hard criteria are a condition (expanded to search terms), a sex and an age;
the answer is the number of matching trials rows and, when there are at
most twenty, their ids.  Counting per patient by pairing every patient with
every trial would be quadratic, and a common condition or a patient without
a condition would pair with a large share of the registry.  Instead:

* the condition is matched once per distinct condition key, not per
  patient, as an n-gram equi-join of LIKE patterns against the distinct
  term values of the registry;
* sex becomes an equality on the patient's sex (trials open to ALL are
  listed under both sexes);
* the age test "minimum <= age <= maximum" becomes an equality on dyadic
  blocks (``functions.intervals``), so matching trials are *counted* per
  (condition, sex, block) with map-side combining and summed over the 17
  blocks enclosing a patient's age;
* ids are only gathered for patient keys whose total is at most the cap,
  and only from blocks whose own count is at most the cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.intervals import DOMAIN_MAX, dyadic_cover, enclosing_blocks
from trialscope.functions.text import is_finite, like_contains, parse_decimal, ustrip
from trialscope.operators import maintenance, textmatch
from trialscope.sources.tables import staged

MAX_AGE_YEARS = 130
# Largest candidate list returned with a patient (and sent for screening).
CANDIDATE_CAP = 20
SEXES = ["MALE", "FEMALE"]
VERDICTS = ["Eligible", "Uncertain", "Ineligible"]
VERDICT_KEYS = ["eligible_criteria", "ineligible_criteria", "nct_id", "overall", "uncertain_criteria"]
CRITERIA = ["ineligible_criteria", "uncertain_criteria", "eligible_criteria"]
# Condition key of patients without a condition: every trial passes the condition test.
NO_CONDITION = ""


def validate_patients(patients: DataFrame) -> DataFrame:
    """(patient_id, valid, reason, sex_norm, age_years, notes_norm, condition).

    First failure wins: sex must be MALE or FEMALE after stripping and
    upper-casing; then age must be a finite decimal in 0..130.
    """
    sex = F.upper(ustrip(F.col("sex")))
    age = parse_decimal(F.col("age"))
    age_ok = F.coalesce(is_finite(age) & age.between(0, MAX_AGE_YEARS), F.lit(False))
    reason = F.when(~F.coalesce(sex.isin(SEXES), F.lit(False)), F.lit("sex")).when(~age_ok, F.lit("age"))
    staged = patients.select(
        "patient_id", "condition", sex.alias("_sex"), age.alias("_age"), reason.alias("reason"), "notes"
    )
    valid = F.col("reason").isNull()
    return staged.select(
        "patient_id",
        valid.alias("valid"),
        "reason",
        F.when(valid, F.col("_sex")).alias("sex_norm"),
        F.when(valid, F.col("_age")).alias("age_years"),
        F.coalesce(ustrip(F.col("notes")), F.lit("")).alias("notes_norm"),
        "condition",
    )


def condition_key(condition: Column) -> Column:
    """Stripped, lower-cased condition; NO_CONDITION when null or blank."""
    return F.coalesce(F.lower(ustrip(condition)), F.lit(NO_CONDITION))


def _condition_patterns(keys: DataFrame, cache: DataFrame) -> DataFrame:
    """(cond_key, literal, pattern) for each non-empty key: its cached terms, else its own text."""
    cached = cache.select(F.col("cache_key").alias("cond_key"), F.col("term"))
    j = keys.filter(F.col("cond_key") != NO_CONDITION).join(cached, "cond_key", "left")
    term = F.coalesce(F.col("term"), F.col("cond_text"))
    return j.select(
        "cond_key", F.lower(term).alias("literal"), like_contains(term).alias("pattern")
    ).distinct()


def _terms_key() -> Column:
    """Key of a row's term lists: rows of one study stored twice may name different conditions."""
    return F.xxhash64("conditions", "keywords", "mesh_terms")


def _term_index(trials: DataFrame) -> DataFrame:
    """Distinct (value, nct_id, tkey): lower-cased conditions, keywords and mesh terms of each row."""
    terms = F.transform(F.concat("conditions", "keywords", "mesh_terms"), lambda x: F.lower(x))
    rows = trials.select("nct_id", _terms_key().alias("tkey"), F.explode(F.array_distinct(terms)).alias("value"))
    return rows.filter(F.col("value").isNotNull()).distinct()


def _age_bounds(trials: DataFrame) -> DataFrame:
    """Trials rows with their admitted sexes and clamped day bounds [lo, hi]."""
    lo = F.when(F.col("minimum_age_days").isNull() | (F.col("minimum_age_days") < 0), F.lit(0)).otherwise(
        F.col("minimum_age_days")
    )
    hi = F.when(F.col("maximum_age_days").isNull() | (F.col("maximum_age_days") < 0), F.lit(DOMAIN_MAX)).otherwise(
        F.least(F.col("maximum_age_days"), F.lit(DOMAIN_MAX))
    )
    psex = (
        F.when(F.col("sex") == "ALL", F.array(*[F.lit(s) for s in SEXES]))
        .when(F.col("sex").isin(SEXES), F.array(F.col("sex")))
        .otherwise(F.array().cast("array<string>"))
    )
    return trials.select(
        "nct_id",
        _terms_key().alias("tkey"),
        F.explode(psex).alias("psex"),
        lo.cast("bigint").alias("lo"),
        hi.cast("bigint").alias("hi"),
    ).filter(F.col("lo") <= F.col("hi"))


def candidate_blocks(keys: DataFrame, cache: DataFrame, trials: DataFrame) -> DataFrame:
    """(cond_key, psex, b, nct_id): one row per condition key, trials row, sex and cover block."""
    pats = _condition_patterns(keys, cache)
    index = _term_index(trials)
    hits = textmatch.like_matches(
        pats.select(F.col("cond_key").alias("pid"), "literal", "pattern"), index.select("value").distinct()
    )
    matched = hits.join(index, "value").select(F.col("pid").alias("cond_key"), "nct_id", "tkey").distinct()
    rows = _age_bounds(trials)
    # Rows equal in nct_id and term lists pass the condition test alike; copies each count.
    allrows = matched.join(rows, ["nct_id", "tkey"])
    # Patients without a condition pass the condition test with every trials row.
    # The semi join's right side is the distinct of one constant: at most one
    # row, so broadcasting it is bounded and no shuffle of the rows is needed.
    no_condition = keys.filter(F.col("cond_key") == NO_CONDITION).select("cond_key").distinct()
    everyone = rows.withColumn("cond_key", F.lit(NO_CONDITION)).join(F.broadcast(no_condition), "cond_key", "left_semi")
    allrows = allrows.unionByName(everyone.select(*allrows.columns))
    return allrows.select(
        "cond_key", "psex", "nct_id", F.explode(dyadic_cover(F.col("lo"), F.col("hi"))).alias("b")
    )


def candidates(valid: DataFrame, cache: DataFrame, trials: DataFrame, cap: int = CANDIDATE_CAP) -> DataFrame:
    """(patient_id, total, nct_ids) for every valid patient; ids only when total <= cap."""
    pats = valid.select(
        "patient_id",
        condition_key(F.col("condition")).alias("cond_key"),
        ustrip(F.col("condition")).alias("cond_text"),
        F.col("sex_norm").alias("psex"),
        F.bround(F.col("age_years") * 365, 0).cast("bigint").alias("d"),
    )
    keys = pats.select("cond_key", "cond_text").dropDuplicates(["cond_key"])
    # Counts and ids both come from the matched blocks: they are written once, so the condition match runs once.
    blocks = staged(candidate_blocks(keys, cache, trials), "candidate-blocks")
    counts = blocks.groupBy("cond_key", "psex", "b").agg(F.count(F.lit(1)).alias("n"))
    pkeys = pats.select("cond_key", "psex", "d").distinct()
    enc = pkeys.select("cond_key", "psex", "d", F.explode(enclosing_blocks(F.col("d"))).alias("b"))
    enc_n = enc.join(counts, ["cond_key", "psex", "b"], "left")
    totals = enc_n.groupBy("cond_key", "psex", "d").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))
    # Only blocks of keys under the cap are opened, and each such block holds at most ``cap`` rows.
    small = totals.filter((F.col("total") > 0) & (F.col("total") <= cap)).select("cond_key", "psex", "d")
    need = enc_n.filter(F.col("n").isNotNull()).join(small, ["cond_key", "psex", "d"], "left_semi")
    # Larger blocks are never opened.  Limiting all blocks to the cap keeps their rows from being shuffled.
    in_block = Window.partitionBy("cond_key", "psex", "b").orderBy("nct_id")
    opened = blocks.withColumn("place", F.row_number().over(in_block)).filter(F.col("place") <= cap).drop("place")
    ids = need.join(opened, ["cond_key", "psex", "b"]).groupBy("cond_key", "psex", "d").agg(
        F.array_sort(F.collect_list("nct_id")).alias("ids")
    )
    per_key = totals.join(ids, ["cond_key", "psex", "d"], "left").select(
        "cond_key",
        "psex",
        "d",
        "total",
        F.when(F.col("total") == 0, F.array().cast("array<string>"))
        .when(F.col("total") <= cap, F.col("ids"))
        .alias("nct_ids"),
    )
    return pats.join(per_key, ["cond_key", "psex", "d"]).select("patient_id", "total", "nct_ids")


# --------------------------------------------------------------------------
# Prompt text


def python_float_text(x: Column) -> Column:
    """A double as Python's repr prints it, for values below 1e16 ('34.0', '7.25', '1e-05')."""
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    positional = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci_mant = F.regexp_replace(mant, r"\.0$", "")
    sci = F.concat(sci_mant, F.lit("e-"), F.lpad((-exp).cast("string"), 2, "0"))
    big = F.format_string("%.1f", x)
    return (
        F.when(~s.contains("E"), s)
        .when(exp >= 7, big)
        .when(exp >= -4, positional)
        .otherwise(sci)
    )


def patient_block(age_years: Column, sex: Column, notes: Column) -> Column:
    lines = F.array(
        F.concat(F.lit("Age: "), python_float_text(age_years), F.lit(" years")),
        F.concat(F.lit("Sex: "), sex),
        F.when(notes != "", F.concat(F.lit("Additional information: "), notes)),
    )
    return F.array_join(lines, "\n")


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def trial_block() -> Column:
    """The eight-line description of one trial sent for screening."""
    return F.concat(
        F.lit("NCT ID: "), F.col("nct_id"),
        F.lit("\nTitle: "), _text("brief_title"),
        F.lit("\nSex requirement: "), F.coalesce(F.col("sex"), F.lit("ALL")),
        F.lit("\nMinimum age (days): "), F.coalesce(F.col("minimum_age_days").cast("string"), F.lit("None")),
        F.lit("\nMaximum age (days): "), F.coalesce(F.col("maximum_age_days").cast("string"), F.lit("None")),
        F.lit("\nBrief summary: "), _text("brief_summary"),
        F.lit("\nInclusion criteria: "), _text("inclusion_criteria"),
        F.lit("\nExclusion criteria: "), _text("exclusion_criteria"),
    )


SCREENING_COLUMNS = [
    "nct_id",
    "brief_title",
    "sex",
    "minimum_age_days",
    "maximum_age_days",
    "brief_summary",
    "inclusion_criteria",
    "exclusion_criteria",
]


def screening_rows(trials: DataFrame, ids: DataFrame) -> DataFrame:
    """Screening columns of the studies in ``ids``, one row per study as ``dedupe_trials`` keeps it.

    Only the wanted studies and columns reach the dedupe shuffle; rows tied
    on (retrieved_at, trial, overall_status) may be any of them.
    """
    cols = list(dict.fromkeys([*SCREENING_COLUMNS, "retrieved_at", "trial", "overall_status"]))
    wanted = trials.select(*cols).join(ids.select("nct_id").distinct(), "nct_id", "left_semi")
    return maintenance.dedupe_trials(wanted).select(*SCREENING_COLUMNS)


def prompt_bodies(valid: DataFrame, cands: DataFrame, trials: DataFrame, cap: int = CANDIDATE_CAP) -> DataFrame:
    """(patient_id, prompt_body) for patients with 1..cap candidates, trials in list order."""
    listed = cands.filter((F.size("nct_ids") >= 1) & (F.size("nct_ids") <= cap))
    slots = listed.select("patient_id", F.posexplode("nct_ids").alias("pos", "nct_id"))
    blocks = screening_rows(trials, slots).select("nct_id", trial_block().alias("block"))
    per_patient = slots.join(blocks, "nct_id").groupBy("patient_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "block"))), lambda s: s["block"]), "\n\n"
        ).alias("trial_text")
    )
    people = valid.select("patient_id", patient_block(F.col("age_years"), F.col("sex_norm"), F.col("notes_norm")).alias("pb"))
    return per_patient.join(people, "patient_id").select(
        "patient_id",
        F.concat(F.lit("Patient information:\n"), F.col("pb"), F.lit("\n\nTrials:\n\n"), F.col("trial_text")).alias(
            "prompt_body"
        ),
    )


# Sent with every screening prompt, before the patient and the trials.
SCREENING_INSTRUCTIONS = """\
You compare one patient with clinical trials. For each trial, go through its inclusion and exclusion criteria \
and sort them by what the patient information says: criteria the patient meets, criteria the patient fails, and \
criteria that can't be decided from it. Call the patient Ineligible for a trial if any criterion fails, Uncertain \
if none fails but some can't be decided, and Eligible otherwise. Never assume what isn't stated. Answer with a JSON \
object only: {"results": [{"nct_id": "", "overall": "", "ineligible_criteria": [], "uncertain_criteria": [], \
"eligible_criteria": []}]}, with one entry for each trial."""

# Token estimate: pieces a byte-pair tokenizer splits text into at least
# (letter runs, digit runs of up to three, single other symbols), and no
# fewer than one token per four UTF-8 bytes.
_PIECES = r"\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def estimated_tokens(text: Column) -> Column:
    pieces = F.size(F.regexp_extract_all(text, F.lit(_PIECES), 0))
    by_bytes = F.ceil(F.octet_length(text) / 4)
    return F.greatest(pieces.cast("bigint"), by_bytes.cast("bigint"))


def request_cost(
    prompts: DataFrame,
    input_price_per_mtok: float,
    output_price_per_mtok: float,
    max_output_tokens: int,
    instructions: str = SCREENING_INSTRUCTIONS,
) -> DataFrame:
    """(patient_id, input_tokens, input_cost, max_output_cost, max_total_cost) per prompt.

    ``instructions`` is the fixed text sent with every prompt.
    """
    tokens = estimated_tokens(F.col("prompt_body")) + estimated_tokens(F.lit(instructions))
    staged = prompts.select("patient_id", tokens.alias("input_tokens"))
    input_cost = F.col("input_tokens") * F.lit(input_price_per_mtok) / F.lit(1_000_000)
    max_out = F.lit(max_output_tokens * output_price_per_mtok / 1_000_000)
    return staged.select(
        "patient_id",
        "input_tokens",
        input_cost.alias("input_cost"),
        max_out.alias("max_output_cost"),
        (input_cost + max_out).alias("max_total_cost"),
    )


# --------------------------------------------------------------------------
# Verdicts


def _is_string(v: str) -> str:
    return f"coalesce(schema_of_variant({v}) = 'STRING', false)"


def _string_array(v: str) -> str:
    arr = f"try_variant_get({v}, '$', 'array<variant>')"
    return f"coalesce({arr} IS NOT NULL AND forall({arr}, e -> {_is_string('e')}), false)"


def parse_verdicts(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(verdict rows, quarantined elements, quarantined responses) of raw model responses.

    A response must be a JSON object with an array ``results``; each element
    must be an object with exactly the five verdict keys, a sent nct_id, an
    allowed ``overall`` and three arrays of strings.
    """
    doc = F.expr("try_parse_json(body)")
    staged = responses.select("response_id", "patient_id", "sent_nct_ids", "body", doc.alias("doc"))
    results = F.expr("try_variant_get(doc, '$.results', 'array<variant>')")
    is_object = F.expr("coalesce(startswith(schema_of_variant(doc), 'OBJECT'), false)")
    whole = (
        F.when(F.col("doc").isNull(), F.lit("invalid json"))
        .when(~is_object, F.lit("not an object"))
        .when(results.isNull(), F.lit("no results array"))
    )
    staged = staged.select("*", whole.alias("reason"), results.alias("results"))
    bad_responses = staged.filter(F.col("reason").isNotNull()).select("response_id", "patient_id", "reason", "body")
    elems = staged.filter(F.col("reason").isNull()).select(
        "response_id", "patient_id", "sent_nct_ids", F.posexplode("results").alias("position", "e")
    )
    fields = F.expr("try_variant_get(e, '$', 'map<string, variant>')")
    elems = elems.select("*", fields.alias("m"))
    keys_ok = F.array_sort(F.map_keys("m")) == F.array(*[F.lit(k) for k in VERDICT_KEYS])
    nct = F.expr("try_variant_get(m['nct_id'], '$', 'string')")
    nct_ok = F.expr(_is_string("m['nct_id']")) & F.coalesce(F.array_contains("sent_nct_ids", nct), F.lit(False))
    overall = F.expr("try_variant_get(m['overall'], '$', 'string')")
    overall_ok = F.expr(_is_string("m['overall']")) & F.coalesce(overall.isin(VERDICTS), F.lit(False))
    arrays_ok = None
    for c in CRITERIA:
        ok = F.expr(_string_array(f"m['{c}']"))
        arrays_ok = ok if arrays_ok is None else arrays_ok & ok
    reason = (
        F.when(F.col("m").isNull(), F.lit("not an object"))
        .when(~keys_ok, F.lit("unexpected keys"))
        .when(~nct_ok, F.lit("nct_id not sent"))
        .when(~overall_ok, F.lit("invalid overall"))
        .when(~arrays_ok, F.lit("invalid criteria"))
    )
    checked = elems.select("*", reason.alias("reason"))
    good = checked.filter(F.col("reason").isNull()).select(
        "response_id",
        "patient_id",
        F.col("position").cast("int").alias("position"),
        nct.alias("nct_id"),
        overall.alias("overall"),
        *[F.expr(f"try_variant_get(m['{c}'], '$', 'array<string>')").alias(c) for c in CRITERIA],
    )
    bad_elems = checked.filter(F.col("reason").isNotNull()).select(
        "response_id", "patient_id", F.col("position").cast("int").alias("position"), "reason",
        F.expr("to_json(e)").alias("element"),
    )
    return good, bad_elems, bad_responses


def parse_answers(answers: DataFrame) -> DataFrame:
    """Recorded replies of the model on one patient and one trial each, typed, with ``problem`` null where usable.

    A usable reply ended by itself and is a JSON object with an allowed ``overall`` and
    three arrays of strings.  Of a reply with a problem only its ids and time are kept.
    """
    staged_rows = answers.select(
        "answer_id", "patient_id", "nct_id", "answered_at", "stop_reason", "body",
        F.expr("try_variant_get(try_parse_json(body), '$', 'map<string, variant>')").alias("m"),
    )
    overall = F.expr("try_variant_get(m['overall'], '$', 'string')")
    overall_ok = F.expr(_is_string("m['overall']")) & F.coalesce(overall.isin(VERDICTS), F.lit(False))
    problem = (
        F.when(F.col("stop_reason") == "refusal", F.lit("refused"))
        .when(F.col("stop_reason") == "max_tokens", F.lit("cut off"))
        .when(F.col("m").isNull(), F.lit("no json object"))
        .when(~overall_ok, F.lit("invalid overall"))
    )
    for c in CRITERIA:
        problem = problem.when(~F.expr(_string_array(f"m['{c}']")), F.lit(f"invalid {c}"))
    checked = staged_rows.withColumn("problem", problem)
    usable = F.col("problem").isNull()
    return checked.select(
        "answer_id", "patient_id", "nct_id", "answered_at", "problem", F.when(usable, overall).alias("overall"),
        *[F.when(usable, F.expr(f"try_variant_get(m['{c}'], '$', 'array<string>')")).alias(c) for c in CRITERIA], "body",
    )


def screened_pairs(cands: DataFrame) -> DataFrame:
    """Distinct (patient_id, nct_id) of the listed candidates."""
    return cands.select("patient_id", F.explode(F.array_distinct("nct_ids")).alias("nct_id"))


def screening_results(pairs: DataFrame, answers: DataFrame) -> DataFrame:
    """Every pair of patient and candidate trial with the state of its screening.

    ``state`` is "judged" where a usable reply exists (the latest one counts), "failed" where all
    replies have a problem (``problem`` names the latest one's), and "open" without any reply.
    Pairs that aren't judged can be sent again.  ``answers`` comes from ``parse_answers``.
    """
    reply = F.struct("problem", "overall", *CRITERIA, "answered_at")
    # A usable reply wins over any other, then the latest, then the greatest id.
    order = F.struct(F.col("problem").isNull().alias("usable"), "answered_at", "answer_id")
    best = answers.groupBy("patient_id", "nct_id").agg(F.max_by(reply, order).alias("reply"))
    state = F.when(F.col("reply").isNull(), "open").when(F.col("reply.problem").isNull(), "judged").otherwise("failed")
    return pairs.join(best, ["patient_id", "nct_id"], "left").select("patient_id", "nct_id", state.alias("state"), "reply.*")


def merge_verdicts(responses: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Last verdict per (response, sent id), ranked Eligible, Uncertain, Ineligible, then nct_id."""
    sent = responses.select("response_id", "patient_id", F.explode(F.array_distinct("sent_nct_ids")).alias("nct_id"))
    last = verdicts.groupBy("response_id", "nct_id").agg(
        F.max_by(F.struct("overall", *CRITERIA), F.col("position")).alias("v")
    )
    j = sent.join(last, ["response_id", "nct_id"])
    order = F.coalesce(
        F.array_position(F.array(*[F.lit(v) for v in VERDICTS]), F.col("v.overall")), F.lit(len(VERDICTS) + 1)
    )
    w = Window.partitionBy("response_id").orderBy(order, F.col("nct_id"))
    return j.select(
        "response_id",
        "patient_id",
        "nct_id",
        F.col("v.overall").alias("overall"),
        *[F.col(f"v.{c}").alias(c) for c in CRITERIA],
        F.row_number().over(w).cast("int").alias("rank"),
    )


def verdict_counts(responses: DataFrame, verdicts: DataFrame, bad_responses: DataFrame) -> DataFrame:
    """(response_id, eligible, uncertain, ineligible) for every response not rejected whole."""
    ok = responses.select("response_id").join(bad_responses.select("response_id"), "response_id", "left_anti")
    counts = verdicts.groupBy("response_id").agg(
        *[F.count_if(F.col("overall") == v).alias(v.lower()) for v in VERDICTS]
    )
    j = ok.join(counts, "response_id", "left")
    return j.select("response_id", *[F.coalesce(F.col(v.lower()), F.lit(0)).cast("bigint").alias(v.lower()) for v in VERDICTS])


def prefill(patients: DataFrame) -> DataFrame:
    """Patient fields merged with values read from an uploaded file (stated values win)."""
    x = F.col("extracted")

    def stated(field: str) -> Column:
        v = x[field]
        return v.isNotNull() & (v != "")

    own_notes = F.coalesce(ustrip(F.col("notes")), F.lit(""))
    appended = F.when(own_notes != "", F.concat(own_notes, F.lit("\n\n"), x["notes"])).otherwise(x["notes"])
    has = x.isNotNull()
    return patients.select(
        "patient_id",
        F.when(has & stated("age"), x["age"]).otherwise(F.col("age")).alias("age"),
        F.when(has & F.coalesce(x["sex"].isin(SEXES), F.lit(False)), x["sex"]).otherwise(F.col("sex")).alias("sex"),
        F.when(has & stated("condition"), x["condition"]).otherwise(F.col("condition")).alias("condition"),
        F.when(has & stated("notes"), appended).otherwise(F.col("notes")).alias("notes"),
    )
