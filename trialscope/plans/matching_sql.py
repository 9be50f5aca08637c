"""Independent DuckDB statements of the matching jobs, used as their tests.

Candidate search pairs every valid patient with every trials row (the
nested loop the Spark job avoids); verdicts are read with DuckDB's JSON
functions over the raw response text.
"""

from trialscope.plans.registry_sql import DEDUPE_TRIALS_SQL
from trialscope.plans.search_sql import _dec, _strip

_PATIENTS = f"""
pv AS (
  SELECT patient_id, condition, upper({_strip('sex')}) AS sx, {_dec(_strip('age'))} AS a,
         coalesce({_strip('notes')}, '') AS notes_norm
  FROM patients
),
pr AS (
  SELECT *, CASE WHEN sx IS NULL OR sx NOT IN ('MALE', 'FEMALE') THEN 'sex'
                 WHEN NOT coalesce(isfinite(a) AND a BETWEEN 0 AND 130, false) THEN 'age' END AS reason
  FROM pv
)"""

PATIENTS_VALIDATE_SQL = f"""
WITH {_PATIENTS}
SELECT patient_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN sx END AS sex_norm,
       CASE WHEN reason IS NULL THEN a END AS age_years, notes_norm
FROM pr
"""

_CANDIDATES = f"""
{_PATIENTS},
p AS (
  SELECT patient_id, sx, a, notes_norm, {_strip('condition')} AS cond,
         CAST(round_even(a * 365, 0) AS BIGINT) AS d
  FROM pr WHERE reason IS NULL
),
ct AS (
  SELECT p.patient_id, coalesce(c.term, p.cond) AS term
  FROM p LEFT JOIN synonym_cache c ON c.cache_key = lower(p.cond)
  WHERE p.cond <> ''
),
m AS (
  SELECT p.patient_id, t.nct_id FROM p, trials t
  WHERE (p.cond IS NULL OR p.cond = '' OR EXISTS (
           SELECT 1 FROM ct, unnest(list_concat(list_concat(t.conditions, t.keywords), t.mesh_terms)) AS u(x)
           WHERE ct.patient_id = p.patient_id AND lower(u.x) LIKE '%' || lower(ct.term) || '%'))
    AND t.sex IN (p.sx, 'ALL')
    AND (t.minimum_age_days IS NULL OR t.minimum_age_days < 0 OR t.minimum_age_days <= p.d)
    AND (t.maximum_age_days IS NULL OR t.maximum_age_days < 0 OR t.maximum_age_days >= p.d)
),
pc AS (
  SELECT p.patient_id, count(m.nct_id) AS total,
         CASE WHEN count(m.nct_id) = 0 THEN []::VARCHAR[]
              WHEN count(m.nct_id) <= 20 THEN list_sort(list(m.nct_id)) END AS nct_ids
  FROM p LEFT JOIN m ON m.patient_id = p.patient_id
  GROUP BY p.patient_id
)"""

PATIENT_CANDIDATES_SQL = f"WITH {_CANDIDATES} SELECT * FROM pc"

_DEDUPED = f"td AS ({DEDUPE_TRIALS_SQL})"


MATCH_PROMPT_SQL = f"""
WITH {_CANDIDATES}, {_DEDUPED},
slots AS (
  SELECT patient_id, unnest(nct_ids) AS nct_id, generate_subscripts(nct_ids, 1) AS pos
  FROM pc WHERE len(nct_ids) BETWEEN 1 AND 20
),
blocks AS (
  SELECT nct_id,
         'NCT ID: ' || nct_id || chr(10) || 'Title: ' || coalesce(brief_title, '') || chr(10) ||
         'Sex requirement: ' || coalesce(sex, 'ALL') || chr(10) ||
         'Minimum age (days): ' || CAST(minimum_age_days AS VARCHAR) || chr(10) ||
         'Maximum age (days): ' || CAST(maximum_age_days AS VARCHAR) || chr(10) ||
         'Brief summary: ' || coalesce(brief_summary, '') || chr(10) ||
         'Inclusion criteria: ' || coalesce(inclusion_criteria, '') || chr(10) ||
         'Exclusion criteria: ' || coalesce(exclusion_criteria, '') AS block
  FROM td
),
tt AS (
  SELECT s.patient_id, string_agg(b.block, chr(10) || chr(10) ORDER BY s.pos) AS trial_text
  FROM slots s JOIN blocks b ON b.nct_id = s.nct_id GROUP BY s.patient_id
)
SELECT p.patient_id,
       'Patient information:' || chr(10) || 'Age: ' || CAST(p.a AS VARCHAR) || ' years' || chr(10) ||
       'Sex: ' || p.sx ||
       CASE WHEN p.notes_norm <> '' THEN chr(10) || 'Additional information: ' || p.notes_norm ELSE '' END ||
       chr(10) || chr(10) || 'Trials:' || chr(10) || chr(10) || tt.trial_text AS prompt_body
FROM p JOIN tt ON tt.patient_id = p.patient_id
"""

TRIALS_BY_IDS_SQL = f"""
WITH {_DEDUPED},
slots AS (
  SELECT response_id, unnest(sent_nct_ids) AS nct_id, generate_subscripts(sent_nct_ids, 1) - 1 AS position
  FROM verdict_responses
)
SELECT s.response_id, CAST(s.position AS INTEGER) AS position, t.nct_id, t.brief_title, t.sex,
       t.minimum_age_days, t.maximum_age_days, t.brief_summary, t.inclusion_criteria, t.exclusion_criteria
FROM slots s JOIN td t ON t.nct_id = s.nct_id
"""

_VERDICTS = """
r AS (
  SELECT response_id, patient_id, sent_nct_ids, body,
         CASE WHEN NOT json_valid(body) THEN 'invalid json'
              WHEN json_type(body) <> 'OBJECT' THEN 'not an object'
              WHEN coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'no results array' END AS reason
  FROM verdict_responses
),
el AS (
  SELECT r.response_id, r.patient_id, r.sent_nct_ids, i AS position,
         json_extract(r.body, '$.results[' || i || ']') AS e
  FROM r, range(CAST(json_array_length(r.body, '$.results') AS BIGINT)) AS t(i)
  WHERE r.reason IS NULL
),
ck AS (
  SELECT *,
    CASE WHEN json_type(e) <> 'OBJECT' THEN 'not an object'
         WHEN list_sort(json_keys(e)) <> ['eligible_criteria', 'ineligible_criteria', 'nct_id', 'overall',
                                          'uncertain_criteria'] THEN 'unexpected keys'
         WHEN json_type(e, '$.nct_id') <> 'VARCHAR'
              OR NOT list_contains(sent_nct_ids, json_extract_string(e, '$.nct_id')) THEN 'nct_id not sent'
         WHEN json_type(e, '$.overall') <> 'VARCHAR'
              OR json_extract_string(e, '$.overall') NOT IN ('Eligible', 'Uncertain', 'Ineligible')
              THEN 'invalid overall'
         WHEN NOT (json_type(e, '$.ineligible_criteria') = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(e, '$.ineligible_criteria[*]'),
                                lambda v: json_type(v) = 'VARCHAR')), true)
               AND json_type(e, '$.uncertain_criteria') = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(e, '$.uncertain_criteria[*]'),
                                lambda v: json_type(v) = 'VARCHAR')), true)
               AND json_type(e, '$.eligible_criteria') = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(e, '$.eligible_criteria[*]'),
                                lambda v: json_type(v) = 'VARCHAR')), true)) THEN 'invalid criteria'
    END AS reason
  FROM el
),
v AS (
  SELECT response_id, patient_id, CAST(position AS INTEGER) AS position,
         json_extract_string(e, '$.nct_id') AS nct_id, json_extract_string(e, '$.overall') AS overall,
         coalesce(json_extract_string(e, '$.ineligible_criteria[*]'), []) AS ineligible_criteria,
         coalesce(json_extract_string(e, '$.uncertain_criteria[*]'), []) AS uncertain_criteria,
         coalesce(json_extract_string(e, '$.eligible_criteria[*]'), []) AS eligible_criteria
  FROM ck WHERE reason IS NULL
)"""

VERDICT_PARSE_SQL = f"WITH {_VERDICTS} SELECT * FROM v"

MATCH_MERGE_SQL = f"""
WITH {_VERDICTS},
sent AS (SELECT DISTINCT response_id, patient_id, unnest(sent_nct_ids) AS nct_id FROM verdict_responses),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id, nct_id ORDER BY position DESC) AS k FROM v
  ) WHERE k = 1
),
j AS (
  SELECT s.response_id, s.patient_id, s.nct_id, l.overall, l.ineligible_criteria, l.uncertain_criteria,
         l.eligible_criteria
  FROM sent s JOIN last l ON l.response_id = s.response_id AND l.nct_id = s.nct_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY response_id ORDER BY
         CASE overall WHEN 'Eligible' THEN 1 WHEN 'Uncertain' THEN 2 WHEN 'Ineligible' THEN 3 ELSE 4 END,
         nct_id) AS INTEGER) AS rank
FROM j
"""

MATCH_SUMMARY_SQL = f"""
WITH {_VERDICTS}
SELECT r.response_id,
       count(v.overall) FILTER (WHERE v.overall = 'Eligible') AS eligible,
       count(v.overall) FILTER (WHERE v.overall = 'Uncertain') AS uncertain,
       count(v.overall) FILTER (WHERE v.overall = 'Ineligible') AS ineligible
FROM r LEFT JOIN v ON v.response_id = r.response_id
WHERE r.reason IS NULL
GROUP BY r.response_id
"""

PATIENT_PREFILL_SQL = f"""
SELECT patient_id,
  CASE WHEN extracted IS NOT NULL AND coalesce(extracted.age, '') <> '' THEN extracted.age ELSE age END AS age,
  CASE WHEN extracted IS NOT NULL AND extracted.sex IN ('MALE', 'FEMALE') THEN extracted.sex ELSE sex END AS sex,
  CASE WHEN extracted IS NOT NULL AND coalesce(extracted.condition, '') <> '' THEN extracted.condition
       ELSE condition END AS condition,
  CASE WHEN extracted IS NOT NULL AND coalesce(extracted.notes, '') <> '' THEN
         CASE WHEN coalesce({_strip('notes')}, '') <> ''
              THEN {_strip('notes')} || chr(10) || chr(10) || extracted.notes ELSE extracted.notes END
       ELSE notes END AS notes
FROM patients
"""
