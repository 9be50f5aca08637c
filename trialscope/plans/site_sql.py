"""Independent DuckDB statements of the site display and audit jobs, used as their tests."""

from trialscope.functions.display import LABEL_OVERRIDES
from trialscope.operators.sqlguard import FORBIDDEN_KEYWORDS
from trialscope.plans.search_sql import _WS, _strip

LOCATION_SUMMARY_SQL = """
WITH l AS (
  SELECT nct_id, list_transform(locations, lambda x: concat_ws(', ', nullif(x.city, ''), nullif(x.state, ''),
                                                         nullif(x.country, ''))) AS labels
  FROM trials
), k AS (
  SELECT nct_id, list_filter(labels, lambda x, i: x <> '' AND NOT list_contains(labels[1:i - 1], x)) AS kept FROM l
)
SELECT nct_id,
       CASE WHEN len(kept) = 0 THEN ''
            WHEN len(kept) > 3 THEN array_to_string(kept[1:3], '; ') || ' (+' || CAST(len(kept) - 3 AS VARCHAR) || ' more)'
            ELSE array_to_string(kept, '; ') END AS location_summary
FROM k
"""

_OVERRIDES = " ".join(f"WHEN '{k}' THEN '{v.replace(chr(39), chr(39) * 2)}'" for k, v in LABEL_OVERRIDES.items())

LABELIZE_SQL = f"""
WITH codes AS (
  SELECT DISTINCT code FROM (
    SELECT overall_status AS code FROM trials
    UNION ALL SELECT study_type FROM trials
    UNION ALL SELECT lead_sponsor_class FROM trials
    UNION ALL SELECT unnest(phases) FROM trials
  ) WHERE code IS NOT NULL AND code <> ''
)
SELECT code, CASE code {_OVERRIDES}
  ELSE array_to_string(list_transform(string_split(lower(code), '_'), lambda p: upper(p[1]) || p[2:]), ' ') END AS label
FROM codes
"""

_LF = "chr(10)"

TRIAL_DETAIL_TEXT_SQL = f"""
SELECT nct_id,
  array_to_string(list_transform(interventions,
      lambda i: coalesce(i.type, 'null') || ': ' || coalesce(i.name, 'null')), {_LF}) AS interventions_text,
  array_to_string(list_transform(locations[1:15],
      lambda l: coalesce(l.facility, 'null') || ' — ' || coalesce(l.city, 'null') || ', ' || coalesce(l.state, 'null')
                || ', ' || coalesce(l.country, 'null') || ' (' || coalesce(l.status, 'null') || ')'), {_LF}) AS locations_text,
  array_to_string(list_transform(secondary_outcomes,
      lambda o: coalesce(o.measure, 'null') || ' — ' || coalesce(o.time_frame, 'null')), {_LF}) AS outcomes_text,
  coalesce(lead_sponsor, '') || ' (' || coalesce(lead_sponsor_class, '') || ')' AS sponsor_text,
  array_to_string(phases, ', ') AS phases_text,
  CASE WHEN healthy_volunteers THEN 'Yes' WHEN NOT healthy_volunteers THEN 'No' ELSE '' END AS healthy_volunteers_text,
  CASE WHEN has_results THEN 'Yes' ELSE 'No' END AS has_results_text
FROM trials
"""

REGISTRY_STATS_SQL = """
WITH c AS (
  SELECT l.city, count(*) AS n FROM trials, unnest(locations) AS u(l)
  WHERE l.city IS NOT NULL AND l.city <> '' GROUP BY l.city
), top AS (
  SELECT city, n FROM c ORDER BY n DESC, city LIMIT 25
)
SELECT (SELECT count(*) FROM trials) AS total_trials,
       coalesce((SELECT list(city ORDER BY n DESC, city) FROM top), []) AS cities
"""

_W = r"[\pL\pN_]"
_KEYWORDS = "|".join(FORBIDDEN_KEYWORDS)

SQL_GUARD_SQL = f"""
WITH s AS (SELECT submission_id, {_strip('sql_text')} AS s1 FROM sql_submissions),
c AS (
  SELECT submission_id,
         CASE WHEN suffix(s1, ';') THEN regexp_replace(left(s1, length(s1) - 1), '{_WS}+$', '') ELSE s1 END AS c
  FROM s
),
r AS (
  SELECT submission_id, c,
         CASE WHEN contains(c, ';') THEN 'multiple statements'
              WHEN NOT regexp_matches(c, '^(?i)(SELECT|WITH)([^\\pL\\pN_]|$)') THEN 'not a select'
              WHEN regexp_matches(c, '(?i)(^|[^\\pL\\pN_])({_KEYWORDS})([^\\pL\\pN_]|$)') THEN 'forbidden keyword'
         END AS reason
  FROM c
)
SELECT submission_id, reason IS NULL AS allowed, reason, CASE WHEN reason IS NULL THEN c END AS cleaned_sql FROM r
"""
