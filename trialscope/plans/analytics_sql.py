"""Independent DuckDB statements of the analytic jobs, used as their tests.

Each constant states over the ``trials`` view what the job of the same name
in ``trialscope.plans.analytics`` returns.
"""

RESULTS_BY_CLASS_SQL = """
SELECT lead_sponsor_class,
       count_if(has_results IS TRUE) / count(*) AS pct_with_results,
       count(*) AS n
FROM trials GROUP BY lead_sponsor_class
"""

HEALTHY_CONDITIONS_SQL = """
SELECT c AS condition, count(*) AS n
FROM trials, unnest(conditions) AS u(c)
WHERE healthy_volunteers IS TRUE
GROUP BY c ORDER BY n DESC, condition LIMIT 25
"""

SINGLE_AGE_SQL = """
SELECT nct_id, brief_title, minimum_age_days, sex FROM trials
WHERE minimum_age_days = maximum_age_days AND minimum_age_days > 0
"""

TYPE_BY_YEAR_SQL = """
SELECT CAST(substr(start_date, 1, 4) AS INTEGER) AS start_year, t AS intervention_type, count(*) AS n
FROM trials, unnest(intervention_types) AS u(t)
WHERE regexp_full_match(start_date, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY ALL
"""

TOP_SPONSORS_SQL = """
SELECT lead_sponsor, count(*) AS n FROM trials
GROUP BY lead_sponsor ORDER BY n DESC, lead_sponsor ASC NULLS FIRST LIMIT 20
"""

PHASE1_LARGE_SQL = """
SELECT nct_id, brief_title, phases, enrollment_count
FROM trials, unnest(phases) AS u(p)
WHERE p = 'PHASE1' AND enrollment_count > 1000
ORDER BY enrollment_count DESC
"""

SEX_RESTRICTED_SQL = """
SELECT sex, c AS condition, count(*) AS n
FROM trials, unnest(conditions) AS u(c)
WHERE sex IS NOT NULL AND sex <> 'ALL'
  AND NOT regexp_matches(lower(c), 'pregnan|prostate|ovarian|uterine|cervical|testic|menopaus|breast|gynecolog')
GROUP BY sex, c ORDER BY n DESC, sex, condition LIMIT 25
"""

PHASE_ON_OBSERVATIONAL_SQL = """
SELECT nct_id, study_type, phases FROM trials
WHERE study_type = 'OBSERVATIONAL' AND len(phases) > 0
"""

STALE_RECRUITING_SQL = """
SELECT nct_id, brief_title, start_date, overall_status FROM trials
WHERE overall_status = 'RECRUITING' AND regexp_matches(start_date, '^[0-9]{4}')
  AND TRY_CAST(substr(start_date, 1, 4) AS INTEGER) <= 2021
"""

STATUS_SPREAD_SQL = """
SELECT overall_status, count(*) AS n FROM trials GROUP BY overall_status
"""

TINY_ENROLLMENT_SQL = """
SELECT nct_id, brief_title, start_date, study_type, enrollment_count FROM trials
WHERE enrollment_count <= 1
"""

MANY_CONDITIONS_SQL = """
SELECT nct_id, brief_title, CAST(len(conditions) AS INTEGER) AS num_conditions, conditions
FROM trials ORDER BY num_conditions DESC, nct_id LIMIT 25
"""

TITLE_LENGTH_SQL = """
SELECT lead_sponsor_class,
       avg(length(official_title)) AS avg_official_title_len,
       avg(length(brief_title)) AS avg_brief_title_len,
       count(*) AS n
FROM trials WHERE official_title IS NOT NULL GROUP BY lead_sponsor_class
"""

BUZZWORDS_SQL = """
SELECT CAST(substr(start_date, 1, 4) AS INTEGER) AS start_year,
       count_if(coalesce(contains(lower(brief_summary), 'artificial intelligence')
                OR contains(lower(brief_summary), 'machine learning'), false)) AS ai_ml_mentions,
       count_if(coalesce(contains(lower(brief_summary), 'wearable'), false)) AS wearable_mentions,
       count_if(coalesce(contains(lower(brief_summary), 'telehealth')
                OR contains(lower(brief_summary), 'telemedicine'), false)) AS telehealth_mentions,
       count(*) AS total_trials
FROM trials
WHERE regexp_full_match(start_date, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY 1
"""

MESH_ANCESTORS_SQL = """
SELECT nct_id, brief_title, conditions,
       coalesce(list_transform(
         list_filter(CAST(json_extract(trial, '$.derivedSection.conditionBrowseModule.ancestors') AS JSON[]),
                     lambda e: json_type(e, '$.term') = 'VARCHAR'),
         lambda e: json_extract_string(e, '$.term')), []) AS mesh_ancestor_terms
FROM trials
WHERE json_valid(trial)
  AND json_type(trial, '$.derivedSection.conditionBrowseModule.ancestors') = 'ARRAY'
"""

_BLANK = r"\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_SPONSOR_KEY = rf"regexp_replace(lower(lead_sponsor), '[{_BLANK}\pP]+', '', 'g')"
_STUDIES = """studies AS (
    SELECT * FROM trials
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY retrieved_at DESC, trial DESC, overall_status DESC NULLS LAST) = 1
)"""

SPONSOR_NAME_VARIANTS_SQL = f"""
WITH spelled AS (
    SELECT {_SPONSOR_KEY} AS sponsor_key, lead_sponsor, count(*) AS n FROM trials WHERE lead_sponsor IS NOT NULL GROUP BY ALL
)
SELECT sponsor_key, lead_sponsor, n, CAST(sum(n) OVER same AS BIGINT) AS group_n,
       first_value(lead_sponsor) OVER (PARTITION BY sponsor_key ORDER BY n DESC, lead_sponsor) AS preferred
FROM spelled WINDOW same AS (PARTITION BY sponsor_key) QUALIFY count(*) OVER same > 1
"""

RESULTS_OVERDUE_SQL = f"""
WITH {_STUDIES}, dated AS (
    SELECT lead_sponsor, coalesce(has_results, false) AS posted, primary_completion_date AS d,
           CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(d AS DATE)
                WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}') THEN try_cast(d || '-01' AS DATE)
                WHEN regexp_full_match(d, '[0-9]{{4}}') THEN try_cast(d || '-01-01' AS DATE) END AS ended
    FROM studies WHERE study_type = 'INTERVENTIONAL' AND overall_status IN ('COMPLETED', 'TERMINATED')
), due AS (
    SELECT {_SPONSOR_KEY} AS sponsor_key, lead_sponsor, posted, count(*) OVER (PARTITION BY lead_sponsor) AS n
    FROM dated WHERE ended + 365 < DATE '2026-12-31'
)
SELECT sponsor_key, first(lead_sponsor ORDER BY n DESC, lead_sponsor) AS lead_sponsor, count(*) AS n_due,
       count(*) FILTER (NOT posted) AS n_overdue, count(*) FILTER (NOT posted) / count(*) AS pct_overdue
FROM due GROUP BY sponsor_key
"""

SITE_COMPETITION_SQL = f"""
WITH {_STUDIES}, recruiting AS (SELECT * FROM studies WHERE overall_status = 'RECRUITING'),
owners AS (
    SELECT preferred_concept_id AS concept_id, descriptor_id FROM mesh_descriptors WHERE preferred_concept_id IS NOT NULL
    UNION SELECT concept_id, descriptor_id FROM mesh_concepts
), labels AS (
    SELECT descriptor_id, descriptor_label AS label FROM mesh_descriptors
    UNION SELECT o.descriptor_id, c.concept_label FROM owners o JOIN mesh_concepts c USING (concept_id)
    UNION SELECT o.descriptor_id, t.term_label FROM owners o JOIN mesh_terms t USING (concept_id)
), names AS (
    SELECT DISTINCT descriptor_id, lower(trim(regexp_replace(label, '[{_BLANK}]+', ' ', 'g'))) AS name FROM labels
), stated AS (
    SELECT nct_id, lower(trim(regexp_replace(c, '[{_BLANK}]+', ' ', 'g'))) AS name
    FROM (SELECT nct_id, unnest(conditions) AS c FROM recruiting)
), coded AS (
    SELECT DISTINCT nct_id, coalesce(d.descriptor_label, s.name) AS condition, d.descriptor_id
    FROM stated s LEFT JOIN names n ON n.name = s.name LEFT JOIN mesh_descriptors d ON d.descriptor_id = n.descriptor_id WHERE s.name <> ''
), sites AS (
    SELECT nct_id, lead_sponsor, site.city AS city, site.country AS country
    FROM (SELECT nct_id, lead_sponsor, unnest(locations) AS site FROM recruiting) WHERE site.status = 'RECRUITING' AND site.city <> ''
)
SELECT condition, descriptor_id, city, country, count(DISTINCT nct_id) AS n_trials, count(*) AS n_sites, count(DISTINCT lead_sponsor) AS n_sponsors
FROM coded JOIN sites USING (nct_id) GROUP BY ALL
"""
