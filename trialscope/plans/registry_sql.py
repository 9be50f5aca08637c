"""Independent DuckDB statements of the registry jobs, used as their tests.

Study documents are read with DuckDB's JSON path functions over the raw
text, independently of the variant parsing the Spark jobs use.
"""
from trialscope.schema import TRIALS_COLUMNS

_NCT = "'$.protocolSection.identificationModule.nctId'"

_VALID = f"""
docs AS (
  SELECT *, json_extract_string(body, {_NCT}) AS nct_id FROM registry_studies
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, {_NCT}) = 'VARCHAR' AND json_extract_string(body, {_NCT}) <> '', false)
)"""

PAGE_CHAIN_ORDER_SQL = """
WITH RECURSIVE pages AS (
  SELECT run_id, page_token, count(*) AS n_rows FROM registry_studies GROUP BY run_id, page_token
),
hops AS (
  SELECT DISTINCT run_id, page_token AS src, next_page_token AS dst FROM registry_studies
  WHERE next_page_token IS NOT NULL
),
walk(run_id, tok, n) AS (
  SELECT run_id, page_token, 1 FROM pages WHERE page_token IS NULL
  UNION
  SELECT w.run_id, h.dst, w.n + 1
  FROM walk w
  JOIN hops h ON h.run_id = w.run_id AND h.src IS NOT DISTINCT FROM w.tok
  JOIN pages p ON p.run_id = h.run_id AND p.page_token = h.dst
  WHERE w.n < (SELECT count(*) FROM pages)
)
SELECT p.run_id, p.page_token,
       (SELECT min(n) FROM walk w WHERE w.run_id = p.run_id AND w.tok IS NOT DISTINCT FROM p.page_token) AS page_no,
       p.n_rows
FROM pages p
"""

# Rows tied on the three ordering columns may be any of them; the remaining
# columns break the tie here, greatest first, as the Spark job does.
_REST = [c for c in TRIALS_COLUMNS if c not in ("nct_id", "retrieved_at", "trial", "overall_status")]

DEDUPE_TRIALS_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY nct_id
            ORDER BY retrieved_at DESC NULLS LAST, trial DESC NULLS LAST, overall_status DESC NULLS LAST,
                     {", ".join(f"{c} DESC NULLS LAST" for c in _REST)}) AS k
  FROM trials
) WHERE k = 1
"""

BACKFILL_MESH_TERMS_SQL = """
SELECT * REPLACE (
  CASE WHEN json_valid(trial)
            AND json_type(trial, '$.derivedSection.conditionBrowseModule.meshes') = 'ARRAY'
       THEN list_transform(
              list_filter(json_extract(trial, '$.derivedSection.conditionBrowseModule.meshes[*]'),
                          lambda e: coalesce(json_type(e, '$.term') = 'VARCHAR', false)),
              lambda e: json_extract_string(e, '$.term'))
       ELSE []::VARCHAR[] END AS mesh_terms)
FROM trials
"""


STUDY_STATUS_PERIODS_SQL = """
WITH landed AS (
    SELECT run_id, position, fetched_at, body FROM registry_studies
    UNION ALL SELECT run_id, position, fetched_at, body FROM registry_history
), documents AS (
    SELECT run_id, position, fetched_at, body,
           json_extract(body, '$.protocolSection.identificationModule.nctId') AS id,
           json_extract_string(body, '$.protocolSection.statusModule.overallStatus') AS overall_status
    FROM landed WHERE json_valid(body)
), last_told AS (
    SELECT id ->> '$' AS nct_id, fetched_at, overall_status FROM documents
    WHERE json_type(id) = 'VARCHAR' AND (id ->> '$') <> ''
    QUALIFY row_number() OVER (PARTITION BY id ->> '$', fetched_at ORDER BY position DESC, run_id DESC, body DESC) = 1
), starts AS (
    SELECT * FROM last_told
    WINDOW w AS (PARTITION BY nct_id ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR overall_status IS DISTINCT FROM lag(overall_status) OVER w
)
SELECT nct_id, overall_status, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY nct_id ORDER BY fetched_at) AS valid_to
FROM starts
"""

REGISTRY_DRIFT_OVER_TIME_SQL = """
WITH landed AS (
    SELECT run_id, position, fetched_at, body FROM registry_studies
    UNION ALL SELECT run_id, position, fetched_at, body FROM registry_history
), documents AS (
    SELECT *, json_extract(body, '$.protocolSection.identificationModule.nctId') AS id,
           json_extract_string(body, '$.protocolSection.statusModule.overallStatus') AS status,
           coalesce(json_extract_string(body, '$.protocolSection.designModule.phases[*]'), []) AS phases
    FROM landed WHERE json_valid(body)
), versions AS (
    SELECT id ->> '$' AS nct_id, run_id, fetched_at, status, phases FROM documents WHERE json_type(id) = 'VARCHAR' AND (id ->> '$') <> ''
    QUALIFY row_number() OVER (PARTITION BY id ->> '$', run_id ORDER BY fetched_at DESC, position DESC, body DESC) = 1
), steps AS (
    SELECT *, row_number() OVER w > 1 AS later, lag(status) OVER w AS old_status, lag(phases) OVER w AS old_phases
    FROM versions WINDOW w AS (PARTITION BY nct_id ORDER BY fetched_at, run_id)
)
SELECT nct_id, count(*) AS runs, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) FILTER (later AND status IS DISTINCT FROM old_status) AS status_changes,
       count(*) FILTER (later AND phases IS DISTINCT FROM old_phases) AS phase_changes
FROM steps GROUP BY nct_id
"""
