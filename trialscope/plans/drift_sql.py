"""Independent DuckDB statements of the drift jobs, used as their tests."""

from trialscope.plans.search_sql import _SPEC

_LOCAL = (
    _SPEC
    + """,
probe AS (
  SELECT r.* FROM search_requests r WHERE r.source = 'probe' AND r.request_id IN (SELECT request_id FROM q)
),
lv AS (SELECT DISTINCT h.request_id, h.nct_id FROM probe_hits h),
lc AS (SELECT DISTINCT request_id, nct_id FROM m WHERE request_id IN (SELECT request_id FROM probe))
"""
)

DRIFT_SIDES_SQL = (
    _LOCAL
    + """
SELECT p.request_id,
  (SELECT count(*) FROM lv WHERE lv.request_id = p.request_id
     AND lv.nct_id NOT IN (SELECT nct_id FROM lc WHERE lc.request_id = p.request_id)) AS live_only,
  (SELECT count(*) FROM lc WHERE lc.request_id = p.request_id
     AND lc.nct_id NOT IN (SELECT nct_id FROM lv WHERE lv.request_id = p.request_id)) AS local_only,
  (SELECT count(*) FROM lv WHERE lv.request_id = p.request_id
     AND lv.nct_id IN (SELECT nct_id FROM lc WHERE lc.request_id = p.request_id)) AS both
FROM probe p
"""
)

_CLASSIFY = (
    _LOCAL
    + """,
missed AS (
  SELECT lv.request_id, lv.nct_id FROM lv
  WHERE lv.request_id IN (SELECT request_id FROM probe)
    AND NOT EXISTS (SELECT 1 FROM lc WHERE lc.request_id = lv.request_id AND lc.nct_id = lv.nct_id)
),
pc AS (
  SELECT mi.request_id, mi.nct_id,
    CASE
      WHEN t.nct_id IS NULL THEN 0
      WHEN len(p.statuses) > 0 AND NOT list_contains(p.statuses, t.overall_status)
           AND NOT (t.overall_status IS NULL AND list_contains(p.statuses, NULL)) THEN 1
      WHEN len(p.sexes) > 0 AND coalesce(NOT list_contains(
             CASE WHEN list_has_any(p.sexes, ['MALE', 'FEMALE']) THEN list_append(p.sexes, 'ALL') ELSE p.sexes END,
             t.sex), true) THEN 2
      WHEN len(p.phases) > 0 AND NOT list_has_any(coalesce(t.phases, []), p.phases) THEN 3
      WHEN p.condition IS NOT NULL AND p.condition <> '' AND NOT coalesce(list_bool_or(list_transform(
             list_concat(coalesce(t.conditions, []), coalesce(t.mesh_terms, [])),
             lambda x: contains(lower(x), lower(p.condition)))), false) THEN 4
      ELSE 5 END AS c
  FROM missed mi JOIN probe p ON p.request_id = mi.request_id
  LEFT JOIN trials t ON t.nct_id = mi.nct_id
),
cl AS (
  SELECT request_id, nct_id,
         ['ABSENT', 'STATUS_DRIFT', 'SEX_MISMATCH', 'PHASE_MISMATCH', 'CONDITION_TEXT_GAP', 'UNEXPLAINED'][min(c) + 1]
           AS category
  FROM pc GROUP BY request_id, nct_id
)
"""
)

DRIFT_CLASSIFY_SQL = _CLASSIFY + "SELECT * FROM cl"

DRIFT_REPORT_SQL = (
    _CLASSIFY
    + """
SELECT request_id, category, count(*) AS n, list_sort(list(nct_id ORDER BY nct_id)[1:15]) AS sample_ids
FROM cl GROUP BY request_id, category
"""
)
