"""Independent DuckDB statements of the vocabulary jobs, used as their tests.

Keyword-label matching is written as the plain nested loop over every
(keyword, label) pair, over the views ``search_requests``,
``mesh_descriptors``, ``mesh_concepts``, ``mesh_terms`` and ``synonym_cache``.
"""

from trialscope.plans.search_sql import _strip

_KW = f"""
kw AS (
  SELECT DISTINCT lower({_strip('condition')}) AS keyword FROM search_requests
  WHERE lower({_strip('condition')}) <> ''
)"""

_HH = """
hh AS (
  SELECT keyword, hit_rank, descriptor_id, descriptor_label FROM (
    SELECT k.keyword, d.descriptor_id, d.descriptor_label,
           row_number() OVER (PARTITION BY k.keyword ORDER BY lower(d.descriptor_label), d.descriptor_id) AS hit_rank
    FROM kw k, mesh_descriptors d WHERE contains(lower(d.descriptor_label), k.keyword)
  ) WHERE hit_rank <= 10
)"""

_TH = """
th0 AS (
  SELECT keyword, term_rank, term_id, term_label, concept_id FROM (
    SELECT k.keyword, t.term_id, t.term_label, t.concept_id,
           row_number() OVER (PARTITION BY k.keyword ORDER BY lower(t.term_label), t.term_id) AS term_rank
    FROM kw k, mesh_terms t WHERE contains(lower(t.term_label), k.keyword)
  ) WHERE term_rank <= 10
),
own AS (
  SELECT preferred_concept_id AS concept_id, descriptor_id FROM mesh_descriptors
  WHERE preferred_concept_id IS NOT NULL
  UNION SELECT concept_id, descriptor_id FROM mesh_concepts
),
th AS (
  SELECT h.keyword, h.term_rank, h.term_id, h.term_label, o.descriptor_id
  FROM th0 h LEFT JOIN own o ON o.concept_id = h.concept_id
)"""

_LK = """
lk0 AS (
  SELECT keyword, descriptor_id, 0 AS src, hit_rank AS r FROM hh
  UNION ALL SELECT keyword, descriptor_id, 1, term_rank FROM th WHERE descriptor_id IS NOT NULL
),
lk1 AS (
  SELECT keyword, descriptor_id, src, r FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword, descriptor_id ORDER BY src, r) AS k FROM lk0
  ) WHERE k = 1
),
lk AS (
  SELECT keyword, position, descriptor_id FROM (
    SELECT keyword, descriptor_id,
           row_number() OVER (PARTITION BY keyword ORDER BY src, r, descriptor_id) AS position
    FROM lk1
  ) WHERE position <= 10
)"""

_EX = """
cinfo AS (
  SELECT concept_id, min(concept_label) AS concept_label, max(preferred_term_id) AS ptid
  FROM mesh_concepts GROUP BY concept_id
),
alt AS (
  SELECT c.concept_id, c.concept_label,
         coalesce((SELECT list(t.term_label ORDER BY t.term_id) FROM mesh_terms t
                   WHERE t.concept_id = c.concept_id AND t.term_label <> ''
                     AND t.term_id IS DISTINCT FROM c.ptid), []) AS alternate_names
  FROM cinfo c
),
links AS (
  SELECT descriptor_id, concept_id, min(pref) AS pref FROM (
    SELECT descriptor_id, preferred_concept_id AS concept_id, 0 AS pref FROM mesh_descriptors
    WHERE preferred_concept_id IN (SELECT concept_id FROM cinfo)
    UNION ALL SELECT descriptor_id, concept_id, 1 FROM mesh_concepts
  ) GROUP BY descriptor_id, concept_id
),
rk AS (
  SELECT l.descriptor_id, l.concept_id, a.concept_label, a.alternate_names,
         row_number() OVER (PARTITION BY l.descriptor_id ORDER BY l.pref, l.concept_id) AS concept_rank
  FROM links l JOIN alt a ON a.concept_id = l.concept_id
),
ex AS (
  SELECT l.keyword, l.position, l.descriptor_id, d.descriptor_label,
         r.concept_rank, r.concept_id, r.concept_label, r.alternate_names
  FROM lk l
  LEFT JOIN mesh_descriptors d ON d.descriptor_id = l.descriptor_id
  LEFT JOIN rk r ON r.descriptor_id = l.descriptor_id
)"""

_FL = """
tt AS (
  SELECT keyword, keyword AS term FROM kw
  UNION ALL SELECT keyword, descriptor_label FROM ex
  UNION ALL SELECT keyword, concept_label FROM ex
  UNION ALL SELECT keyword, unnest(alternate_names) FROM ex WHERE alternate_names IS NOT NULL
),
fl AS (
  SELECT keyword, list_sort(list(DISTINCT term)) AS terms FROM tt
  WHERE term IS NOT NULL AND term <> '' GROUP BY keyword
)"""

VOCAB_HEADING_HITS_SQL = f"WITH {_KW}, {_HH} SELECT * FROM hh"

VOCAB_TERM_HITS_SQL = f"WITH {_KW}, {_TH} SELECT * FROM th"

VOCAB_LOOKUP_SQL = f"WITH {_KW}, {_HH}, {_TH}, {_LK} SELECT * FROM lk"

VOCAB_EXPAND_SQL = f"WITH {_KW}, {_HH}, {_TH}, {_LK}, {_EX} SELECT * FROM ex"

SYNONYMS_FLAT_SQL = f"WITH {_KW}, {_HH}, {_TH}, {_LK}, {_EX}, {_FL} SELECT * FROM fl"

SYNONYMS_PREWARM_SQL = f"""
WITH {_KW}, {_HH}, {_TH}, {_LK}, {_EX}, {_FL}
SELECT keyword AS cache_key, unnest(terms) AS term FROM fl
WHERE keyword NOT IN (SELECT cache_key FROM synonym_cache)
"""

VOCAB_FLAT_ROWS_SQL = f"""
WITH {_KW}, {_HH}, {_TH}, {_LK}, {_EX}
SELECT keyword, descriptor_id, descriptor_label, concept_id, concept_label,
       unnest(CASE WHEN len(alternate_names) = 0 THEN [''] ELSE alternate_names END) AS alternate_name
FROM ex WHERE concept_id IS NOT NULL
"""

VOCAB_NESTED_SQL = f"""
WITH {_KW}, {_HH}, {_TH}, {_LK}, {_EX},
dd AS (
  SELECT keyword, position, descriptor_id, descriptor_label,
         coalesce(list({{'concept_id': concept_id, 'concept_label': concept_label,
                         'alternate_names': alternate_names}} ORDER BY concept_rank)
                  FILTER (WHERE concept_id IS NOT NULL), []) AS concepts
  FROM ex GROUP BY keyword, position, descriptor_id, descriptor_label
)
SELECT k.keyword,
       coalesce((SELECT list({{'descriptor_id': descriptor_id, 'descriptor_label': descriptor_label,
                              'concepts': concepts}} ORDER BY position)
                 FROM dd WHERE dd.keyword = k.keyword), []) AS descriptors
FROM kw k
"""


CONDITION_CODING_SQL = r"""
WITH owners AS (
    SELECT preferred_concept_id AS concept_id, descriptor_id FROM mesh_descriptors WHERE preferred_concept_id IS NOT NULL
    UNION SELECT concept_id, descriptor_id FROM mesh_concepts
), labels AS (
    SELECT descriptor_id, descriptor_label AS label FROM mesh_descriptors
    UNION SELECT o.descriptor_id, c.concept_label FROM owners o JOIN mesh_concepts c USING (concept_id)
    UNION SELECT descriptor_id, term_label FROM owners JOIN mesh_terms USING (concept_id)
), blanks AS (
    SELECT '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+' AS run
), names AS (
    SELECT DISTINCT descriptor_id, lower(trim(regexp_replace(label, run, ' ', 'g'))) AS name FROM labels, blanks
), stated AS (
    SELECT nct_id, lower(trim(regexp_replace(c, run, ' ', 'g'))) AS condition
    FROM (SELECT nct_id, unnest(conditions) AS c FROM trials), blanks
), counted AS (
    SELECT condition, count(DISTINCT nct_id) AS n_trials FROM stated WHERE condition <> '' GROUP BY condition
)
SELECT condition, n.descriptor_id, d.descriptor_label, n_trials
FROM counted LEFT JOIN names n ON n.name = condition LEFT JOIN mesh_descriptors d ON d.descriptor_id = n.descriptor_id
"""
