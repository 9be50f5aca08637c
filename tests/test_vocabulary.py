"""Vocabulary jobs compared with nested-loop DuckDB statements of the same lookups."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from trialscope.plans import vocabulary as V
from trialscope.plans import vocabulary_sql as Q

CASES = [
    (V.vocab_heading_hits, Q.VOCAB_HEADING_HITS_SQL),
    (V.vocab_term_hits, Q.VOCAB_TERM_HITS_SQL),
    (V.vocab_lookup, Q.VOCAB_LOOKUP_SQL),
    (V.vocab_expand, Q.VOCAB_EXPAND_SQL),
    (V.condition_coding, Q.CONDITION_CODING_SQL),
    (V.synonyms_flat, Q.SYNONYMS_FLAT_SQL),
    (V.vocab_flat_rows, Q.VOCAB_FLAT_ROWS_SQL),
    (V.vocab_nested, Q.VOCAB_NESTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, any_dir, job, sql):
    assert_same_rows(job(spark, any_dir), duck(any_dir), sql)


def test_prewarm_appends_the_missing_keywords(spark, any_dir, tmp_path):
    assert_same_rows(V.synonyms_prewarm(spark, any_dir, str(tmp_path / "cache")), duck(any_dir), Q.SYNONYMS_PREWARM_SQL)


def test_prewarm_twice_appends_nothing(spark, sf_dir, tmp_path):
    cache_dir = str(tmp_path / "cache")
    first = V.synonyms_prewarm(spark, sf_dir, cache_dir)
    assert first.count() > 0
    again = V.synonyms_prewarm(spark, sf_dir, cache_dir)
    assert again.count() == 0
    keys = {r.keyword for r in V.synonyms_flat(spark, sf_dir).collect()}
    cached = {r.cache_key for r in V.read_cache(spark, sf_dir, cache_dir).collect()}
    assert keys <= cached


@pytest.mark.parametrize("limit,most", [(10, 10), (2, 3)])
def test_keyword_file_against_trying_every_label(spark, sf_dir, tmp_path, limit, most):
    vocabulary = V.Vocabulary(spark, sf_dir)
    headings = [(r.descriptor_label, r.descriptor_id) for r in vocabulary.descriptors.collect()]
    names = [(r.term_label, r.term_id, r.concept_id) for r in vocabulary.terms.collect()]
    owners = {(r.preferred_concept_id, r.descriptor_id) for r in vocabulary.descriptors.collect()}
    owners |= {(r.concept_id, r.descriptor_id) for r in vocabulary.concepts.collect()}
    typed = [headings[0][0], headings[0][0].upper(), names[5][0], names[7][0][:4], "c", "Ca", "no such name", headings[3][0] + "x"]
    path = tmp_path / "keywords.txt"
    path.write_text("\n".join([*typed, "", "  ", f"\u00a0{typed[0]} ", typed[0]]) + "\r\n", encoding="utf-8")
    want = []
    for keyword in set(typed):
        for match, fits in {"exact": str.__eq__, "startswith": str.startswith}.items():
            hits = sorted((label.lower(), i) for label, i in headings if fits(label.lower(), keyword.lower()))[:limit]
            listed = [i for _, i in hits]
            for _, _, concept in sorted((label.lower(), i, c) for label, i, c in names if fits(label.lower(), keyword.lower()))[:limit]:
                listed += sorted(d for c, d in owners if c == concept and d not in listed)
            want += [(keyword, match, at, d) for at, d in enumerate(listed[:most], 1)]
    got = V.vocab_file_lookup(spark, sf_dir, str(path), limit=limit, max_descriptors=most).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_conditions_are_coded_by_whole_names(spark):
    trials = spark.createDataFrame(
        [("N1", ["Heart\u00a0 Attack ", "heart attack", None, " "]), ("N2", ["HEART ATTACK", "attack"]), ("N2", ["attack"]), ("N3", [])],
        "nct_id string, conditions array<string>",
    )
    names = spark.createDataFrame([("heart attack", "D1", "Infarction"), ("heart attack", "D2", "Attack, Heart")], "name string, descriptor_id string, descriptor_label string")
    got = {tuple(r) for r in V.vocab.coded_conditions(trials, names).collect()}
    assert got == {("heart attack", "D1", "Infarction", 2), ("heart attack", "D2", "Attack, Heart", 2), ("attack", None, None, 1)}


def test_runs_without_a_folder_share_one(spark, tmp_path):
    tables = {"search_requests": "request_id long, condition string", "synonym_cache": "cache_key string, term string"}
    tables |= {"mesh_descriptors": "descriptor_id string, descriptor_label string, preferred_concept_id string"}
    tables |= {"mesh_concepts": "concept_id string, descriptor_id string, concept_label string, preferred_term_id string"}
    tables |= {"mesh_terms": "term_id string, concept_id string, term_label string"}
    rows = {"search_requests": [(1, " Gout ")]}
    for name, schema in tables.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = [V.synonyms_prewarm(spark, str(tmp_path)).count() for _ in range(2)]
    assert counts == [1, 0]
