"""Condition keywords expanded through a medical vocabulary.

The vocabulary is three flat tables: headings (descriptors), concepts under
headings, and terms naming concepts.  A keyword is matched as a plain,
case-insensitive substring against heading labels and term labels; the
first hits, their owning headings, the headings' concepts and the concepts'
alternate names make up the keyword's expansion, flattened into one list of
search terms that fills the synonym cache.

Substring matching of many keywords against many labels runs as an n-gram
equi-join (see ``textmatch``), never as a keyword x label nested loop.  Every
per-keyword list is bounded (ten hits, ten headings), so ranking windows and
``collect_list`` work on small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.text import plain_words, ustrip
from trialscope.operators import textmatch

# Hits kept per keyword, and headings kept per keyword after merging.
HIT_LIMIT = 10
MAX_DESCRIPTORS = 10


def keywords(requests: DataFrame, column: str = "condition") -> DataFrame:
    """Distinct non-empty stripped, lower-cased condition texts: (keyword)."""
    k = F.lower(ustrip(F.col(column)))
    return requests.select(k.alias("keyword")).filter(F.col("keyword") != "").distinct()


def _matching_labels(kw: DataFrame, values: DataFrame, match: str) -> DataFrame:
    """(keyword, value): lower-cased labels ``value`` that contain, equal or start with each keyword, by ``match``."""
    if match == "contains":
        probes = kw.select(F.col("keyword").alias("pid"), F.col("keyword").alias("literal"))
        return textmatch.substring_matches(probes, values).withColumnRenamed("pid", "keyword")
    if match == "exact":
        return values.select("value", F.col("value").alias("keyword")).join(kw, "keyword")
    if match == "startswith":
        # A label starts with a keyword when one of its beginnings equals it.
        ends = F.explode(F.sequence(F.lit(1), F.length("value")))
        starts = values.where("value != ''").select("value", ends.alias("end"))
        return starts.select("value", F.expr("substring(value, 1, end)").alias("keyword")).join(kw, "keyword")
    raise ValueError(f"unknown match {match!r}: expected contains, exact or startswith")


def _first_hits(kw: DataFrame, labels: DataFrame, id_col: str, label_col: str, rank_col: str, match: str, limit: int) -> DataFrame:
    """(keyword, rank, id, label) for the first ``limit`` labels matching each keyword.

    Order: lower-cased label, then id.  The distinct lower-cased labels are
    matched once; the (label -> ids) fan-out is an equi-join.
    """
    lab = labels.select(F.col(id_col), F.col(label_col), F.lower(F.col(label_col)).alias("value"))
    hits = _matching_labels(kw.select("keyword"), lab.select("value").distinct(), match)
    rows = hits.join(lab, "value").select("keyword", id_col, label_col, "value")
    w = Window.partitionBy("keyword").orderBy(F.col("value"), F.col(id_col))
    ranked = rows.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= limit).select("keyword", rank_col, id_col, label_col)


def heading_hits(kw: DataFrame, descriptors: DataFrame, match: str = "contains", limit: int = HIT_LIMIT) -> DataFrame:
    """(keyword, hit_rank, descriptor_id, descriptor_label): first headings matching each keyword."""
    return _first_hits(kw, descriptors, "descriptor_id", "descriptor_label", "hit_rank", match, limit)


def concept_owners(descriptors: DataFrame, concepts: DataFrame) -> DataFrame:
    """Distinct (concept_id, descriptor_id): headings whose preferred concept it is, or that link it."""
    preferred = descriptors.filter(F.col("preferred_concept_id").isNotNull()).select(
        F.col("preferred_concept_id").alias("concept_id"), "descriptor_id"
    )
    linked = concepts.select("concept_id", "descriptor_id")
    return preferred.unionByName(linked).distinct()


def term_hits(
    kw: DataFrame, descriptors: DataFrame, concepts: DataFrame, terms: DataFrame, match: str = "contains", limit: int = HIT_LIMIT
) -> DataFrame:
    """(keyword, term_rank, term_id, term_label, descriptor_id): first matching names and each owner.

    A name without owners gives one row with a null descriptor_id.
    """
    hits = _first_hits(kw, terms, "term_id", "term_label", "term_rank", match, limit)
    hits = hits.join(terms.select("term_id", "concept_id"), "term_id")
    owners = concept_owners(descriptors, concepts)
    return hits.join(owners, "concept_id", "left").select(
        "keyword", "term_rank", "term_id", "term_label", "descriptor_id"
    )


def lookup(heading: DataFrame, term: DataFrame, limit: int = MAX_DESCRIPTORS) -> DataFrame:
    """(keyword, position, descriptor_id): heading hits first, then name owners not yet listed; the first ``limit``."""
    h = heading.select(
        "keyword", "descriptor_id", F.struct(F.lit(0).alias("src"), F.col("hit_rank").alias("r")).alias("o")
    )
    t = term.filter(F.col("descriptor_id").isNotNull()).select(
        "keyword", "descriptor_id", F.struct(F.lit(1).alias("src"), F.col("term_rank").alias("r")).alias("o")
    )
    first = h.unionByName(t).groupBy("keyword", "descriptor_id").agg(F.min("o").alias("o"))
    w = Window.partitionBy("keyword").orderBy(F.col("o.src"), F.col("o.r"), F.col("descriptor_id"))
    ranked = first.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= limit).select("keyword", "position", "descriptor_id")


def _concept_names(concepts: DataFrame, terms: DataFrame) -> DataFrame:
    """(concept_id, concept_label, alternate_names) for every concept.

    Alternate names: the concept's term labels in term_id order, without
    its preferred term and without empty labels; repeats kept.
    """
    info = concepts.groupBy("concept_id").agg(
        F.min("concept_label").alias("concept_label"), F.max("preferred_term_id").alias("preferred_term_id")
    )
    named = terms.join(info.select("concept_id", "preferred_term_id"), "concept_id")
    alt = named.filter(
        (F.col("term_label") != "") & ~F.col("term_id").eqNullSafe(F.col("preferred_term_id"))
    )
    lists = alt.groupBy("concept_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("term_id", "term_label"))), lambda s: s["term_label"]
        ).alias("alternate_names")
    )
    return info.join(lists, "concept_id", "left").select(
        "concept_id",
        "concept_label",
        F.coalesce("alternate_names", F.array().cast("array<string>")).alias("alternate_names"),
    )


def expand(looked_up: DataFrame, descriptors: DataFrame, concepts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per (keyword, position, descriptor, concept), preferred concept first.

    Columns: keyword, position, descriptor_id, descriptor_label,
    concept_rank, concept_id, concept_label, alternate_names.  A heading
    without any concept gives one row with null concept fields.
    """
    names = _concept_names(concepts, terms)
    known = names.select("concept_id")
    preferred = (
        descriptors.select("descriptor_id", F.col("preferred_concept_id").alias("concept_id"))
        .join(known, "concept_id", "left_semi")
        .select("descriptor_id", "concept_id", F.lit(0).alias("pref"))
    )
    linked = concepts.select("descriptor_id", "concept_id", F.lit(1).alias("pref"))
    # Only descriptors that were looked up are expanded.
    wanted = looked_up.select("descriptor_id").distinct()
    links = preferred.unionByName(linked).join(wanted, "descriptor_id", "left_semi")
    links = links.groupBy("descriptor_id", "concept_id").agg(F.min("pref").alias("pref"))
    w = Window.partitionBy("descriptor_id").orderBy("pref", "concept_id")
    ranked = links.withColumn("concept_rank", F.row_number().over(w)).join(names, "concept_id")
    labels = descriptors.select("descriptor_id", "descriptor_label")
    out = looked_up.join(labels, "descriptor_id", "left").join(ranked, "descriptor_id", "left")
    return out.select(
        "keyword",
        "position",
        "descriptor_id",
        "descriptor_label",
        "concept_rank",
        "concept_id",
        "concept_label",
        "alternate_names",
    )


def flat_terms(kw: DataFrame, expanded: DataFrame) -> DataFrame:
    """(keyword, terms): the keyword, heading, concept and alternate labels; distinct, sorted, no blanks."""
    parts = expanded.select(
        "keyword",
        F.explode(
            F.concat(
                F.array("descriptor_label", "concept_label"),
                F.coalesce("alternate_names", F.array().cast("array<string>")),
            )
        ).alias("term"),
    )
    own = kw.select("keyword", F.col("keyword").alias("term"))
    allterms = parts.unionByName(own).filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct()
    return allterms.groupBy("keyword").agg(F.array_sort(F.collect_list("term")).alias("terms"))


def new_cache_rows(kw: DataFrame, cache: DataFrame, flat: DataFrame) -> DataFrame:
    """(cache_key, term) for keywords not yet cached, one per flattened term."""
    fresh = kw.join(cache.select(F.col("cache_key").alias("keyword")), "keyword", "left_anti")
    rows = flat.join(fresh, "keyword", "left_semi")
    return rows.select(F.col("keyword").alias("cache_key"), F.explode("terms").alias("term"))


def flat_rows(expanded: DataFrame) -> DataFrame:
    """One row per alternate name of each expanded concept; '' for a concept without any."""
    with_concept = expanded.filter(F.col("concept_id").isNotNull())
    return with_concept.select(
        "keyword",
        "descriptor_id",
        "descriptor_label",
        "concept_id",
        "concept_label",
        F.explode_outer("alternate_names").alias("alternate_name"),
    ).withColumn("alternate_name", F.coalesce("alternate_name", F.lit("")))


def nested(kw: DataFrame, expanded: DataFrame) -> DataFrame:
    """One document per keyword: descriptors in lookup order, each with its concepts in rank order."""
    concept = F.struct("concept_id", "concept_label", "alternate_names")
    per_desc = expanded.groupBy("keyword", "position", "descriptor_id", "descriptor_label").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("concept_id").isNotNull(), F.struct(F.col("concept_rank").alias("r"), concept.alias("c"))
                )
            )
        ).alias("cs")
    )
    per_desc = per_desc.select(
        "keyword",
        "position",
        F.struct(
            "descriptor_id",
            "descriptor_label",
            F.transform("cs", lambda s: s["c"]).alias("concepts"),
        ).alias("d"),
    )
    per_kw = per_desc.groupBy("keyword").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("position").alias("p"), F.col("d")))), lambda s: s["d"]
        ).alias("descriptors")
    )
    empty = F.array().cast(per_kw.schema["descriptors"].dataType)
    return kw.join(per_kw, "keyword", "left").select(
        "keyword", F.coalesce("descriptors", empty).alias("descriptors")
    )


def heading_names(descriptors: DataFrame, concepts: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (name, descriptor_id, descriptor_label): every name of a heading, in plain form.

    A heading is named by its own label, by the labels of its concepts and by those of their terms.
    """
    owners = concept_owners(descriptors, concepts)
    labels = concepts.select("concept_id", F.col("concept_label").alias("label")).unionByName(terms.select("concept_id", F.col("term_label").alias("label")))
    names = labels.join(owners, "concept_id").select("descriptor_id", "label")
    names = names.unionByName(descriptors.select("descriptor_id", F.col("descriptor_label").alias("label")))
    names = names.select("descriptor_id", plain_words(F.col("label")).alias("name")).where("name != ''").distinct()
    return names.join(descriptors.select("descriptor_id", "descriptor_label"), "descriptor_id")


def coded_conditions(trials: DataFrame, names: DataFrame) -> DataFrame:
    """(condition, descriptor_id, descriptor_label, n_trials): the headings that each condition names as a whole.

    Conditions are compared in plain form.  One that names no heading has a null heading.  Trials are
    counted before the names are looked up, so a very common condition is a single row there.
    """
    plain = F.array_distinct(F.transform("conditions", plain_words))
    used = trials.select("nct_id", F.explode(plain).alias("condition")).where("condition != ''").distinct()
    counted = used.groupBy("condition").agg(F.count("nct_id").alias("n_trials"))
    found = counted.join(names.withColumnRenamed("name", "condition"), "condition", "left")
    return found.select("condition", "descriptor_id", "descriptor_label", "n_trials")
