"""Vocabulary jobs: keyword hits, heading lookup and expansion, synonym lists and cache fill.

Keywords are the searched condition texts of ``search_requests``; the
vocabulary is ``mesh_descriptors``, ``mesh_concepts`` and ``mesh_terms``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import lookup, vocab
from trialscope.sources.tables import new_run_dir, read_table, scratch_root

CACHE_SCHEMA = "cache_key string, term string"


class Vocabulary:
    """The three vocabulary tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.descriptors = read_table(spark, tables_dir, "mesh_descriptors")
        self.concepts = read_table(spark, tables_dir, "mesh_concepts")
        self.terms = read_table(spark, tables_dir, "mesh_terms")

    def heading_hits(self, kw: DataFrame) -> DataFrame:
        return vocab.heading_hits(kw, self.descriptors)

    def term_hits(self, kw: DataFrame) -> DataFrame:
        return vocab.term_hits(kw, self.descriptors, self.concepts, self.terms)

    def lookup(
        self, kw: DataFrame, match: str = "contains", limit: int = vocab.HIT_LIMIT, max_descriptors: int = vocab.MAX_DESCRIPTORS
    ) -> DataFrame:
        headings = vocab.heading_hits(kw, self.descriptors, match, limit)
        names = vocab.term_hits(kw, self.descriptors, self.concepts, self.terms, match, limit)
        return vocab.lookup(headings, names, max_descriptors)

    def expand(self, kw: DataFrame) -> DataFrame:
        return vocab.expand(self.lookup(kw), self.descriptors, self.concepts, self.terms)

    def flat(self, kw: DataFrame) -> DataFrame:
        return vocab.flat_terms(kw, self.expand(kw))


def _keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocab.keywords(read_table(spark, tables_dir, "search_requests"))


def vocab_heading_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten vocabulary headings containing each searched condition keyword."""
    return Vocabulary(spark, tables_dir).heading_hits(_keywords(spark, tables_dir))


def vocab_term_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten alternate names containing each keyword, with every heading owning each name."""
    return Vocabulary(spark, tables_dir).term_hits(_keywords(spark, tables_dir))


def vocab_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten headings per keyword: direct heading hits, then headings of matching names."""
    return Vocabulary(spark, tables_dir).lookup(_keywords(spark, tables_dir))


def vocab_file_lookup(
    spark: SparkSession,
    tables_dir: str,
    keywords_path: str,
    matches: tuple[str, ...] = ("exact", "startswith"),
    limit: int = vocab.HIT_LIMIT,
    max_descriptors: int = vocab.MAX_DESCRIPTORS,
) -> DataFrame:
    """(keyword, match, position, descriptor_id): headings for each line of a text file, for each way to match.

    ``limit`` bounds the headings and names considered for a keyword, ``max_descriptors`` the
    headings listed.  Keywords that differ in case only are looked up once.
    """
    typed = lookup.keyword_file(spark, keywords_path).distinct().select(F.lower("keyword").alias("key"), "keyword")
    vocabulary, keys = Vocabulary(spark, tables_dir), typed.select(F.col("key").alias("keyword")).distinct()
    found = None
    for match in matches:
        rows = vocabulary.lookup(keys, match, limit, max_descriptors).withColumnRenamed("keyword", "key").withColumn("match", F.lit(match))
        found = rows if found is None else found.unionByName(rows)
    return typed.join(found, "key").select("keyword", "match", "position", "descriptor_id")


def condition_coding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every condition that trials state, with the headings it names and its number of trials."""
    vocabulary = Vocabulary(spark, tables_dir)
    names = vocab.heading_names(vocabulary.descriptors, vocabulary.concepts, vocabulary.terms)
    return vocab.coded_conditions(read_table(spark, tables_dir, "trials"), names)


def vocab_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts and alternate names of every looked-up heading, preferred concept first."""
    return Vocabulary(spark, tables_dir).expand(_keywords(spark, tables_dir))


def synonyms_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted, de-duplicated list of search terms per keyword."""
    return Vocabulary(spark, tables_dir).flat(_keywords(spark, tables_dir))


def append_cache_rows(
    spark: SparkSession, kw: DataFrame, existing: DataFrame, vocabulary: Vocabulary, cache_dir: str, label: str
) -> DataFrame:
    """Expand the keywords missing from ``existing`` and append them to ``cache_dir``/``label``.

    The rows go to their own sub-folder, written as one job, so a failed run
    leaves no partial append and the rows of one run can be read back alone.
    """
    missing = kw.join(existing.select("cache_key").withColumnRenamed("cache_key", "keyword"), "keyword", "left_anti")
    rows = vocab.new_cache_rows(missing, existing, vocabulary.flat(missing))
    target = f"{cache_dir.rstrip('/')}/{label}"
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(CACHE_SCHEMA).parquet(target)


def read_cache(spark: SparkSession, tables_dir: str, cache_dir: str | None) -> DataFrame:
    """The stored cache: the folder's synonym_cache table plus rows appended under ``cache_dir``."""
    base = read_table(spark, tables_dir, "synonym_cache").select("cache_key", "term")
    if cache_dir is None:
        return base
    try:
        added = spark.read.schema(CACHE_SCHEMA).parquet(f"{cache_dir.rstrip('/')}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return base  # no run has appended yet
    return base.unionByName(added)


def cache_place(spark: SparkSession, tables_dir: str) -> str:
    """Folder that keeps the rows appended to the synonym cache of ``tables_dir``, the same in every run."""
    return f"{scratch_root(spark)}/synonym-cache/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def synonyms_prewarm(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Append expansions of searched conditions not yet cached; return the appended rows.

    Existing cache rows are never rewritten; a second run with the same
    input finds every keyword cached and appends nothing.  Searches given the same
    ``cache_dir`` use the appended rows.
    """
    cache_dir = cache_dir or cache_place(spark, tables_dir)
    existing = read_cache(spark, tables_dir, cache_dir)
    label = f"run={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return append_cache_rows(spark, _keywords(spark, tables_dir), existing, Vocabulary(spark, tables_dir), cache_dir, label)


def vocab_flat_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one delimited row per alternate name (with a header line); return the written rows."""
    out = out_dir or new_run_dir(spark, "vocab-flat")
    rows = vocab.flat_rows(Vocabulary(spark, tables_dir).expand(_keywords(spark, tables_dir)))
    layout = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.mode("errorifexists").options(**layout).csv(out)
    schema = "keyword string, descriptor_id string, descriptor_label string, concept_id string, concept_label string, alternate_name string"
    # Empty strings are written quoted ("") and nulls as nothing; reading with
    # a null marker that never occurs keeps the quoted ones as ''.
    return spark.read.schema(schema).options(**layout, multiLine=True, nullValue="\u0000").csv(out)


def vocab_nested(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per keyword with its headings, concepts and names; return them."""
    out = out_dir or new_run_dir(spark, "vocab-nested")
    kw = _keywords(spark, tables_dir)
    docs = vocab.nested(kw, Vocabulary(spark, tables_dir).expand(kw))
    docs.write.mode("errorifexists").json(out)
    return spark.read.schema(docs.schema).json(out)
