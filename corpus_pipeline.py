"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import decontaminate, jobs, line_dedup, near_duplicates, packing, quality
from trialscope.llm.storage import written
from trialscope.llm.tokens import default_tokenizer
from trialscope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit(quality.labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return docs.where(model.scorer(F.col("text")) >= jobs.GOOD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages; those of which nothing is left go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 token ids."""
    return packing.pack(docs, default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
