"""Quality scores on held-out rows and odd input."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, prose
from trialscope.llm import jobs, quality
from trialscope.sources.tables import read_table


def test_held_out_accuracy(spark, sf_dir):
    scored = jobs.quality_scores(spark, sf_dir).where("held_out").join(read_table(spark, sf_dir, "labels"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.9


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0, 1] * 20])
def test_any_labels(spark, labels):
    rows = [(i, prose(i, 50) if q else f"buy now {i} " * 40, q) for i, q in enumerate(labels)]
    model = quality.fit(spark.createDataFrame([*rows, (-1, None, 1), (None, "x", None)], "id long, text string, label int"))
    texts = ["", None, "z", prose(77, 5000), prose(78, 80), "buy now 5 " * 30]
    scores = [r.s for r in frame(spark, texts).orderBy("doc_id").select(model.scorer(F.col("text")).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] > 0.5
    if 0 in labels:
        assert scores[4] > 0.7 > scores[5]


def test_labels_of_held_out_rows_are_not_used(spark):
    docs, labels = frame(spark, ["a"] * 400), spark.range(400).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    used = {r.id for r in quality.labelled_texts(docs, labels).collect()}
    held = {r.doc_id for r in docs.where(quality.held_out(F.col("doc_id"))).collect()}
    assert used | held == set(range(400)) and not used & held and held


def test_empty_texts_are_scored_by_their_labels(spark):
    rows = [(i, prose(i, 40) if i % 2 else "buy now " * 40, i % 2) for i in range(40)]
    for label, blank in {0: 0.05, 1: 0.95}.items():
        model = quality.fit(spark.createDataFrame([*rows, *[(i, None if i % 3 else "", label) for i in range(100, 140)]], "id long, text string, label int"))
        assert abs(model.blank - blank) < 0.05


def test_texts_to_learn_from_are_bounded_and_keep_their_ends(spark):
    text = "a" * 20_000 + "b" * 20_000
    docs = frame(spark, [text] * 200 + [None] * 100)
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    counts = quality.labelled_texts(docs, labels, per_class=7).groupBy("label", F.isnull("text")).count().collect()
    assert [r["count"] for r in counts] == [7] * 4
    part = docs.limit(1).select(quality._spread(F.col("text"), 8000).alias("t")).first().t
    assert part == "a" * 4000 + "b" * 4000
