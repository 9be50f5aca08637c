"""The pipeline's stages on a small corpus."""

import corpus_pipeline as cp
from tests.llm.corpus import prose
from trialscope.sources.tables import read_table


def test_stages_keep_columns_and_pack_what_is_left(spark, any_dir):
    docs = read_table(spark, any_dir, "documents")
    before = docs
    for name, stage in cp.STAGES[:-1]:
        after = cp.written(stage(spark, before, any_dir), "stage")
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= before.count(), name
        before = after
    packed = cp.STAGES[-1][1](spark, before, any_dir)
    assert packed.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_documents_that_only_repeat_others_go(spark, any_dir):
    text = "\n".join(prose(i, 8) for i in range(6))
    rows = [(1, text), (2, text), (3, ""), (4, None), (5, text + "\nmore of it")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], read_table(spark, any_dir, "documents").schema)
    kept = {r.doc_id: r.text for r in cp.cut_repeated_lines(spark, docs, any_dir).collect()}
    assert kept == {1: text, 3: "", 4: None, 5: "more of it"}
