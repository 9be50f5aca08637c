"""Token files give back every document's ids, in order."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import frame, prose
from trialscope.llm import token_files as tf
from trialscope.llm.tokens import default_tokenizer
from trialscope.sources.tables import new_run_dir


def test_round_trip(spark):
    texts = ["", None, "a b", *(prose(i, 30 * i) for i in range(40))]
    ids = [7 * i % 101 for i in range(len(texts))]
    path = new_run_dir(spark, "token-files-test")
    tf.write_tokens(frame(spark, texts, ids).repartition(4), path, default_tokenizer(), end=2)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = tf.read_tokens(spark, path).orderBy("id").collect()
    sums = {r.id: r.ids_crc32 for r in tf.with_checksums(tf.read_tokens(spark, path)).collect()}
    before = 0
    for row, (i, text) in zip(rows, sorted(zip(ids, texts, strict=True)), strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.id, row.start, row.n_tokens, row.tokens) == (i, before, len(want), want)
        assert sums[i] == zlib.crc32(np.array(want, "<u4"))
        before += len(want)


def test_files_have_page_indexes_and_compact_ids(spark, tmp_path):
    import pyarrow.parquet as pq

    path = f"file://{tmp_path}/tokens"
    tf.write_tokens(frame(spark, [prose(i, 400) for i in range(30)]).coalesce(1), path, default_tokenizer(), end=2)
    column = {}
    for file in (tmp_path / "tokens").glob("*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        column |= {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    tokens = column["tokens.list.element"]
    assert any("DICTIONARY" in e for e in tokens.encodings) and "DELTA_BINARY_PACKED" in column["before"].encodings
    assert tokens.has_offset_index


def test_empty_table(spark):
    path = new_run_dir(spark, "token-files-test")
    tf.write_tokens(frame(spark, []), path, default_tokenizer(), end=2)
    assert tf.with_checksums(tf.read_tokens(spark, path)).collect() == []
