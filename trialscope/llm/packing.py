"""Packing of a tokenised corpus into sequences of fixed length: concatenate and cut.

All documents' ids, each with an end id, form one long run that is cut every
``length`` ids.  Two passes find where each document lies in it: the first
writes the ids with running totals inside each partition, the second adds up the
partitions' totals.  Only the last sequence is not full.  A document that crosses
a cut gives one piece on each side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm import textarrays as ta
from trialscope.llm.storage import written
from trialscope.llm.tokens import encoder


def _numbered(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Ids of each text as little-endian 32-bit numbers, with the ids before it in this partition."""
    part_id, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        for part in ta.slices(batch, "text"):
            ids, first = encoder(tokenizer).encode(part["text"], end)
            held = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(first * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.full(part.num_rows, part_id, np.int64)), pa.array(first[:-1] + before), pa.array(np.diff(first)), held.cast(pa.binary())],
                ["id", "part", "before", "doc_tokens", "ids"],
            )
            before += int(first[-1])


def tokenized(docs: DataFrame, tokenizer: str, end: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every document with its place in the corpus: (id, corpus_start, doc_tokens, ids).

    ``ids`` is binary, 32-bit little-endian, and ends with ``end``.  A null text
    counts as empty.  Documents lie in the order in which their partitions hold them.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, part long, before long, doc_tokens long, ids binary"
    ids = written(source.mapInArrow(lambda b: _numbered(b, tokenizer, end), schema), "tokens", compression="zstd")
    totals = ids.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    base = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition written above, so its size is known to be small.
    starts = F.broadcast(totals.select("part", F.coalesce(base, F.lit(0)).alias("base")))
    return ids.join(starts, "part").select("id", (F.col("base") + F.col("before")).alias("corpus_start"), "doc_tokens", "ids")


def pack(
    docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids: (id, start, ids, doc_tokens, sequence_id, offset).

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's.  A sequence is its pieces in order of ``offset``.  Equal rows are
    packed as often as they occur.
    """
    placed = tokenized(docs, tokenizer, end, id_col, text_col)
    first, last = F.floor(F.col("corpus_start") / length), F.floor((F.col("corpus_start") + F.col("doc_tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("corpus_start"), F.lit(0))
        stop = F.least((sequence + 1) * length - F.col("corpus_start"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
            F.col("doc_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("corpus_start") + start - sequence * length).alias("offset"),
        )

    return placed.select("id", F.inline(F.transform(F.sequence(first, last), piece)))
