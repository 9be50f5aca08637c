"""Token ids in Parquet files, in order of document id.

A row is a document: its id, where it lies and its ids as a list column.  Ids are
dictionary-encoded, positions delta-encoded; row groups and pages are small and
carry page indexes, so a reader can fetch a few documents' ids, or the positions
alone, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm import textarrays as ta
from trialscope.llm.storage import arrow_batch_rows
from trialscope.llm.tokens import encoder

#: Parquet writer settings: format version 2 brings delta encoding for numbers without a dictionary.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    part_id, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        for part in ta.slices(batch, "text"):
            ids, first = encoder(tokenizer).encode(part["text"], end)
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array(np.full(part.num_rows, part_id, np.int64)),
                    pa.array(first[:-1] + before),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32))),
                ],
                ["id", "part", "before", "n_tokens", "tokens"],
            )
            before += int(first[-1])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, followed by ``end``, and write the files to the new folder ``path``.

    A null text counts as empty.  Null ids come first; rows with equal ids are ordered by text.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = f"id {source.schema['id'].dataType.simpleString()}, part long, before long, n_tokens long, tokens array<int>"
    with arrow_batch_rows(docs.sparkSession, 2000):
        ordered.mapInArrow(lambda b: _encoded(b, tokenizer, end), schema).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, tokens); ``start`` counts the ids of all documents before.

    Columns that aren't used are not read.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    base = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each file written, so its size is known to be small.
    starts = F.broadcast(totals.select("part", F.coalesce(base, F.lit(0)).alias("base")))
    return rows.join(starts, "part").select("id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["tokens"]
            ids, ends = held.values.to_numpy(zero_copy_only=False).astype("<u4"), held.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    kept = [c for c in tokens.columns if c != "tokens"]
    types = {f.name: f.dataType.simpleString() for f in tokens.schema}
    return tokens.mapInArrow(summed, ", ".join([*(f"`{c}` {types[c]}" for c in kept), "ids_crc32 long"]))
