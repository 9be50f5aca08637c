"""Benchmark passages in a corpus, found by winnowed fingerprints.

A window is ten consecutive words of a benchmark item; an item with fewer words
is one window.  Documents and items are fingerprinted alike: of every six
consecutive five-word hashes the smallest is kept, so two texts that share ten
words in a row share a fingerprint there.  Fingerprints are joined and each hit
is extended word by word to both sides; where ten words or more agree, the
words are hit.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased.  Null and empty texts have no words.  Equal document rows count as
one document and get the same result; items with equal ids count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm import textarrays as ta
from trialscope.llm.storage import written

SPAN = 10
GRAM = 5
REACH = SPAN - GRAM
#: Words as a Java pattern.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words before a fingerprint, its own, and those after it.
CONTEXT = REACH + SPAN
#: Bits of the filter that drops document fingerprints no item has: 4 MB whatever the benchmark's size.
FILTER_BITS = 1 << 25


def _smallest(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the five-word hashes kept by winnowing, for rows that start at ``first``; ties keep the last."""
    counts = np.diff(first)
    width = SPAN - GRAM + 1
    windows = np.maximum(counts - SPAN + 1, 0)
    at = np.repeat(first[:-1] - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    if not len(at):
        return at
    best, where = hashed[at], at
    for step in range(1, width):
        value = hashed[at + step]
        smaller = value <= best
        best, where = np.where(smaller, value, best), np.where(smaller, at + step, where)
    return np.unique(where)


def _grams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each position; past a row's end they are meaningless."""
    total = np.full(len(values), np.uint64(size))
    padded = np.r_[values, np.zeros(size, np.uint64)]
    with np.errstate(over="ignore"):
        for back in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + padded[back : back + len(values)]
    return ta.mix(total)


def _contexts(values: np.ndarray, first: np.ndarray, row: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """The words around each position; ``outside`` stands beyond the row's ends."""
    places = at[:, None] + np.arange(-REACH, SPAN)
    inside = (places >= first[row][:, None]) & (places < first[row + 1][:, None])
    return np.where(inside, values[np.clip(places, 0, max(len(values) - 1, 0))], np.uint64(outside))


def _fingerprints(found: ta.Words, short: list[int], items: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, position, gram hash, words that must agree) for winnowed and for short windows."""
    values, counts = found.hashed(), np.diff(found.first)
    if not len(values):
        return
    grams = _grams(values, GRAM)
    at = _smallest(grams, found.first)
    yield np.searchsorted(found.first, at, side="right") - 1, at, grams[at], np.full(len(at), SPAN)
    for size in short:
        starts = counts == size if items else counts >= size
        many = np.where(starts, counts - size + 1, 0)
        at = np.repeat(found.first[:-1] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        yield np.searchsorted(found.first, at, side="right") - 1, at, _grams(values, size)[at], np.full(len(at), size)


def _marked(batches: Iterator[pa.RecordBatch], keys: list[str], short: list[int], known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Fingerprint rows: the key columns, gram, position, need and context.

    ``known`` holds the filter's bits, for documents; these also give a row each that
    needs nothing and has the number of words as its position.
    """
    for batch in batches:
        for part in ta.slices(batch, "text"):
            found = ta.words(part["text"], ta.ALNUM)
            values = found.hashed()
            if known is not None:
                zero, words = pa.array(np.zeros(part.num_rows, np.int64)), pa.array(np.diff(found.first))
                yield pa.RecordBatch.from_arrays([*(part[k] for k in keys), zero, words, zero, pa.array([b""] * part.num_rows)], [*keys, "gram", "at", "need", "around"])
            for row, at, gram, need in _fingerprints(found, short, known is None):
                if known is not None:
                    cell = gram & np.uint64(FILTER_BITS - 1)
                    kept = (known[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    row, at, gram, need = row[kept], at[kept], gram[kept], need[kept]
                around = _contexts(values, found.first, row, at, 1 if known is None else 2).view(np.uint8).reshape(len(at), 8 * CONTEXT)
                held = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * CONTEXT), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))])
                yield pa.RecordBatch.from_arrays(
                    [*(part[k].take(pa.array(row)) for k in keys), pa.array(gram.view(np.int64)), pa.array(at - found.first[row]), pa.array(need), held.cast(pa.binary())],
                    [*keys, "gram", "at", "need", "around"],
                )


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each hit and keep those that reach the needed length: (id, text_key, item_id, from_word, to_word)."""
    for batch in batches:
        sides = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(-1, CONTEXT) for c in ("around", "item_around")]
        same = sides[0] == sides[1]
        need, at = batch["need"].to_numpy(), batch["at"].to_numpy()
        before = np.cumprod(same[:, REACH - 1 :: -1], axis=1).sum(axis=1)
        after = np.cumprod(same[:, REACH:], axis=1).sum(axis=1)
        before, after = np.where(need < SPAN, 0, before), np.minimum(after, need)
        good = (before + after >= need) & (after >= np.minimum(need, GRAM))
        kept = pa.array(good)
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].filter(kept) for c in ("id", "text_key", "item_id")), pa.array((at - before)[good]), pa.array((at + after)[good])],
            ["id", "text_key", "item_id", "from_word", "to_word"],
        )


def _filter_bits(items: DataFrame) -> np.ndarray:
    """A bit for each fingerprint of the items, in an array of fixed size."""
    cell = F.col("gram").bitwiseAND(FILTER_BITS - 1)
    rows = items.groupBy(F.floor(cell / 32768).alias("page")).agg(F.bitmap_construct_agg(cell % 32768).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():
        out[row.page * 4096 : (row.page + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of documents that lie in a benchmark item, and the number of words of each document.

    ``docs`` has (id, text), ``benchmark`` (item_id, text).  The spans are (id, text_key,
    item_id, from_word, to_word), with words counted from 0; the numbers (id, text_key, n_words).
    """
    sizes = benchmark.select(F.regexp_count("text", F.lit(WORD)).alias("n")).where((F.col("n") > 0) & (F.col("n") < SPAN))
    short = sorted(r.n for r in sizes.distinct().collect())
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    fields = "gram long, at long, need long, around binary"
    items = (
        benchmark.select("item_id", "text")
        .mapInArrow(lambda b: _marked(b, ["item_id"], short, None), f"item_id {item_type}, {fields}")
        .select("item_id", "gram", "need", F.col("around").alias("item_around"))
        .distinct()
    )
    known = _filter_bits(items)
    source = docs.select("id", F.xxhash64("text").alias("text_key"), "text")
    id_type = source.schema["id"].dataType.simpleString()
    marks = source.mapInArrow(lambda b: _marked(b, ["id", "text_key"], short, known), f"id {id_type}, text_key long, {fields}")
    marks = written(marks, "fingerprints")
    spans = marks.where("need > 0").join(items, ["gram", "need"]).mapInArrow(
        _extended, f"id {id_type}, text_key long, item_id {item_type}, from_word long, to_word long"
    )
    return spans, marks.where("need = 0").select("id", "text_key", F.col("at").alias("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, text_key, n_words, n_hit words and the sorted ids (as text) of the items found in it."""
    hits, every = benchmark_hits(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark)
    spans = hits.groupBy("id", "text_key", "from_word", "to_word").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    order = Window.partitionBy("id", "text_key").orderBy("from_word", "to_word")
    covered = F.coalesce(F.max("to_word").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(F.col("to_word") - F.greatest("from_word", covered), F.lit(0))
    per_doc = spans.withColumn("new", new).groupBy("id", "text_key").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    every = every.toDF("doc", "key", "n_words")
    joined = every.join(per_doc, F.col("doc").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")), "left")
    return joined.select(
        F.col("doc").alias("id"),
        F.col("key").alias("text_key"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; all columns stay."""
    hits, _ = benchmark_hits(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark)
    found = hits.select("id", "text_key").distinct()
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    row_id, key = F.col("row").getField(id_col), F.xxhash64(F.col("row").getField(text_col))
    return rows.join(found, row_id.eqNullSafe(F.col("id")) & (key == F.col("text_key")), "left_anti").select("row.*")
