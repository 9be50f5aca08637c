"""Removal of passages that repeat across a corpus, by overlapping three-line windows.

Every run of three consecutive lines is hashed.  A window found more than once
in the corpus is kept where it occurs first, by document id and position, and
its later occurrences are cut; overlapping cuts are merged.  Every line thus
stays at its first place.  The work is DataFrame functions throughout.

Defined cases: lines of white space only don't count, and go with the line
before them.  A document with fewer than three lines is one window of all its
lines.  A null text has no lines and stays null.  Equal rows (same id and text)
count as one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.storage import small, written

WINDOW = 3


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _places(lines: Column) -> Column:
    """Positions of the lines that hold more than white space."""
    marked = F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i))
    return F.filter(marked, lambda i: i.isNotNull())


def _window_keys(lines: Column, size: int) -> Column:
    """One 128-bit key, as two numbers, for each window of a document."""
    filled = F.filter(lines, lambda line: line.rlike(r"\S"))
    hashed = F.transform(filled, lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(size), line).alias("b")))

    def keys(lines: Column) -> Column:
        count = F.greatest(F.size(lines) - size + 1, F.least(F.size(lines), F.lit(1)))
        starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: _once(F.slice(lines, i, size), key))

    def key(window: Column) -> Column:
        return F.struct(F.xxhash64(window).alias("a"), F.xxhash64(F.lit(size), window).alias("b"))

    return _once(hashed, keys)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Runs of lines to cut: (id, text_key, from_line, to_line), counting non-blank lines from 0."""
    keys = _window_keys(F.split(F.col(text_col), "\n"), window)
    windows = (
        docs.where(F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), keys.alias("keys"))
        .select("id", "text_key", F.posexplode("keys").alias("at", "key"))
        .select("id", "text_key", "at", "key.a", "key.b")
    )
    place = F.struct("id", "text_key", "at")
    firsts = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    # Written out, the windows that repeat are a plain table: Spark can send it to all tasks or split one that is everywhere.
    firsts = small(written(firsts.select("a", "b", "first"), "repeated-windows"))
    later = windows.join(firsts, ["a", "b"]).where(place != F.col("first")).select("id", "text_key", "at").distinct()
    order = Window.partitionBy("id", "text_key").orderBy("at")
    joined = later.withColumn("new", F.coalesce((F.col("at") > F.lag("at").over(order) + window).cast("int"), F.lit(1)))
    runs = joined.withColumn("run", F.sum("new").over(order))
    return runs.groupBy("id", "text_key", "run").agg(F.min("at").alias("from_line"), (F.max("at") + window - 1).alias("to_line")).drop("run")


def _without(text: Column, spans: Column) -> Column:
    """Join what lies between the spans, which are sorted and apart."""

    def kept(doc: Column) -> Column:
        def place(nth: Column) -> Column:
            return F.coalesce(F.get(doc["places"], nth), F.size(doc["lines"]))

        def gap(i: Column) -> Column:
            begin = F.when(i == 0, F.lit(0)).otherwise(place(F.get(doc["spans"], i - 1)["to_line"] + 1))
            end = F.when(i == F.size(doc["spans"]), F.size(doc["lines"])).otherwise(place(F.get(doc["spans"], i)["from_line"]))
            return F.slice(doc["lines"], begin + 1, F.greatest(end - begin, F.lit(0)))

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(doc["spans"])), gap)), "\n")

    lines = F.split(text, "\n")
    return _once(F.struct(lines.alias("lines"), _places(lines).alias("places"), spans.alias("spans")), kept)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut from the text, and ``removed_lines``.

    Documents without a repeated window keep their text byte for byte.  A column
    of ``docs`` named ``removed_lines`` is replaced.
    """
    spans = (
        repeated_spans(docs, id_col, text_col, window)
        .groupBy("id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("from_line", "to_line"))).alias("spans"))
    )
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    row_id, row_text = F.col("row").getField(id_col), F.col("row").getField(text_col)
    joined = rows.join(spans, row_id.eqNullSafe(F.col("id")) & (F.xxhash64(row_text) == F.col("text_key")), "left")
    filled = F.size(_places(F.split(row_text, "\n")))
    cut = _once(filled, lambda count: F.aggregate("spans", F.lit(0), lambda n, s: n + F.least(s["to_line"] + 1, count) - s["from_line"]))
    text = F.when(F.col("spans").isNull(), row_text).otherwise(_without(row_text, F.col("spans")))
    cleaned = joined.select("row", text.alias("cleaned"), F.coalesce(cut, F.lit(0)).alias("cut"))
    kept = [F.col("cleaned" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"]
    return cleaned.select(*kept, F.col("cut").alias("removed_lines"))
