"""Near-duplicate texts by BagMinHash signatures over word shingles.

A text is a bag of five-word shingles with their counts.  Two texts are linked
when their bags overlap by at least the threshold: the sum of the smaller
counts over the sum of the larger ones (weighted Jaccard similarity).

Signatures.  Each shingle spreads random points over time and over weight: a
Poisson process in which the points up to the shingle's count are its own.
Weights are split into the levels 1, 2, 3-4, 5-8, ..., each with its own process,
so that a count of a million takes as few points as a count of one.  Each point falls on
one signature component, and a component holds its earliest point.  Two bags
agree in a component with a probability equal to their similarity.  Points come
in order of time, so a shingle stops as soon as it is later than the whole
signature.

Search.  Signatures are cut into bands; texts that agree in a band share a
bucket.  In each bucket one text leads and every other one is compared with it
exactly.  Texts unlike the leader are then compared with the rest of the bucket, in
blocks, so that no pair in a bucket is missed, while a bucket of thousands of close
copies takes one comparison a copy.  With the default 25 bands of 5 a pair at the threshold meets in a bucket
with probability 0.99995.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trialscope.llm import textarrays as ta
from trialscope.llm.components import connected_components
from trialscope.llm.storage import small, written

#: Texts compared at once in one task, and columns of the matrices that hold their shingles.
BLOCK_ASKING, BLOCK_HELD, MATRIX_COLUMNS = 500, 2000, 4096


def _counted(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row with their counts: (row, shingle, count), by row."""
    row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((row << np.uint64(48)) | (values >> np.uint64(16)))
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[new, len(keys)])
    return (keys[new] >> np.uint64(48)).astype(np.int64), keys[new] & np.uint64(2**48 - 1), counts


def _unit(x: np.ndarray) -> np.ndarray:
    """Random bits as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, rows: int, size: int) -> np.ndarray:
    """BagMinHash signature of each row: the time of the earliest point on each component."""
    out = np.full(rows * size, np.inf)
    if not len(row):
        return out.reshape(rows, size)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(below, 1.0)
    with np.errstate(over="ignore"):
        seed = ta.mix(shingle[item] * np.uint64(2 * 64 + 1) + level.astype(np.uint64) + np.uint64(1))
        at, limit, time, step = row[item], count[item], np.zeros(len(item)), np.uint64(0)
        while len(at):
            step += np.uint64(3)
            time = time - np.log(_unit(ta.mix(seed + step))) / rate
            draw = ta.mix(seed + step + np.uint64(1))
            component = ((draw >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
            weight = below + np.ceil((draw & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0**32 * rate)
            own = weight <= limit
            np.minimum.at(out, at[own] * size + component[own].astype(np.int64), time[own])
            going = time < out.reshape(rows, size).max(axis=1)[at]
            at, limit, time, seed, below, rate = (x[going] for x in (at, limit, time, seed, below, rate))
    return out.reshape(rows, size)


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    cells = signature.view(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), cells.shape[:2]).copy()
    with np.errstate(over="ignore"):
        for i in range(cells.shape[2]):
            key = ta.mix(key * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i])
    return key.view(np.int64)


def _bags(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, rows: int) -> list[bytes]:
    """Each row's bag as sorted 32-bit numbers, one for each occurrence of each shingle."""
    item = np.repeat(np.arange(len(row)), count)
    nth = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    with np.errstate(over="ignore"):
        marks = ta.mix(shingle[item] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    keys = np.sort((row[item].astype(np.uint64) << np.uint64(32)) | marks)
    ends = np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << np.uint64(32))
    low = keys.astype("<u4")
    return [low[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _bag_of(column: pa.Array, words: int) -> tuple[ta.Words, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    found = ta.words(column, ta.ALNUM)
    hashed = found.hashed()
    return found, hashed, _counted(*ta.shingles(hashed, found.first, words))


def _sketched(batches: Iterator[pa.RecordBatch], words: int, bands: int, depth: int) -> Iterator[pa.RecordBatch]:
    """Number of each text, the same for equal word sequences, and its band keys."""
    for batch in batches:
        for part in ta.slices(batch, "text"):
            found, hashed, bag = _bag_of(part["text"], words)
            keys = _band_keys(signatures(*bag, part.num_rows, bands * depth), bands)
            data, offsets = ta.text_bytes(part["text"])
            nodes = [
                hashlib.blake2b((hashed[a:b] if b > a else data[c:d]).tobytes(), digest_size=8, salt=b"" if b > a else b"raw").digest()
                for a, b, c, d in zip(found.first[:-1], found.first[1:], offsets[:-1], offsets[1:], strict=True)
            ]
            filled = np.diff(found.first) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    part["text_key"],
                    pa.array(np.frombuffer(b"".join(nodes), "<i8")),
                    pa.array([k if f else [] for k, f in zip(keys, filled, strict=True)], pa.list_(pa.int64())),
                ],
                ["id", "text_key", "node", "bands"],
            )


def _bagged(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch, "text"):
            bags = _bags(*_bag_of(part["text"], words)[2], part.num_rows)
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(bags, pa.binary())], ["node", "bag"])


@F.pandas_udf(DoubleType())
def bag_overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two bags."""
    out = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        both = np.sort(np.concatenate([np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        out[i] = shared / max(1, len(both) - shared)
    return pd.Series(out)


def _compared(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Similarity of each pair (leader, node)."""
    pairs = written(pairs, "pairs")
    leaders = bags.join(small(pairs.select("leader").distinct()), bags["node"] == F.col("leader"), "left_semi")
    with_bag = bags.join(small(pairs), "node")
    both = with_bag.join(leaders.select(F.col("node").alias("leader"), F.col("bag").alias("leader_bag")), "leader")
    return written(both.select("leader", "node", bag_overlap("bag", "leader_bag").alias("similarity")), "compared", batch_rows=250)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of every left bag with every right one.

    Shingles that only one of all the bags holds overlap with nothing and are left out of
    the matrices, so these stay narrow however many copies there are.
    """
    sizes = np.array([len(b) for b in [*left, *right]])
    marks = np.concatenate([*left, *right])
    distinct, code, times = np.unique(marks, return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    owner, shared = np.repeat(np.arange(len(sizes)), sizes), times[code] > 1
    owner, column = owner[shared], column[code[shared]]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, MATRIX_COLUMNS):
        here = (column >= start) & (column < start + MATRIX_COLUMNS)
        held = np.zeros((len(sizes), MATRIX_COLUMNS), np.float32)
        held[owner[here], column[here] - start] = 1
        both += held[: len(left)] @ held[len(left) :].T
    return both / np.maximum(sizes[: len(left), None] + sizes[None, len(left) :] - both, 1)


def _joined(similar: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what the matrix connects, without repeating a connection."""
    names, at = np.unique(np.r_[left, right], return_inverse=True)
    label = np.arange(len(names))
    own, other = at[: len(left)], at[len(left) :]
    for i, row in enumerate(similar):
        near = other[row]
        groups, first = np.unique(label[near], return_index=True)
        new = groups != label[own[i]]
        for j in near[first[new]]:
            yield int(left[i]), int(names[j])
        label[np.isin(label, groups[new])] = label[own[i]]


def _rest(rows: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links (u, v) of unsettled texts with any other text of their bucket, for rows (bucket, node, settled).

    Both sides of a bucket are dealt to blocks, and each pair of blocks is compared in
    one task as a whole; only links leave it.
    """
    made_of = [F.bit_xor(F.xxhash64("node", "settled", F.lit(i))).alias(f"made_of_{i}") for i in (0, 1)]
    sizes = rows.groupBy("bucket").agg(F.count_if(~F.col("settled")).alias("asking"), F.count("*").alias("held"), *made_of)
    # Bands repeat each other's buckets: one of those with the same texts is enough.
    sizes = sizes.where("held > 1").groupBy("asking", "held", "made_of_0", "made_of_1").agg(F.min("bucket").alias("bucket"))
    blocks = sizes.select("bucket", F.ceil(F.col("asking") / BLOCK_ASKING).cast("int").alias("across"), F.ceil(F.col("held") / BLOCK_HELD).cast("int").alias("down"))
    placed = rows.join(blocks, "bucket").join(bags, "node")

    def part(count: str):
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    def each(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asking = placed.where("not settled").select("bucket", "node", "bag", "down", part("across").alias("i")).select("bucket", "node", "bag", "i", each("down").alias("j"))
    held = placed.select("bucket", "node", "bag", "across", part("down").alias("j")).select("bucket", "node", "bag", "j", each("across").alias("i"))
    # New names, then the old ones again: both sides come from one table and would be mistaken for each other.
    held = held.toDF(*(f"held_{c}" for c in held.columns)).toDF(*held.columns)

    def linked(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(left) and len(right):
            sides = [[np.frombuffer(b, "<u4") for b in side["bag"]] for side in (left, right)]
            links = list(_joined(_overlaps(*sides) >= similarity, left["node"].to_numpy(), right["node"].to_numpy()))
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    keys = ["bucket", "i", "j"]
    return written(asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(linked, "u long, v long"), "links")


def _links(members: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links between texts that share a bucket, for rows (bucket, node, weight), up to links implied by others.

    In each bucket the text with most company leads and is compared with all others.
    Those like it are settled.  Those unlike it are then compared with every text of
    the bucket.  Distance obeys the triangle inequality, so a settled text too close to
    the leader to be like any of those left over takes no part in that.
    """
    leaders = members.groupBy("bucket").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
    matched = written(members.select("bucket", "node").join(leaders, "bucket").where("node != leader"), "led")
    compared = _compared(matched.select("leader", "node").distinct(), bags)
    found = compared.where(F.col("similarity") >= similarity).select(F.col("leader").alias("u"), F.col("node").alias("v"))

    rows = matched.join(compared.distinct(), ["leader", "node"]).select("bucket", "node", "similarity", (F.col("similarity") >= similarity).alias("settled"))
    left = rows.where("not settled").groupBy("bucket").agg(F.max("similarity").alias("most"))
    rows = rows.join(left, "bucket").where(~F.col("settled") | (F.col("similarity") <= F.col("most") + (1 - similarity) + 1e-9))
    rows = written(rows.select("bucket", "node", "settled"), "unsettled")
    return found.union(_rest(rows, bags, similarity))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    bands: int = 25,
    depth: int = 5,
) -> DataFrame:
    """Class of near duplicates of every document: (id, text_key, class_id, class_key).

    Texts linked directly or through others form a class.  ``class_id`` is the
    smallest id in it and ``class_key`` tells classes apart even where ids repeat.
    ``text_key`` is the hash by which rows with the same id are told apart.

    Words are runs of letters and digits, lower-cased.  A text with fewer words
    than a shingle has one shingle of all its words.  Texts without words, null
    counting as empty, are duplicates only of equal texts.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, text_key long, node long, bands array<long>"
    sketches = written(source.mapInArrow(lambda batches: _sketched(batches, words, bands, depth), schema), "sketches")

    cells = sketches.select("node", F.explode("bands").alias("bucket"))
    shared = cells.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most").select("bucket")
    members = written(cells.join(shared, "bucket").distinct(), "members")
    company = members.groupBy("bucket").agg(F.count("*").alias("company"))
    weight = members.join(company, "bucket").groupBy("node").agg(F.sum("company").alias("weight"))
    one = sketches.join(weight.select("node"), "node", "left_semi").groupBy("node").agg(F.min(F.struct("id", "text_key")).alias("row"))
    one = small(written(one.select("node", F.col("row.id").alias("one_id"), F.col("row.text_key").alias("one_key")), "representatives"))
    texts = source.join(one, F.col("id").eqNullSafe(F.col("one_id")) & (F.col("text_key") == F.col("one_key"))).select("node", "text")
    bags = written(texts.mapInArrow(lambda batches: _bagged(batches, words), "node long, bag binary"), "bags")
    links = _links(members.join(weight, "node"), bags, similarity)

    classes = connected_components(links)
    placed = sketches.select("id", "text_key", "node").join(classes, "node", "left")
    placed = placed.select("id", "text_key", F.coalesce("component", "node").alias("class_key"))
    # Most documents are alone in their class.  Only the others look up their class' name.
    named = placed.groupBy("class_key").agg(F.min("id").alias("class_id"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    named = small(written(named, "classes"))
    return placed.join(named, "class_key", "left").select("id", "text_key", F.coalesce("class_id", "id").alias("class_id"), "class_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id; of several such rows, one.

    What goes is decided on ids and hashes.  Texts stay where they are, unless more than
    ``storage.BROADCAST_ROWS`` documents go; then each is moved once.
    """
    classes = written(near_duplicates(docs, id_col, text_col, **options), "placed")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    shared = classes.groupBy("class_key").agg(F.min(place).alias("first"), F.count("*").alias("rows")).where("rows > 1").select("class_key", "first")
    members = classes.join(small(written(shared, "shared-classes")), "class_key").withColumn("stays", place == F.col("first"))
    copies = members.groupBy("id", "text_key", "stays").agg(F.count("*").alias("rows")).where("not stays or rows > 1")
    known = small(written(copies.select("id", "text_key", "stays"), "copies"))

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    row_id, key = F.col("row").getField(id_col), F.xxhash64(F.col("row").getField(text_col))
    met = rows.select("row", row_id.alias("row_id"), key.alias("row_key")).join(
        known, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")), "left"
    )
    # Repeated rows that stay are few: only they meet to leave one of each.
    repeated = met.where("stays").dropDuplicates(["row_id", "row_key"])
    return met.where("stays is null").unionByName(repeated).select("row.*")
