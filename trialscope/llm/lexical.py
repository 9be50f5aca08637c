"""Ranked word search with bit-sliced Bloom signatures.

The corpus is indexed in blocks of documents of similar length.  A document's
signature is a Bloom filter of its terms, with one more entry each time a term's
count reaches the next level.  A block stores the signatures sliced: one bitmap over its
documents for each bit of the filter.  The bitmaps of a term's bits, combined with
"and", hold every document that has the term, and a few more.  Summed up with the
terms' weights they give an upper bound on each document's score.

A search reads the blocks one after another and keeps the best documents seen for each
item.  Only documents whose bound reaches the worst of these are scored exactly, from the
term counts that the block also holds, so no document is left out that belongs to the
result.  Texts are read once, for the index.

Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased, known by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm import textarrays as ta
from trialscope.llm.storage import small, written

#: Documents in a block, at most.
DOCS_PER_BLOCK = 2048
#: Bits set for each entry of a signature, and the least number of bits a signature has for each entry.
HASHES, BITS_PER_ENTRY = 4, 16
#: Term counts that make an entry of their own.
LEVELS = (1, 2, 4, 8, 16, 64)
#: Term and item pairs searched in one pass over the index, on average.
PAIRS_PER_PASS = 200_000
#: Bitmap cells unpacked at once.
CELLS = 1 << 22
#: Groups in which the results of tasks are merged first.
MERGE_GROUPS = 64


def _places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """Bits of a signature of ``width`` bits (a power of two) that an entry sets: one column for each term."""
    with np.errstate(over="ignore"):
        hashed = ta.mix(terms + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64))
        steps = np.arange(HASHES, dtype=np.uint64)[:, None] * ((hashed >> np.uint64(32)) | np.uint64(1))
        return ((hashed + steps) & np.uint64(width - 1)).astype(np.int64)


def _sliced(doc: np.ndarray, terms: np.ndarray, counts: np.ndarray, docs: int, width: int) -> np.ndarray:
    """Packed bitmaps over ``docs`` documents, one for each of ``width`` bits."""
    cells = np.zeros((width, docs), bool)
    for level, least in enumerate(LEVELS):
        held = counts >= least
        cells[_places(terms[held], level, width), doc[held]] = True
    return np.packbits(cells, axis=1)


def _one(values: np.ndarray) -> pa.Array:
    """A list column with a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows for documents (id, text); those without terms are left out."""
    for batch in batches:
        for part in ta.slices(batch, "text"):
            found = ta.words(part["text"], ta.ALNUM)
            if not len(found.codes):
                continue
            hashed = ta.hashes(found.vocabulary)
            order = np.argsort(hashed)
            code = np.empty(len(order), np.int64)
            code[order] = np.arange(len(order))
            lengths = np.diff(found.first)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            entry, count = np.unique(doc * len(order) + code[found.codes], return_counts=True)
            doc, term = np.divmod(entry, len(order))
            entries = sum(np.bincount(doc[count >= least], minlength=len(lengths)) for least in LEVELS)
            width = np.where(entries > 0, 2 ** np.ceil(np.log2(np.maximum(entries, 4) * BITS_PER_ENTRY)).astype(np.int64), 0)
            for size in np.unique(width[width > 0]):
                alike = np.flatnonzero(width == size)
                for at in range(0, len(alike), DOCS_PER_BLOCK):
                    members = alike[at : at + DOCS_PER_BLOCK]
                    place = np.full(len(lengths), -1)
                    place[members] = np.arange(len(members))
                    inside = place[doc] >= 0
                    vocabulary, codes = np.unique(term[inside], return_inverse=True)
                    of, terms = place[doc[inside]], hashed[order][vocabulary]
                    slices = _sliced(of, terms[codes], count[inside], len(members), int(size))
                    yield pa.RecordBatch.from_pydict({
                        "ids": pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), part["id"].take(pa.array(members))),
                        "lengths": _one(lengths[members]),
                        "terms": _one(terms.view(np.int64)),
                        "holders": _one(np.bincount(codes)),
                        "entries": _one(np.bincount(of, minlength=len(members)).astype(np.int32)),
                        "codes": _one(codes.astype(np.int32)),
                        "counts": _one(count[inside].astype(np.int32)),
                        "slices": pa.array([slices.tobytes()], pa.binary()),
                    })


@dataclass
class _Queries:
    """Items of one pass: ``terms[pair]`` with ``weights[pair]`` belong to item ``owner[pair]``; owners rise."""

    items: pa.Table
    owner: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    words: int


def _gain(counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied by when it occurs ``counts`` times."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


class _Block:
    """One row of the index, with the queries' terms looked up in it."""

    def __init__(self, row: dict, asked: _Queries):
        self.asked = asked
        lengths = row["lengths"]
        self.docs = len(lengths)
        self.lengths = lengths
        self.norm = 50 + 50 * lengths * asked.documents // asked.words
        self.slices = np.frombuffer(row["slices"], np.uint8).reshape(-1, -(-self.docs // 8))
        terms = row["terms"].view(np.uint64)
        self.width = len(terms)
        code = np.minimum(np.searchsorted(terms, asked.terms), self.width - 1)
        self.code = np.where(terms[code] == asked.terms, code, -1)
        self.entry = np.repeat(np.arange(self.docs), row["entries"]) * self.width + row["codes"]
        self.counts = row["counts"].astype(np.int64)

    def bounds(self) -> np.ndarray:
        """Upper bound on the score of each item (row) and document (column)."""
        asked, before = self.asked, 0
        out = np.zeros((len(asked.items), self.docs), np.int64)
        for level in range(len(LEVELS)):
            most = self.lengths if level + 1 == len(LEVELS) else np.minimum(LEVELS[level + 1] - 1, self.lengths)
            gain = _gain(most, self.norm)
            held = np.bitwise_and.reduce(self.slices[_places(asked.terms, level, len(self.slices))], axis=0)
            some = np.flatnonzero(held.any(axis=1))
            step = max(CELLS // self.docs, 1)
            for at in range(0, len(some), step):
                pairs = some[at : at + step]
                cells = np.unpackbits(held[pairs], axis=1, count=self.docs) * asked.weights[pairs, None]
                starts = np.flatnonzero(np.r_[True, np.diff(asked.owner[pairs]) > 0])
                out[asked.owner[pairs[starts]]] += np.add.reduceat(cells, starts, axis=0) * (gain - before)
            before = gain
        return out

    def scores(self, pairs: slice, docs: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for the item that has these pairs."""
        code, weights = self.code[pairs], self.asked.weights[pairs]
        known = np.flatnonzero(code >= 0)
        total = np.zeros(len(docs), np.int64)
        step = max(CELLS // max(len(docs), 1), 1)
        for at in range(0, len(known), step):
            some = known[at : at + step]
            wanted = docs[:, None] * self.width + code[some]
            found = np.minimum(np.searchsorted(self.entry, wanted), len(self.entry) - 1)
            counts = np.where(self.entry[found] == wanted, self.counts[found], 0)
            total += (weights[some] * _gain(counts, self.norm[docs][:, None])).sum(axis=1)
        return total


def _search(batches: Iterator[pa.RecordBatch], asked: _Queries, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for each item: (item_id, text_key, id, score)."""
    best: list[list[tuple]] = [[] for _ in range(len(asked.items))]
    least = np.ones(len(best), np.int64)
    first = np.searchsorted(asked.owner, np.arange(len(best) + 1))
    id_type = None
    for batch in batches:
        id_type = batch.schema.field("ids").type.value_type
        for at in range(batch.num_rows):
            row = {c: batch[c][at].values.to_numpy() for c in ("lengths", "terms", "entries", "codes", "counts")}
            block = _Block({**row, "slices": batch["slices"][at].as_py()}, asked)
            ids, bounds = batch["ids"][at].values, block.bounds()
            for item in np.flatnonzero((bounds >= least[:, None]).any(axis=1)):
                bound = bounds[item]
                docs = np.flatnonzero(bound >= least[item])
                docs = docs[np.argsort(-bound[docs], kind="stable")]
                # The most promising ones first: they raise what the others have to reach.
                for some in (docs[:k], docs[k:]):
                    some = some[bound[some] >= least[item]]
                    scores = block.scores(slice(first[item], first[item + 1]), some)
                    good = scores >= least[item]
                    found = zip((-scores[good]).tolist(), ids.take(pa.array(some[good])).to_pylist(), strict=True)
                    best[item] = sorted([*best[item], *found])[:k]
                    if len(best[item]) == k:
                        least[item] = -best[item][-1][0]
    if id_type is not None:
        owner = np.repeat(np.arange(len(best)), [len(b) for b in best])
        rows = [pair for b in best for pair in b]
        keys = [asked.items[c].combine_chunks().take(pa.array(owner, pa.int64())) for c in ("item_id", "text_key")]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array([r[1] for r in rows], id_type), pa.array([-r[0] for r in rows], pa.int64())], ["item_id", "text_key", "id", "score"]
        )


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch, "text"):
            found = ta.words(part["text"], ta.ALNUM)
            row = np.repeat(np.arange(part.num_rows), np.diff(found.first))
            terms = pa.array(found.hashed().view(np.int64))
            yield pa.RecordBatch.from_arrays([part["item_id"].take(pa.array(row)), part["text_key"].take(pa.array(row)), terms], ["item_id", "text_key", "term"])


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: (item_id, rank, id, score).

    ``items`` has (item_id, text).  Equal scores rank by rising id.  Null and empty texts have
    no terms: such items give no rows, such documents are never found.  Documents with a null id
    take no part.  Each row of ``docs`` is a document, also where ids repeat.  Equal rows of ``items``
    count once; different texts with one item_id are ranked as items of their own.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    id_type, item_type = (t.dataType.simpleString() for t in (source.schema["id"], items.schema["item_id"]))
    index = written(
        source.mapInArrow(
            _blocks,
            f"ids array<{id_type}>, lengths array<long>, terms array<long>, holders array<long>, "
            "entries array<int>, codes array<int>, counts array<int>, slices binary",
        ),
        "signatures",
        **{"parquet.block.size": str(16 << 20)},
    )
    size = index.agg(F.sum(F.size("lengths")).alias("documents"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words")).first()
    pairs = items.select("item_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _item_terms, f"item_id {item_type}, text_key long, term long"
    )
    pairs = written(pairs.distinct(), "item-terms")
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("held")).select(F.col("held.terms").alias("term"), "held.holders")
    held = held.join(small(pairs.select("term").distinct()), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("holders"))
    rarity = F.lit(2.0 * (size.documents or 0) + 2) / (2 * F.col("holders") + 1)
    passes = -(-pairs.count() // PAIRS_PER_PASS) or 1
    weighted = pairs.join(held, "term").select(
        "item_id", "text_key", "term", F.floor(1000 * F.ln(rarity)).alias("weight"), F.pmod(F.xxhash64("item_id", "text_key"), F.lit(passes)).alias("pass")
    )
    weighted = written(weighted, "item-weights")

    found = None
    for turn in range(passes):
        asked = _queries(weighted.where(F.col("pass") == turn), size.documents, size.words)
        best = index.drop("holders").mapInArrow(lambda b, asked=asked: _search(b, asked, k), f"item_id {item_type}, text_key long, id {id_type}, score long")
        best = written(best, "ranked", batch_rows=4)
        found = best if found is None else found.unionByName(best)

    # Few items and many tasks: each item's rows are thinned out in several groups before they meet.
    item = ["item_id", "text_key"]
    order = [F.desc("score"), F.asc("id")]
    spread = Window.partitionBy(*item, F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*item).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def _queries(weighted: DataFrame, documents: int, words: int) -> _Queries:
    """Bring the items of one pass to the driver."""
    pairs = F.collect_list(F.struct("term", "weight")).alias("pairs")
    held = weighted.groupBy("item_id", "text_key").agg(pairs).toArrow().combine_chunks()
    lists = held["pairs"].combine_chunks()
    flat = lists.flatten()
    owner = np.repeat(np.arange(len(held)), lists.value_lengths().to_numpy())
    term, weight = (flat.field(name).to_numpy() for name in ("term", "weight"))
    return _Queries(held.select(["item_id", "text_key"]), owner, term.view(np.uint64), weight, documents, words)
