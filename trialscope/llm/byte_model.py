"""Code length of texts by prediction by partial matching over bytes.

The model is a trie of the contexts seen in the learning texts: up to five bytes,
each with counts of what followed.  A symbol is predicted from its longest known
context.  Where it never followed that context, an escape is coded and the next
shorter one is asked, without the symbols that the longer one had already ruled
out (exclusion).  An escape is as likely as the number of distinct followers over
that number and all counts.  Behind the empty context all symbols left are equally
likely.  A text is its bytes, A-Z lower-cased, and an end.

The trie is never in one place.  Documents are dealt to blocks.  A block sends the
distinct six-symbol runs it holds, with their counts; the runs are added up over
the corpus and turned into probabilities by their last context bytes, and each block gets
back those of its own runs.  Word counts travel the same way.  What occurs in the most
blocks is sent to all tasks as one table of fixed size, so that only rarer runs and
words travel.  All texts are counted, at any size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm import textarrays as ta
from trialscope.llm.storage import written

ORDER = 5
#: 256 bytes and the end, which also fills the context before a text.
END = 256
SYMBOLS = 257
BITS = 9
BLOCK_BYTES = 16 << 20
#: Text looked at together; each byte takes about 60 bytes of memory meanwhile.
SLICE_BYTES = 1 << 20
#: Keys are written in order: their differences take half the room.
SORTED_NUMBERS = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false", "compression": "zstd"}
#: Groups of the trie: each holds whole two-symbol contexts.
TRIE_GROUPS = 256
#: Runs and words that every task may hold, at 16 bytes each.
COMMON = 1_000_000
#: Set in the keys of words, which are negative by it; runs have 54 bits.
WORD = np.int64(-(2**63))


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with those before it that count as one number, and each text's first; a text has one more than its bytes."""
    data, offsets = ta.text_bytes(column)
    rows = len(offsets) - 1
    symbols = np.full(len(data) + rows * (ORDER + 1), END, np.int64)
    at = np.arange(len(data)) + np.repeat(np.arange(rows) * (ORDER + 1) + ORDER, np.diff(offsets))
    symbols[at] = ta.LOWER[data]
    first = offsets + np.arange(rows + 1)
    ends = np.arange(first[-1]) + np.repeat((np.arange(rows) + 1) * ORDER, np.diff(first))
    run = np.zeros(len(ends), np.int64)
    for back in range(ORDER, -1, -1):
        run = (run << BITS) | symbols[ends - back]
    return run, first


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 63-bit hash as a negative number, and each text's first."""
    found = ta.words(column, ta.SOLID)
    return found.hashed().view(np.int64) | WORD, found.first


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _counted(table: pa.Table) -> pa.Table:
    """Distinct runs and words of a block, with how often they occur in learning texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in table.combine_chunks().to_batches():
        for part in ta.slices(batch, "text", SLICE_BYTES):
            learns = part["learns"].to_numpy(zero_copy_only=False).astype(np.int64)
            for found in (_runs, _words):
                keys, first = found(part["text"])
                codes, distinct = pd.factorize(keys)
                held.append((distinct, np.bincount(codes, np.repeat(learns, np.diff(first)), len(distinct))))
    key, n = _summed([k for k, _ in held], [c for _, c in held])
    return pa.table({"block": np.full(len(key), table["block"][0].as_py()), "key": key, "n": n})


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted table, and whether they are there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


class _Level:
    """Contexts of one length with their followers; for exclusion, what the next shorter context says of them."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.runs, self.counts = runs, counts
        self.contexts, of = np.unique(runs >> BITS, return_inverse=True)
        self.of = of
        self.total = np.bincount(of, counts, len(self.contexts))
        self.distinct = np.bincount(of, minlength=len(self.contexts)).astype(float)

    def exclude(self, shorter: np.ndarray) -> None:
        """``shorter``: for each run, its symbol's count after the next shorter context."""
        self.ruled_out = np.bincount(self.of, shorter, len(self.contexts))


def log_probabilities(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each run's last symbol after those before it.

    ``runs`` are distinct and hold all runs of the corpus whose last two context symbols
    are the same; ``pairs[a, b]`` counts b after a in all learning texts.
    """
    seen = counts > 0
    levels = {ORDER: _Level(*_summed([runs[seen]], [counts[seen]]))}
    for order in range(ORDER - 1, 0, -1):
        mask = (1 << BITS * (order + 1)) - 1
        if order >= 2:
            longer = levels[order + 1]
            levels[order] = _Level(*_summed([longer.runs & mask], [longer.counts]))
        below = levels.get(order)
        longer = levels[order + 1]
        longer.exclude(below.counts[_find(below.runs, longer.runs & mask)[0]] if below else pairs[(longer.runs >> BITS) & 511, longer.runs & 511])

    single = pairs.sum(axis=0)
    out, open_ = np.zeros(len(runs)), np.ones(len(runs), bool)
    total_ruled, distinct_ruled = np.zeros(len(runs)), np.zeros(len(runs))
    for order in range(ORDER, -1, -1):
        symbol, before = runs & 511, (runs >> BITS) & 511
        if order >= 2:
            level, part = levels[order], runs & ((1 << BITS * (order + 1)) - 1)
            at, known = _find(level.contexts, part >> BITS)
            place, follows = _find(level.runs, part)
            total, distinct, ruled = (np.where(known, x[at], 0) if len(x) else np.zeros(len(runs)) for x in (level.total, level.distinct, level.ruled_out))
            count = np.where(follows, level.counts[place], 0) if len(level.runs) else np.zeros(len(runs))
        elif order == 1:
            total, distinct, count = pairs.sum(axis=1)[before], (pairs > 0).sum(axis=1)[before].astype(float), pairs[before, symbol]
            ruled = ((pairs > 0) * single).sum(axis=1)[before]
        else:
            total, distinct, count, ruled = np.full(len(runs), single.sum()), np.full(len(runs), float((single > 0).sum())), single[symbol], np.zeros(len(runs))
        left = total - total_ruled + distinct - distinct_ruled
        coded = open_ & (count > 0)
        out[coded] += np.log10(count[coded] / left[coded])
        open_ &= ~coded
        escapes = open_ & (distinct > distinct_ruled)
        out[escapes] += np.log10((distinct - distinct_ruled)[escapes] / left[escapes])
        total_ruled, distinct_ruled = ruled, distinct
    out[open_] -= np.log10(SYMBOLS - (single > 0).sum())
    return out


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, added up text by text."""
    out = np.zeros(len(first) - 1)
    filled = np.diff(first) > 0
    if len(values):
        out[filled] = np.add.reduceat(values, first[:-1][filled])
    return out


def scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learns_col: str = "learns") -> DataFrame:
    """Score every text by what the rows marked in ``learns_col`` teach.

    Returns (id, learns, n_tokens, n_known, train_tokens, base_score, score).  ``score`` is the
    model's log10 probability of the whole text.  ``base_score`` is that of its words
    and one end under single-word counts with one added to each.  A null text is an
    empty one, a null mark is false.  Repeated rows are learnt as often as they occur.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(learns_col, F.lit(False)).alias("learns"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    source = source.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    held = written(source.groupBy("block").applyInArrow(_counted, "block long, key long, n long"), "runs", **SORTED_NUMBERS)
    totals = held.groupBy("key").agg(F.sum("n").alias("n"), F.floor(4 * F.log2(F.count("*"))).cast("int").alias("spread"))
    totals = written(totals.sortWithinPartitions("key"), "totals", **SORTED_NUMBERS)
    is_word = F.col("key") < 0

    texts = source.where("learns").count()
    words = totals.where(is_word & (F.col("n") > 0)).agg(F.sum("n"), F.count("*")).first()
    n, distinct = (words[0] or 0) + texts, words[1] + (texts > 0)
    # At most 257 x 257 rows, whatever the corpus.
    pairs = np.zeros((SYMBOLS, SYMBOLS))
    low = F.col("key").bitwiseAND((1 << 2 * BITS) - 1)
    for row in totals.where(~is_word & (F.col("n") > 0)).groupBy(low.alias("pair")).agg(F.sum("n").alias("n")).collect():
        pairs[row.pair >> BITS, row.pair & 511] = row.n

    def predicted(group: pd.DataFrame) -> pd.DataFrame:
        value = log_probabilities(group["key"].to_numpy(), group["n"].to_numpy(), pairs)
        return pd.DataFrame({"key": group["key"], "value": value, "spread": group["spread"]})

    context = F.shiftright("key", BITS).bitwiseAND((1 << 2 * BITS) - 1)
    runs = totals.where(~is_word).groupBy(F.pmod(F.xxhash64(context), F.lit(TRIE_GROUPS)).alias("trie"))
    model = runs.applyInPandas(predicted, "key long, value double, spread int")
    model = written(model.union(totals.where(is_word).select("key", F.col("n").cast("double"), "spread")), "model", compression="zstd")

    # A row for each quarter of a doubling of the number of blocks.
    least, room = None, COMMON
    for row in model.groupBy("spread").count().orderBy(F.desc("spread")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.spread
    is_common = F.col("spread") >= F.lit(least)
    common = model.where(is_common).select("key", "value")
    table = common.toArrow()
    sent = docs.sparkSession.sparkContext.broadcast((table["key"].to_numpy(), table["value"].to_numpy()))
    rare = model.where(~F.coalesce(is_common, F.lit(False))).select("key", "value")
    answers = held.select("block", "key").join(F.broadcast(common.select("key")), "key", "left_anti").join(rare, "key")

    def scored(texts_of: pa.Table, answer: pa.Table) -> pa.Table:
        keys = pd.Index(np.concatenate([sent.value[0], answer["key"].to_numpy()]))
        values = np.concatenate([sent.value[1], answer["value"].to_numpy()])
        out = []
        for batch in texts_of.combine_chunks().to_batches():
            for part in ta.slices(batch, "text", SLICE_BYTES):
                (run, first), (word, first_word) = _runs(part["text"]), _words(part["text"])
                value = values[keys.get_indexer(run)]
                count = values[keys.get_indexer(word)]
                base = _sums(np.log10((count + 1) / (n + distinct + 1)), first_word) + np.log10((texts + 1) / (n + distinct + 1))
                out.append(
                    pa.table(
                        {
                            "id": part["id"],
                            "learns": part["learns"],
                            "n_tokens": np.diff(first_word) + 1,
                            "n_known": _sums((count > 0).astype(float), first_word).astype(np.int64) + (texts > 0),
                            "train_tokens": np.full(part.num_rows, n, np.int64),
                            "base_score": base,
                            "score": _sums(value, first),
                        }
                    )
                )
        return pa.concat_tables(out)

    id_type = source.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, learns boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return source.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, columns)
