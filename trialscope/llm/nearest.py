"""Nearest vectors by inner product, with randomly rotated one-bit codes.

A vector is rotated at random and only the signs are kept, a bit for each
dimension, with two numbers that correct the estimate.  An inner product is then
estimated from the bits, with a bound on its error.  Original vectors are read
only where the bound leaves a chance to be among the nearest.

An estimate counts the bits that a vector's signs and a query's rounded entries have
in common.  Queries meet all vectors block by block.  Each pair of a query block and a vector
block is a task of its own that keeps its best, and the best of all blocks are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.storage import written

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
#: Standard deviations of the estimate's error that the bound allows for.
CONFIDENCE = 3.0
#: Bits for each entry of a query.
QUERY_BITS = 4
#: Queries that share one product with the originals.
BATCH = 64


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    basis, upper = np.linalg.qr(np.random.Generator(np.random.PCG64(size)).standard_normal((size, size)))
    return (basis * np.sign(np.diag(upper))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, scale, error) for each vector: its inner product with a unit query is about
    ``scale`` times the query's with the signs, give or take ``error``."""
    turned = vectors.astype(np.float32) @ rotation(vectors.shape[1])
    norm = np.linalg.norm(turned.astype(np.float64), axis=1)
    signs = turned > 0
    aligned = np.abs(turned).sum(axis=1, dtype=np.float64) / np.sqrt(vectors.shape[1]) / norm
    spread = np.sqrt(np.maximum(1 - aligned**2, 0) / max(vectors.shape[1] - 1, 1))
    return np.packbits(signs, axis=1), norm / aligned / np.sqrt(vectors.shape[1]), norm * spread / aligned


def _as_words(packed: np.ndarray) -> np.ndarray:
    """Packed bits as 64-bit numbers: a row for each 64 dimensions, a column for each vector."""
    out = np.zeros((len(packed), -(-packed.shape[1] // 8) * 8), np.uint8)
    out[:, : packed.shape[1]] = packed
    return np.ascontiguousarray(out.view(np.uint64).T)


def estimates(turned: np.ndarray, bits: np.ndarray, scale: np.ndarray) -> Iterator[np.ndarray]:
    """Each rotated query's inner products with all coded vectors, from common bits alone.

    A query's entries are rounded to whole numbers of ``QUERY_BITS`` bits.  Their sum
    over a vector's positive signs is then counted bit by bit.
    """
    signs = _as_words(bits)
    positive = np.bitwise_count(signs).sum(axis=0, dtype=np.float32)
    low = turned.min(axis=1)
    step = np.maximum((turned.max(axis=1) - low) / (2**QUERY_BITS - 1), np.finfo(np.float32).tiny)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
    planes = [_as_words(np.packbits((levels >> bit) & 1, axis=1)) for bit in range(QUERY_BITS)]
    everything = low * turned.shape[1] + step * levels.sum(axis=1)
    for i in range(len(turned)):
        common = np.zeros(signs.shape[1], np.uint32)
        for bit, plane in enumerate(planes):
            for held, asked in zip(signs, plane[:, i], strict=True):
                common += np.left_shift(np.bitwise_count(held & asked), bit, dtype=np.uint32)
        yield (2 * (low[i] * positive + step[i] * common) - everything[i]) * scale


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: tuple, k: int):
    """Best ``k`` of a block for each query: (query index, vector index, score).

    The vectors that look best give a score that the others have to reach.  Those whose bound
    does are multiplied with a batch of queries at once.
    """
    bits, scale, error = codes[0], codes[1].astype(np.float32), codes[2].astype(np.float32)
    turned = queries.astype(np.float32) @ rotation(vectors.shape[1])
    length, longest = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(queries), BATCH):
        batch = queries[start : start + BATCH]
        near = np.zeros((len(batch), len(ids)), bool)
        for i, estimate in enumerate(estimates(turned[start : start + BATCH], bits, scale)):
            others = ids != query_ids[start + i]
            least = -np.inf
            if others.sum() > 4 * k:
                first = np.argpartition(np.where(others, -estimate, np.inf), 4 * k)[: 4 * k]
                least = np.partition(vectors[first] @ batch[i], -k)[-k]
            near[i] = others & (estimate + error * np.float32(CONFIDENCE * length[start + i]) >= least)
        needed = np.flatnonzero(near.any(axis=0))
        products = batch @ vectors[needed].T
        for i, product in enumerate(products):
            product[~near[i, needed]] = -np.inf
            # Equal vectors must have equal scores, which a matrix product doesn't promise to the last digit.
            least = np.partition(product, -k)[-k] - 1e-9 * length[start + i] * longest if len(product) > k else -np.inf
            at = needed[np.flatnonzero((product >= least) & (product > -np.inf))]
            score = (vectors[at] * batch[i]).sum(axis=1)
            best = np.lexsort((ids[at], -score))[:k]
            yield np.full(len(best), start + i), at[best], score[best]


def usable(vector: Column) -> Column:
    """Vectors that take part: not null, empty or zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, id, score).

    Ties go to the smaller id.  A query isn't compared with rows of its own id.
    Of rows with equal ids the one with the smallest vector counts; rows with a null id
    take no part.  Only vectors of the same length are compared.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")).withColumn("size", F.size("vector"))

    def encoded(batches):
        for batch in batches:
            for _, part in batch.groupby("size"):
                bits, scale, error = encode(np.vstack(part["vector"]))
                yield part.assign(bits=[b.tobytes() for b in bits], scale=scale, error=error)

    id_type = rows.schema["id"].dataType.simpleString()
    coded = written(rows.mapInPandas(encoded, f"id {id_type}, vector array<double>, asks boolean, size int, bits binary, scale double, error double"), "vector-codes", batch_rows=10_000)
    n, asking = coded.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-n // VECTORS_PER_BLOCK) or 1, -(-asking // QUERIES_PER_BLOCK) or 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    held = coded.drop("asks").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", each(groups))
    asked = coded.where("asks").select("id", "vector", "size", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int").alias("group")).withColumn("block", each(blocks))

    def matched(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            queries, block = np.vstack(left["vector"]), np.vstack(right["vector"])
            bits = np.frombuffer(b"".join(right["bits"]), np.uint8).reshape(len(right), -1)
            codes = bits, right["scale"].to_numpy(), right["error"].to_numpy()
            ids, asking_ids = right["id"].to_numpy(), left["id"].to_numpy()
            for at, near, score in _search(queries, asking_ids, block, ids, codes, k):
                out.append(pd.DataFrame({"query_id": asking_ids[at], "id": ids[near], "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["size", "block", "group"]
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(matched, f"query_id {id_type}, id {id_type}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
