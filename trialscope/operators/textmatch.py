"""Exact LIKE matching of many patterns against a dictionary of distinct strings.

Matching every pattern against every string is a nested loop.  Instead each
pattern is reduced to a probe: one n-gram (n <= 3) of its longest literal
run between wildcards.  Any string the pattern matches contains that run,
hence each of its n-grams, so an equi-join of probes with the dictionary's
n-gram index yields every match; the exact check then filters the
candidates.  Of the run's n-grams the probe is the *rarest* in the
dictionary (frequencies are a map-side-combined count over the index), so a
pattern containing a very common gram such as "the" does not fan out to a
large share of the dictionary.  Patterns without any literal character
probe an empty gram that every string carries, which is what they match.
The dictionary holds distinct values (terms, sponsors, places), so the
index grows with the vocabulary, not with the number of trials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def longest_run(literal: Column) -> Column:
    """Longest run of an input between its '%' and '_' wildcards ('' when none)."""
    runs = F.split(literal, "[%_]", -1)
    return F.aggregate(
        runs,
        F.lit(""),
        lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc),
    )


def _gram_at(v: Column, n: int):
    """Element function: the n-gram of ``v`` starting at position i."""

    def at(i: Column) -> Column:
        return F.struct(F.lit(n).alias("n"), F.substring(v, i, n).alias("gram"))

    return at


def gram_index(values: DataFrame, value: str = "value", keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., value, n, gram): every distinct 1..3-gram of each value, plus the empty gram."""
    v = F.col(value)
    grams = F.array_distinct(
        F.flatten(
            F.array(
                *[
                    F.transform(F.sequence(F.lit(1), F.greatest(F.length(v) - n + 1, F.lit(0))), _gram_at(v, n))
                    for n in range(1, GRAM + 1)
                ]
            )
        )
    )
    grams = F.filter(grams, lambda g: F.length(g["gram"]) == g["n"])
    every = F.array(F.struct(F.lit(0).alias("n"), F.lit("").alias("gram")))
    staged = values.select(*keys, v.alias("value")).withColumn("_grams", F.concat(every, grams))
    return staged.select(*keys, "value", F.inline("_grams"))


def _run_grams(run: Column) -> Column:
    """array<struct<n, gram>>: the n-grams of a literal run, n = min(3, length); the empty gram when empty."""
    n = F.least(F.length(run), F.lit(GRAM))
    starts = F.sequence(F.lit(1), F.greatest(F.length(run) - n + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda i: F.struct(n.alias("n"), F.substring(run, i, n).alias("gram")))
    )


def rarest_probe(patterns: DataFrame, index: DataFrame, keys: tuple[str, ...], run: Column) -> DataFrame:
    """``patterns`` with (n, gram): the gram of ``run`` with the fewest dictionary values.

    A gram no value carries has count 0 and is chosen: the pattern then
    matches nothing, which the empty join shows.
    """
    freq = index.groupBy(*keys, "n", "gram").agg(F.count(F.lit(1)).alias("cnt"))
    cols = [c for c in patterns.columns]
    grams = patterns.select(*cols, F.inline(_run_grams(run)))
    counted = grams.join(freq, [*keys, "n", "gram"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
    best = counted.groupBy(*cols).agg(F.min_by(F.struct("n", "gram"), F.struct("cnt", "n", "gram")).alias("p"))
    return best.select(*cols, "p.n", "p.gram")


def like_matches(patterns: DataFrame, values: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """All (pid, keys..., value) with ``value LIKE pattern`` and equal ``keys``.

    ``patterns``: pid, keys, literal (the lower-cased input, wildcards live),
    pattern (the LIKE pattern).  ``values``: distinct (keys, lower-cased
    ``value``).  An input without wildcards is checked with ``contains``,
    which needs no per-row pattern compilation; only inputs with '%' or '_'
    run the LIKE itself.
    """
    index = gram_index(values, keys=keys)
    pats = patterns.select("pid", *keys, "literal", "pattern")
    probes = rarest_probe(pats, index, keys, longest_run(F.col("literal")))
    cand = probes.join(index, [*keys, "n", "gram"])
    plain = ~F.col("literal").rlike("[%_]")
    hit = F.when(plain, F.col("value").contains(F.col("literal"))).otherwise(F.expr("value LIKE pattern"))
    return cand.filter(hit).select("pid", *keys, "value").distinct()


def substring_matches(probes: DataFrame, values: DataFrame) -> DataFrame:
    """All (pid, value) where ``value`` contains the non-empty ``literal`` as plain text.

    ``probes``: pid, literal (lower-cased, no wildcards).  ``values``:
    distinct lower-cased ``value``.  The literal's rarest n-gram is looked
    up in the dictionary's n-gram index; ``contains`` checks the candidates
    exactly.
    """
    index = gram_index(values)
    lits = probes.filter(F.length("literal") > 0).select("pid", "literal")
    keyed = rarest_probe(lits, index, (), F.col("literal"))
    cand = keyed.join(index, ["n", "gram"])
    return cand.filter(F.col("value").contains(F.col("literal"))).select("pid", "value").distinct()
