"""Order of landed registry pages, recovered from page tokens.

Each landed page names the token of its successor.  The order of pages in a
fetch run is the shortest number of hops from the run's first page (the page
requested without a token).  Chains can be arbitrarily long, so the hop
count is computed by pointer doubling: level k relates each page to the
pages exactly 2^k hops ahead, and positions are extended by 2^k per round.
The number of rounds is about log2 of the longest chain and is decided by
the data: it stops when a round reaches no new page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_chain_order(studies: DataFrame, max_rounds: int = 64) -> DataFrame:
    """One row per landed page: run_id, page_token, page_no (null when unreachable), n_rows.

    ``max_rounds`` only guards against runaway loops: 64 doubling rounds
    cover chains of 2^64 pages.
    """
    pages = studies.groupBy("run_id", "page_token").agg(F.count(F.lit(1)).alias("n_rows"))
    pages = pages.checkpoint()
    hops = (
        studies.filter(F.col("next_page_token").isNotNull())
        .select("run_id", F.col("page_token").alias("src"), F.col("next_page_token").alias("dst"))
        .distinct()
    )
    # Keep only hops that land on a page that exists.
    targets = pages.select(F.col("run_id").alias("t_run"), F.col("page_token").alias("t_tok"))
    jump = (
        hops.join(targets, (hops["run_id"] == targets["t_run"]) & (hops["dst"] == targets["t_tok"]), "left_semi")
        .checkpoint()
    )
    # pos: hops from the run's first page; null while not reached.
    dist = pages.select(
        "run_id",
        "page_token",
        F.when(F.col("page_token").isNull(), F.lit(0)).cast("bigint").alias("pos"),
    ).checkpoint()
    step = 1
    for _ in range(max_rounds):
        reached = dist.filter(F.col("pos").isNotNull())
        ahead = (
            reached.alias("r")
            .join(
                jump.alias("j"),
                (F.col("r.run_id") == F.col("j.run_id")) & F.col("r.page_token").eqNullSafe(F.col("j.src")),
            )
            .groupBy(F.col("r.run_id").alias("run_id"), F.col("j.dst").alias("page_token"))
            .agg(F.min(F.col("r.pos") + step).alias("ahead_pos"))
        )
        joined = dist.alias("d").join(
            ahead.alias("a"),
            (F.col("d.run_id") == F.col("a.run_id")) & F.col("d.page_token").eqNullSafe(F.col("a.page_token")),
            "left",
        )
        dist_next = joined.select(
            F.col("d.run_id").alias("run_id"),
            F.col("d.page_token").alias("page_token"),
            F.coalesce(F.col("d.pos"), F.col("a.ahead_pos")).alias("pos"),
            (F.col("d.pos").isNull() & F.col("a.ahead_pos").isNotNull()).alias("fresh"),
        ).checkpoint()
        dist = dist_next.select("run_id", "page_token", "pos")
        if dist_next.filter("fresh").isEmpty():
            break
        # Double the jump: pages 2^(k+1) hops ahead are 2^k hops ahead of those 2^k ahead.
        jump = (
            jump.alias("x")
            .join(jump.alias("y"), (F.col("x.run_id") == F.col("y.run_id")) & (F.col("x.dst") == F.col("y.src")))
            .select(F.col("x.run_id").alias("run_id"), F.col("x.src").alias("src"), F.col("y.dst").alias("dst"))
            .distinct()
            .checkpoint()
        )
        step *= 2
    return pages.alias("p").join(
        dist.alias("r"),
        (F.col("p.run_id") == F.col("r.run_id")) & F.col("p.page_token").eqNullSafe(F.col("r.page_token")),
        "left",
    ).select(
        F.col("p.run_id").alias("run_id"),
        F.col("p.page_token").alias("page_token"),
        (F.col("r.pos") + 1).alias("page_no"),
        F.col("p.n_rows").alias("n_rows"),
    )
