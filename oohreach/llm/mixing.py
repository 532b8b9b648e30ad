"""Mixing sources to target weights by fitting word budgets exactly.

Each source gets a share of the corpus's words by its weight, at most
``max_copies`` times its own size; what a source cannot use goes to the
others. Within a source, documents are counted by exact length. Whole copies
of the source come first; the rest of its budget is filled in proportion to
those counts, and a bounded knapsack closes the last gap. Documents of all
lengths serve for that, and further copies only where single ones can't. Which
documents of a length are taken follows from a seeded hash, so reruns agree.

Null and empty texts have no words and add none. A null source is a source of
its own. Rows with equal id and text are taken or left together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oohreach.session import materialize

WEIGHTS = (5, 2, 1)


def source_targets(sizes: list[int], weights: list[float], max_copies: int) -> list[float]:
    """Words of each source: shares by weight, none above ``max_copies`` times its size."""
    target, open_, budget = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        share = budget / sum(weights[k] for k in open_)
        full = {k for k in open_ if share * weights[k] > max_copies * sizes[k]}
        for k in full or open_:
            target[k] = float(max_copies * sizes[k]) if full else share * weights[k]
        budget -= sum(target[k] for k in full)
        open_ = open_ - full if full else set()
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, further: int = 0, exact_below: int = 8_192, seed: int = 11) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as possible.

    All lengths are drawn from alike. Up to ``further`` more copies of each document serve only to close a gap that
    single ones leave.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts])
    left = budget - int((lengths * take).sum())
    order = np.random.default_rng(seed).permutation(len(lengths))
    for k in order:
        if left <= exact_below:
            break
        if take[k] < counts[k] and lengths[k] <= left:
            take[k] += 1
            left -= int(lengths[k])

    # reached[w]: the item that first made w words reachable.
    reached, items = np.full(left + 1, -1), []
    reached[0] = -2
    for free in (counts - take, counts * further):
        for k in order[(free > 0)[order] & (lengths <= left)[order]]:
            spare, some = min(int(free[k]), left // int(lengths[k])), 1
            while spare > 0 and reached[left] == -1:
                some = min(some, spare)
                words = some * int(lengths[k])
                fresh = np.flatnonzero((reached[:left + 1 - words] != -1) & (reached[words:] == -1)) + words
                reached[fresh] = len(items)
                items.append((k, some, words))
                spare, some = spare - some, some * 2
    at = int(np.flatnonzero(reached != -1)[-1])
    while at > 0:
        k, some, words = items[reached[at]]
        take[k] += some
        at -= words
    return take


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3, seed: int = 3) -> DataFrame:
    """One row per document: ``row`` with its own columns, and size, source_size, target and copies.

    Weights are given to the sources in code-point order, repeating, with a
    null source last.
    """
    origin = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("z"))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    spread = F.shiftright("draw", 56)
    sized = materialize(docs.select(origin.alias("origin"), size.alias("size"), draw.alias("draw")).withColumn("slice", spread))

    counted = sized.groupBy("origin", "size", "slice").agg(F.count("*").alias("n"))
    lengths = counted.groupBy("origin", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("origin").agg(F.sum(F.col("size") * F.col("n")).alias("words")).orderBy("origin").collect()
    targets = source_targets([row.words for row in sources], [weights[k % len(weights)] for k in range(len(sources))], max_copies)
    plan = {row.origin: (row.words, target) for row, target in zip(sources, targets, strict=True)}

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        words, target = plan[group.origin.iloc[0]]
        base = min(max_copies, int(target // words)) if words else 0
        group = group.sort_values("size")
        budget = round(target - base * words) if base < max_copies else 0
        some = group[group["size"] > 0]
        taken = pd.Series(fit_budget(some["size"].to_numpy(), some.n.to_numpy(), budget, max(max_copies - base - 1, 0)), index=some.index, dtype="int64")
        taken = taken.reindex(group.index, fill_value=0)
        return pd.DataFrame({"origin": group.origin, "size": group["size"], "source_size": words, "target": target,
                             "base": base + taken // group.n, "extra": taken % group.n})

    fitted = materialize(lengths.groupBy("origin").applyInPandas(fit, "origin string, size long, source_size long, target double, base long, extra long"))

    # The draw up to which documents of a length are taken once more. Lengths are
    # cut into slices of the draw, and only the slice that holds the limit is ranked.
    so_far = F.sum("n").over(Window.partitionBy("origin", "size").orderBy("slice")) - F.col("n")
    edge = (counted.withColumn("before", so_far).join(fitted.filter("extra > 0").select("origin", "size", "extra"), ["origin", "size"])
            .filter((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("n")))
            .select("origin", "size", "slice", (F.col("extra") - F.col("before")).alias("rank")))
    ranked = F.row_number().over(Window.partitionBy("origin", "size", "slice").orderBy("draw"))
    limit = (sized.join(edge, ["origin", "size", "slice"]).withColumn("place", ranked).filter(F.col("place") == F.col("rank"))
             .select("origin", "size", F.col("draw").alias("limit")))
    rules = fitted.join(limit, ["origin", "size"], "left").select(F.struct("origin", "size").alias("rule_key"), "source_size", "target", "base", "limit")

    def copies(row_draw: Column) -> Column:
        return (F.col("base") + F.coalesce((row_draw <= F.col("limit")).cast("long"), F.lit(0))).alias("copies")

    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.struct(origin.alias("origin"), size.alias("size")).alias("row_key"), draw.alias("row_draw"))
    return (rows.join(rules, F.col("row_key") == F.col("rule_key"))
            .select("row", F.col("row_key.size").alias("size"), "source_size", "target", copies(F.col("row_draw"))))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken."""
    taken = mix_sources(docs).filter("size > 0 and copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
