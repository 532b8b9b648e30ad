"""Exact quantiles and equal-width histograms computed from value distributions.

Quantiles are read off the distribution of the column: one row per distinct
value with its count, built by a partial aggregation, then a running count.
Only the distinct values travel to the ordering step, which suits the columns
this library summarises (pings per device, reach and frequency per site),
whose distinct values are few even when the rows are many. Both the SQL
"discrete" quantile and the linearly interpolated quantile are exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _frac(q: float) -> tuple[int, int]:
    f = Fraction(str(q))
    return f.numerator, f.denominator


def exact_quantiles(df: DataFrame, col: str, qs: list[float], method: str = "discrete",
                    by: list[str] | None = None) -> DataFrame:
    """Columns ``q0``, ``q1``, ... holding the quantiles of non-null ``col`` per ``by`` group.

    ``discrete``: the smallest value v such that at least q * n values are <= v.
    ``linear``: position h = (n - 1) * q in the sorted values, interpolated
    between the values at floor(h) and ceil(h). Without ``by`` the result is
    one row, with nulls when there are no values.
    """
    by = list(by or [])
    dist = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*by).orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*by)
    dist = dist.withColumn("_cum", F.sum("_c").over(w_run)).withColumn("_n", F.sum("_c").over(w_all))
    # Rows before this value: the value occupies ranks [_cum - _c, _cum - 1] (0-based).
    aggs = []
    for i, q in enumerate(qs):
        num, den = _frac(q)
        if method == "discrete":
            cond = F.col("_cum") * F.lit(den) >= F.col("_n") * F.lit(num)
            aggs.append(F.min(F.when(cond, F.col(col))).alias(f"q{i}"))
        elif method == "linear":
            pos_num = (F.col("_n") - 1) * F.lit(num)  # h = pos_num / den
            lo_rank = F.floor(pos_num / F.lit(den)).cast("long")
            hi_rank = F.ceil(pos_num / F.lit(den)).cast("long")
            frac = (pos_num - lo_rank * F.lit(den)) / F.lit(float(den))
            aggs.append(F.min(F.when(F.col("_cum") > lo_rank, F.col(col))).alias(f"_lo{i}"))
            aggs.append(F.min(F.when(F.col("_cum") > hi_rank, F.col(col))).alias(f"_hi{i}"))
            aggs.append(F.first(frac, ignorenulls=True).alias(f"_fr{i}"))
        else:
            raise ValueError(f"unknown quantile method {method!r}")
    out = dist.groupBy(*by).agg(*aggs)
    if method == "linear":
        sel = []
        for i in range(len(qs)):
            lo = F.col(f"_lo{i}").cast("double")
            hi = F.col(f"_hi{i}").cast("double")
            sel.append(F.when(F.col(f"_fr{i}") == 0, lo).otherwise(lo + (hi - lo) * F.col(f"_fr{i}")).alias(f"q{i}"))
        out = out.select(*by, *sel)
    return out


def equal_width_histogram(df: DataFrame, col: str, bins: int, empty_gives_rows: bool = True) -> DataFrame:
    """``bins`` equal-width bins from the smallest to the largest value, empty bins included.

    Bin b covers [lower, upper); the last bin also holds the maximum. When all
    values are equal the range is widened by 0.5 on each side. Columns: bin,
    lower, upper, n. With no values there are no rows.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    rng = vals.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).where(F.col("_lo0").isNotNull())
    rng = rng.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def lower(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    def upper(b):
        return F.col("_lo") + b * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)), F.lit(bins))
    b0 = guess.cast("long")
    # Correct the floor-based guess against the exact bin edges used in the output.
    b1 = F.when((b0 > 1) & (F.col("_v") < lower(b0)), b0 - 1).when(
        (b0 < bins) & (F.col("_v") >= upper(b0)), b0 + 1).otherwise(b0)
    counted = (
        vals.crossJoin(F.broadcast(rng))
        .select(b1.alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").alias("bin")).crossJoin(F.broadcast(rng))
    return (
        all_bins.join(F.broadcast(counted), on="bin", how="left")
        .select("bin", lower(F.col("bin")).alias("lower"), upper(F.col("bin")).alias("upper"),
                F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )
