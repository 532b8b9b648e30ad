"""Exact rounding of count ratios.

``round(a / b, 2)`` on doubles can land on the wrong side of a half (41/40 is
1.025 exactly but 1.0249999... as a double). These helpers round the exact
rational value half away from zero using integer arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num, den, decimals: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, decimals)`` for non-negative integer counts.

    Null when ``den`` is 0 or null.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    mult = scale * (10 ** decimals)
    q = F.floor((F.lit(2 * mult) * n + d) / (F.lit(2) * d))
    # floor of a double quotient can be off by one for huge values; correct it.
    q = q.cast("long")
    q = F.when(q * F.lit(2) * d > F.lit(2 * mult) * n + d, q - 1).otherwise(q)
    q = F.when((q + 1) * F.lit(2) * d <= F.lit(2 * mult) * n + d, q + 1).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(q / F.lit(float(10 ** decimals)))
