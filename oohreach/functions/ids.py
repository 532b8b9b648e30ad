"""Device ids in few bytes, for rows that are shuffled and sorted.

Advertising ids are UUIDs: 36 characters for 16 bytes of content, which
shuffle compression hardly shortens. Any other text keeps all its bytes, behind
a mark that makes it longer than 16 bytes, so different ids stay different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_MARK = 16


def short_id(c) -> Column:
    """``c`` as binary: 16 bytes for a lower-case UUID; null stays null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(_UUID), F.unhex(F.translate(text, "-", ""))).otherwise(
        F.concat(F.lit(bytes(_MARK + 1)), text.cast("binary")))


def full_id(c) -> Column:
    """The text that ``short_id`` was given."""
    short = F.col(c) if isinstance(c, str) else c
    digits = F.lower(F.hex(short))
    parts = [F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.octet_length(short) == _MARK, F.concat_ws("-", *parts)).otherwise(
        F.substring(short, _MARK + 2, 2**31 - 1).cast("string"))
