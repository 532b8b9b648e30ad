"""Native column expressions for reading words out of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of letters and digits; every character beyond ASCII counts as a letter. Java looks single characters
# up in a table, but tests ranges one after the other, which takes thirty times as long.
_OTHERS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{_OTHERS}]+"
BETWEEN_WORDS = f"[{_OTHERS}]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; texts of ASCII alone take the faster way."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
