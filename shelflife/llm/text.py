"""What counts as a word, and other text measures the corpus jobs share.

Words are runs of anything but ASCII white space (space, tab, line and page breaks).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_spaced(text: Column, spaces: str = "\t\n\x0b\x0c\r") -> Column:
    """``text`` with one space between words and none at either end; '' for NULL.

    ``spaces`` are the characters that count as spaces, beside the space itself. The pattern passes
    over single spaces, which are most of them and stay as they are.
    """
    runs = f"[ {spaces}]{{2,}}|[{spaces}]"
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " "))


def n_words(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    flat = single_spaced(text)
    spaces = F.octet_length(flat) - F.octet_length(F.replace(flat, F.lit(" "), F.lit("")))
    return F.when(flat == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(single_spaced(text), " "), "")


def order_bucket(key: Column, bits: int = 10) -> Column:
    """The top bits of a 64-bit hash: a coarse split that follows the hash's own order."""
    return F.shiftright(key, 64 - bits).cast("int")
