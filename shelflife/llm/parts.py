"""Documents dealt into parts of bounded size, which a job can visit several times.

A job first summarises each part, compares the summaries of all parts, and then brings the
answers back to the parts. The documents are shuffled once: every visit reads the same exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text in a part, at most on average; a longer text has a part of its own size.
PART_BYTES = 16 << 20
# Parts are not made smaller than this just to be many: summaries of small parts mostly repeat each other.
LEAST_BYTES = 4 << 20


def number_of_parts(docs: DataFrame) -> int:
    """As many as the session has shuffle partitions, but more or fewer where parts would be too large or too small."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min(wanted, size // LEAST_BYTES + 1), size // PART_BYTES + 1)


def part_of(n: int) -> Column:
    """The part of a document: the same on every read, and spread also where doc_id is NULL."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("part")
