r"""Secret scan: patterns find candidates, and who holds them tells secrets from examples.

Three basic patterns are always reported: assigned passwords and tokens, access keys,
and long hexadecimal strings. Wider patterns find more, but also match placeholders and
documentation samples. Those get copied all over, while a live credential stays with its
owner or in the few copies of the document that leaked it. So each candidate's value is
hashed and counted over the whole corpus by distinct repositories and owners. A wider match
is left out only if many owners and many repositories hold it; copies under one repository's
name, as forks have, are one leak.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.session import checkpoint_dir

# Basic kinds in the order in which spans of one start are listed, then the wider ones.
BASIC = ("assign", "access", "hex")
KINDS = (*BASIC, "weak_assign", "private_key", "bearer", "url_login", "vendor_token")
# Up to so many holders of either sort, a value may still be one leak that got copied.
MAX_OWNERS = MAX_REPOSITORIES = 4

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_WIDER = re.compile(
    r"-----BEGIN (?:[A-Z]+ )?(?P<private_key>PRIVATE KEY-----[^-]{40,})"
    r"|\bBearer (?P<bearer>[A-Za-z0-9._~+/=-]{20,})"
    r"|://[^/\s:@]++:(?P<url_login>[^/\s:@]{6,}+)@"
    r"|\b(?P<vendor_token>(?:gh[opsu]_|glpat-|xox[abprs]-|sk_live_|eyJ)[A-Za-z0-9_.-]{16,})", re.A)
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.A)
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def find_candidates(text: str) -> Iterator[tuple[int, int, int, str]]:
    """(start, kind's rank, end, hash of the value) of every candidate; positions in code points, end exclusive."""
    def span(rank: int, start: int, end: int, value: str) -> tuple[int, int, int, str]:
        return start, rank, end, hashlib.sha256(value.encode()).hexdigest()

    for m in _ASSIGN.finditer(text):
        value = m[2]
        if len(value) >= 12:
            yield span(0, *m.span(), value)
        elif len(value) >= 8 and _MIXED.match(value):
            yield span(3, *m.span(), value)
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 18:
            yield span(1, *m.span(), m[0])
    for m in _HEX.finditer(text):
        yield span(2, *m.span(), m[0])
    for m in _WIDER.finditer(text):
        yield span(KINDS.index(m.lastgroup), *m.span(), m[m.lastgroup])


def candidates_of(text: Column) -> Column:
    """All candidates of each whole text, in order."""
    @F.pandas_udf(SPAN)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "rank", "end", "value"), c, strict=True))
                           for c in sorted(find_candidates(t))] for t in texts], dtype=object)

    return scan(F.coalesce(text, F.lit("")))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, counts of the basic kinds, ``base_spans`` and ``spans`` (basic ones
    and the wider ones that look live) as ``kind:start:end`` joined by commas, and
    ``n_examples``, the spans whose value more than ``max_owners`` owners and more than
    ``max_repositories`` repositories hold. NULL texts have no spans; a NULL repository or owner counts as one of its own. Repeated
    rows are reported each. Only hashes of values leave the scan.
    """
    checkpoint_dir(docs.sparkSession)
    found = docs.select("doc_id", F.coalesce(repository, F.lit("")).alias("repository"),
                        F.coalesce(owner, F.lit("")).alias("owner"), F.monotonically_increasing_id().alias("row_id"),
                        candidates_of(F.col("text")).alias("all")).checkpoint()
    single = found.select("row_id", "repository", "owner", F.explode("all").alias("span"))
    # Distinct holders first, so a value copied everywhere shrinks to its owners before it is counted.
    held = single.select(F.col("span.value").alias("value"), "repository", "owner").distinct()
    held = held.groupBy("value").agg(F.count_distinct("owner").alias("owners"),
                                     F.count_distinct("repository").alias("repositories"))
    copied = (held.filter((F.col("owners") > max_owners) & (F.col("repositories") > max_repositories))
              .select("value", F.lit(True).alias("copied")))
    verdicts = (single.join(copied, single["span.value"] == copied["value"], "left")
                .groupBy("row_id").agg(
                    F.collect_list(F.when(F.col("copied").isNull() & (F.col("span.rank") >= len(BASIC)), F.col("span")))
                    .alias("live"),
                    F.count("copied").alias("n_examples")))
    none = F.from_json(F.lit("[]"), SPAN)
    basic = F.filter("all", lambda s: s["rank"] < len(BASIC))
    out = found.join(verdicts, "row_id", "left")
    count = lambda rank: F.size(F.filter("all", lambda s: s["rank"] == rank)).cast("long")
    return out.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASIC)],
                      _listed(basic).alias("base_spans"),
                      _listed(F.array_sort(F.concat(basic, F.coalesce("live", none)))).alias("spans"),
                      F.coalesce("n_examples", F.lit(0)).alias("n_examples"))
