"""URL filter: explicit rules first, then the host's reputation.

A host's reputation comes from labelled outcomes of its pages. Few outcomes say
little about a host, so its share of good pages is shrunk towards its registered
domain's, the domain's towards its suffix's, and the suffix's towards the whole
corpus. Each level is a beta-binomial whose strength is estimated from the data
(empirical Bayes). A host is blocked only when even the upper bound of its
posterior share of good pages lies below the wanted share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.session import checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Suffixes of two labels under which names are registered.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "co.nz", "co.za")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both '' if it is NULL or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + F.lit(3))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix above it, from the host's last labels."""
    last_two = F.substring_index(host, ".", -2)
    two_part = last_two.isin(*TWO_PART_SUFFIXES)
    return (F.when(two_part, F.substring_index(host, ".", -3)).otherwise(last_two),
            F.when(two_part, last_two).otherwise(F.substring_index(host, ".", -1)))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both NULL if none fits.

    A rule ``example.org/en/`` fits that host and its subdomains where the path
    starts with ``/en/``. ``rules`` is a short hand-kept list of (verdict, rule).
    Of equally long rules the one with the longer host wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"), r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def _strength(children: DataFrame, parent: Sequence[str]) -> Column:
    """How strongly children resemble their parent, as a number of prior pages.

    Method of moments for the beta-binomial, pooled over all parents: the spread
    of the children's shares beyond what their page counts explain. Between 1 and
    1000 pages; a scalar subquery, so it stays one value of the plan.
    """
    per = children.groupBy(*parent).agg(
        F.sum("good").alias("g"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("gg"))
    share = F.col("g") / F.col("n")
    excess = (F.col("gg") - F.col("g") * share) / (share * (1 - share)) - (F.col("k") - 1)
    rho = F.sum(excess) / F.sum(F.col("n") - F.col("k"))
    rho = F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce(rho, F.lit(0.5))))
    mixed = per.filter((F.col("g") > 0) & (F.col("g") < F.col("n")) & (F.col("n") > F.col("k")))
    return mixed.agg((1 / rho - 1).alias("strength")).scalar()


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages for each row of ``hosts`` (host).

    ``outcomes`` has (host, good): one labelled page each, ``good`` boolean; NULLs
    in either are ignored. Returns host, host_pages, good_share and its lower and
    upper bound (``z`` posterior standard deviations). Hosts without outcomes get
    their domain's prior.
    """
    seen = (outcomes.filter(F.col("host").isNotNull() & F.col("good").isNotNull())
            .groupBy("host").agg(F.sum(F.col("good").cast("double")).alias("good"),
                                 F.count(F.lit(1)).cast("double").alias("n")))
    domain, suffix = registered_domain(F.col("host"))
    # Every level below is built from these few counts; the pages are read once.
    checkpoint_dir(hosts.sparkSession)
    seen = seen.withColumns({"domain": domain, "suffix": suffix}).checkpoint()
    domains = seen.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = suffixes.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5)).alias("share")).scalar()

    def shrunk(prior: Column, strength: Column) -> Column:
        good, n = F.coalesce(F.col("good"), F.lit(0.0)), F.coalesce(F.col("n"), F.lit(0.0))
        return (prior * strength + good) / (strength + n)

    suffixes = suffixes.select("suffix", shrunk(overall, _strength(suffixes.withColumn("all", F.lit(1)), ["all"]))
                               .alias("suffix_share"))
    domains = (domains.join(suffixes, "suffix")
               .select("domain", shrunk(F.col("suffix_share"), _strength(domains, ["suffix"])).alias("domain_share")))
    strength = _strength(seen, ["domain"])
    wanted = hosts.select("host").distinct().withColumns({"domain": domain, "suffix": suffix})
    prior = F.coalesce(F.col("domain_share"), F.col("suffix_share"), overall)
    out = (wanted.join(seen.select("host", "good", "n"), "host", "left")
           .join(domains, "domain", "left").join(suffixes, "suffix", "left")
           .select("host", F.coalesce(F.col("n"), F.lit(0.0)).cast("long").alias("host_pages"),
                   shrunk(prior, strength).alias("good_share"),
                   (strength + F.coalesce(F.col("n"), F.lit(0.0))).alias("weight")))
    spread = z * F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / (F.col("weight") + 1))
    return out.select("host", "host_pages", "good_share", (F.col("good_share") - spread).alias("lower"),
                      (F.col("good_share") + spread).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
               min_good: float = 0.5) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every row of ``pages`` (page_id, url).

    ``outcomes`` has (url, good). A fitting rule decides; otherwise a host is
    blocked if the upper bound of its posterior share of good pages is below
    ``min_good``. Repeated rows are judged alike, one result row each. URLs that
    are NULL or without ``://`` share the empty host and its reputation. Other
    columns of either table are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    reputation = host_reputation(urls, outcomes.select(host.alias("host"), "good"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("upper") < min_good, F.lit("block")).otherwise(F.lit("allow"))
    return (urls.join(reputation, "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
                    "host_pages", "good_share", "lower", "upper"))


def text_outcomes(pages: DataFrame, min_words: int = 50) -> DataFrame:
    """Label each page by what it yields: ``good`` if its paragraphs hold at least ``min_words`` words.

    Scripts, styles, comments, navigation and tags are not text. A page without
    HTML has no outcome (NULL).
    """
    hidden = r"(?is)<(script|style|nav|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    text = F.regexp_replace("html", hidden, " ")
    return pages.select("url", (F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) >= min_words).alias("good"))
