"""Quality rules: repetition and length limits, then how unlike its language a text is.

A text's characters fall into a few classes and its words into "common word number
k" or "other". Both histograms are compared with those of the text's language by
Jensen-Shannon distance (0 for equal, 1 for disjoint). Shouting, symbol noise, tables
and word salad lie far from running prose. Short texts have ragged histograms, so a
distance counts only from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.text import n_words, single_spaced, words_of
from shelflife.session import checkpoint_dir

SYMBOLS = "#*$%&|<>"
# Frequent function words; the share that each has in a language comes from the corpus.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "nicht", "ein"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "est", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "se", "las", "un", "por"],
}
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.3
MIN_WORDS = 50


def _total(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def count_of(text: Column, part: Column | str) -> Column:
    """How often ``part`` (not empty) occurs in ``text``, without overlaps."""
    part = F.lit(part) if isinstance(part, str) else part
    gone = F.octet_length(text) - F.octet_length(F.replace(text, part, F.lit("")))
    return (gone / F.octet_length(part)).cast("long")


def class_histogram(flat: Column, n_symbols: Column) -> Column:
    """Upper-case letters, lower-case letters, digits, symbols and other characters of words."""
    masked = F.mask(flat, F.lit("U"), F.lit("l"), F.lit("9"), F.lit("-"))
    upper, lower, digit = (count_of(masked, c) for c in "Ul9")
    others = count_of(masked, "-") - count_of(flat, " ") - n_symbols
    return F.array(upper, lower, digit, n_symbols, others)


def word_histogram(flat: Column, lang: Column, words: Column) -> Column:
    """Occurrences of each common word of the language, then of all other words."""
    spaced = F.concat(F.lit(" "), F.replace(flat, F.lit(" "), F.lit("  ")), F.lit(" "))
    known = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    common = F.coalesce(F.try_element_at(known, lang), F.array(*map(F.lit, COMMON_WORDS["en"])))
    counts = [count_of(spaced, F.concat(F.lit(" "), common[k], F.lit(" "))) for k in range(len(COMMON_WORDS["en"]))]
    return F.array(*counts, words - _total(counts))


def shares(counts: Column) -> Column:
    """A histogram as shares of its total; all 0 if it is empty."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 if equal, 1 if disjoint."""
    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    parts = F.zip_with(p, q, lambda x, y: term(x, y) + term(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2))


def with_repeated_words(texts: DataFrame, window: int = 5) -> DataFrame:
    """Replace the array column ``words`` by ``n_repeat_words``.

    These are the words in ``window``-word passages found at least twice in the text,
    first finds included. Passages are hashed and sorted within the row, so equal ones
    meet as neighbours. Each array is a column of its own, because an expression inside
    a lambda would be worked out again for every element.
    """
    others = [c for c in texts.columns if c != "words"]
    n = F.greatest(F.size("words") - (window - 1), F.lit(0))
    t = texts.select(*others, n.alias("__n"), F.transform("words", lambda w: F.xxhash64(w)).alias("__h"))
    t = t.select(*others, F.transform(F.slice("__h", F.lit(1), F.col("__n")), lambda h, i: F.xxhash64(
        h, *[F.get("__h", i + k) for k in range(1, window)])).alias("__p"))
    repeats = F.size(F.array_distinct("__p")) < F.size("__p")
    t = t.select(*others, F.when(repeats, F.sort_array(F.transform(
        "__p", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("__p"))
    same = lambda p, other: F.coalesce(p["h"] == other["h"], F.lit(False))
    t = t.select(*others, F.sort_array(F.transform(
        F.filter("__p", lambda p, i: same(p, F.get("__p", i - 1)) | same(p, F.get("__p", i + 1))),
        lambda p: p["i"])).alias("__p"))
    covered = F.transform("__p", lambda s, i: F.least(F.lit(window), F.coalesce(F.get("__p", i + 1) - s, F.lit(window))))
    total = F.aggregate(covered, F.lit(0), lambda have, more: have + more)
    return t.select(*others, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each text of ``docs`` (doc_id, text, lang), from one pass and without a shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    t = docs.select("doc_id", "lang", text.alias("text"), single_spaced(text).alias("flat"),
                    n_words(text).alias("n_words"), lines.alias("lines"),
                    _total([count_of(text, c) for c in SYMBOLS]).alias("n_symbols"))
    t = t.select("doc_id", "lang", "n_words", "n_symbols",
                 (F.char_length("flat") - F.greatest(F.col("n_words") - 1, F.lit(0))).cast("long").alias("word_chars"),
                 (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                 class_histogram(F.col("flat"), F.col("n_symbols")).alias("classes"),
                 word_histogram(F.lower("flat"), F.col("lang"), F.col("n_words")).alias("common"),
                 words_of(F.col("text")).alias("words"))
    return with_repeated_words(t)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row of measures and a verdict per row of ``docs`` (doc_id, text, lang).

    ``base_failed``: under 10 words, or over 20% of the words in repeated 5-word
    passages. ``kept``: not failed, and, from ``MIN_WORDS`` words on, neither histogram
    further from its language's than the limits. The references are the language's
    totals over the whole corpus; NULL languages form one of their own. NULL and blank
    texts have 0 words and fail. Repeated rows are judged alike; other columns are
    ignored.
    """
    checkpoint_dir(docs.sparkSession)
    measured = measure_texts(docs).withColumn("lang", F.coalesce("lang", F.lit(""))).checkpoint()

    def summed(column: str, n: int) -> Column:
        return F.array(*[F.sum(F.col(column)[k]) for k in range(n)])

    reference = measured.groupBy("lang").agg(
        shares(summed("classes", 5)).alias("lang_classes"),
        shares(summed("common", len(COMMON_WORDS["en"]) + 1)).alias("lang_common"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = ((F.col("n_words") >= MIN_WORDS)
           & ((F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)))
    return (measured.join(reference, "lang")
            .withColumn("class_distance", js_distance(shares(F.col("classes")), F.col("lang_classes")))
            .withColumn("word_distance", js_distance(shares(F.col("common")), F.col("lang_common")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & ~far).alias("kept"),
                    "class_distance", "word_distance"))
