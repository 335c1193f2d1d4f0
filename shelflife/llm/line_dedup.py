"""Drop lines that an earlier line repeats, exactly or but for a few words.

Lines are equal if their words are. A line also repeats one that differs by some words,
replaced, added or left out: one for every ``WORDS_PER_EDIT`` words of the shorter line.

Near lines with room for one edit only share a variant with a word deleted (or with a gap,
for the shorter of two). Variants are hashed from the words before and after the place, each
counted from its own end of the line, so equal variants mean a true edit distance of one word,
and the earliest line of each variant is found by a plain minimum, however many lines share it.

Emitting every variant of every line would multiply the corpus. An edit leaves the first or
the second half of a line intact, so variants are only made of lines that share a half with
another one, and only for places in the other half.

Several edits leave a run of words intact that is nearly as long as ``WORDS_PER_EDIT``. Of
every few neighbouring passages in a line, the one with the least hash is posted, so an
intact run posts the same passage from both lines. Lines that post a common passage are
compared by their lengths and by a bitmap of their words, and the true edit distance of
those left decides. Each line is first compared with the earliest one of each passage, which
settles most members of a large group of near copies. Only the others are compared with all
earlier lines, so time grows with their number times that of the lines that post the passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.text import single_spaced
from shelflife.session import checkpoint_dir

WORDS_PER_EDIT = 10
# More lines than a text can hold, and tags that tell apart texts under one doc_id.
LINES = 2**31
TAGS = 2**31


def _tag(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(TAGS))


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, tag, line (its number), place, words (single-spaced) and a hash of them, for each line with a word.

    ``place`` orders lines by doc_id, then number, then ``tag``, a hash of the text. It is one decimal, as
    Spark aggregates those by hash and structs by sorting.
    """
    flat = single_spaced(F.col("text"), "\t\x0b\x0c\r")
    lines = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", _tag(F.col("text")).alias("tag"), F.posexplode(F.split(flat, "\n")).alias("line", "words"))
    line = F.col("doc_id").cast("decimal(19,0)") * F.lit(LINES).cast("decimal(10,0)") + F.col("line")
    place = (line.cast("decimal(29,0)") * F.lit(TAGS).cast("decimal(10,0)") + F.col("tag")).cast("decimal(38,0)")
    return (lines.withColumn("words", F.trim("words")).filter("words <> ''")
            .withColumns({"key": F.xxhash64("words"), "place": place}))


def _n_words(words: Column) -> Column:
    return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit(""))) + 1


def _one_edit(words_per_edit: int) -> Column:
    """Whether a line of ``n`` words can be one of two whose shorter one has room for one edit only."""
    return F.col("n").between(words_per_edit, 2 * words_per_edit)


def _cuts() -> list[tuple[Column, Column]]:
    """Length and first half of a line of ``n`` words, for itself and for a line of one word less."""
    return [(F.col("n") - less, F.floor((F.col("n") - less) / 2).cast("int")) for less in (0, 1)]


def _halves(lines: DataFrame, words_per_edit: int) -> DataFrame:
    """Add ``n`` (words) and ``half0`` to ``half3``: hashes of both halves for each of the cuts.

    Only lines that ``_one_edit`` names have halves.
    """
    def some(side: str, length: Column, count: Column) -> Column:
        part = F.call_function("substring_index", F.col("words"), F.lit(" "), count)
        return F.when(_one_edit(words_per_edit), F.xxhash64(length, F.lit(side), part))

    halves = [h for length, half in _cuts() for h in (some("start", length, half), some("end", length, half - length))]
    return lines.withColumn("n", _n_words(F.col("words"))).withColumns({f"half{i}": h for i, h in enumerate(halves)})


def _open_places(firsts: DataFrame, words_per_edit: int) -> DataFrame:
    """(key, low, high): the places left to edit in lines that share a half with another line."""
    parts = []
    for i, (_, half) in enumerate(_cuts()):
        parts.append(F.struct(F.col(f"half{2 * i}").alias("half"), half.alias("low"), F.col("n").alias("high")))
        parts.append(F.struct(F.col(f"half{2 * i + 1}").alias("half"), F.lit(0).alias("low"), (half + 1).alias("high")))
    parts = firsts.filter(_one_edit(words_per_edit)).select("key", F.explode(F.array(*parts)).alias("h")).select("key", "h.*")
    shared = parts.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    return parts.join(shared, "half").groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def _variants(lines: DataFrame) -> DataFrame:
    """(variant, first) for every word deleted and every gap at places ``low`` to ``high`` of each line."""
    line = Window.partitionBy("key").orderBy("place")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    n = F.size(F.split("words", " "))
    words = lines.select("key", "first", "low", "high", n.alias("n"), F.posexplode(F.split("words", " ")).alias("place", "word"))
    # Sums of 40-bit hashes cannot overflow in a line of up to 8 million words.
    words = words.withColumns({
        "left": F.shiftrightunsigned(F.xxhash64("word", "place"), 24),
        "right": F.shiftrightunsigned(F.xxhash64("word", F.col("n") - F.col("place"), F.lit("right")), 24)})
    none = F.lit(0).cast("long")
    words = words.withColumns({"head": F.sum("left").over(so_far) - F.col("left"),
                               "tail": F.sum("right").over(Window.partitionBy("key")) - F.sum("right").over(so_far)})
    deleted = F.xxhash64("head", "tail", F.col("n") - 1)
    gap = F.xxhash64("head", F.col("tail") + F.col("right"), "n")
    last_gap = F.when(F.col("place") == F.col("n") - 1, F.xxhash64(F.col("head") + F.col("left"), none, "n"))
    return (words.filter("place BETWEEN low - 1 AND high")
            .select("first", F.explode(F.array(deleted, gap, last_gap)).alias("variant"))
            .filter("variant IS NOT NULL AND first IS NOT NULL"))


def _by_document(docs: DataFrame) -> DataFrame:
    """(doc_id, row) with whole rows of ``docs``, dealt by doc_id.

    Both the search for near copies and the result read this one exchange of the texts. For that,
    both must ask for the same columns, so they take ``row`` as a whole.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.filter("doc_id IS NOT NULL").select("doc_id", F.struct(*docs.columns).alias("row"))
            .repartition(parts, "doc_id"))


def _with_words(dealt: DataFrame, lines: DataFrame, *made: Column) -> DataFrame:
    """``lines`` (key, first, ...) with their ``words``, read at the place ``first``; or their keys and what is ``made`` of both."""
    place = ((F.col("first") - F.pmod("first", F.lit(TAGS))) / F.lit(TAGS)).cast("decimal(29,0)")
    number = F.pmod(place, F.lit(LINES))
    wanted = (lines.select(
        ((place - number) / F.lit(LINES)).cast("long").alias("doc_id"),
        F.struct(number.cast("int").alias("line"), *lines.columns).alias("at"))
        .groupBy("doc_id").agg(F.collect_list("at").alias("wanted")))

    def pick(row: Column) -> Column:
        return F.transform(F.array(F.split(row["text"], "\n")), lambda lines: F.transform(
            F.col("wanted"), lambda at: F.struct(F.get(lines, at["line"]).alias("words"), at.alias("at"))))[0]

    found = dealt.join(wanted, "doc_id").select(F.explode(F.transform(F.array("row"), pick)[0]).alias("f"))
    found = found.select(single_spaced(F.col("f.words")).alias("words"), "f.at.*")
    # Rows that repeat a doc_id may hold other texts, or the same line again.
    found = found.filter(F.xxhash64("words") == F.col("key"))
    return (found.select("key", *made) if made else found).dropDuplicates(["key"])


def _passages(words_per_edit: int) -> Column:
    """Hashes of the passages that a line posts, from ``n`` and the hashes ``h`` of its words.

    A line of ``k * words_per_edit`` words keeps a run of ``k * (words_per_edit - 1) / (k + 1)`` through
    k edits. Runs grow with k, so lines with room for four edits post one of more passages. Lines a
    little longer than that post both kinds, to meet shorter ones. A passage takes half a run and a
    word: longer ones would be posted more often, and shorter ones shared by chance.
    """
    def posted(edits: int) -> Column:
        run = -(-edits * (words_per_edit - 1) // (edits + 1))
        size = run // 2 + 1
        window = run - size + 1
        starts = F.slice("h", F.lit(1), F.greatest(F.lit(0), F.col("n") - (size - 1)))
        # 40 bits take less room on disk. Passages that share them by chance only cost a comparison.
        hashes = F.transform(starts, lambda h, i: F.shiftrightunsigned(
            F.xxhash64(F.lit(edits), h, *[F.get("h", i + k) for k in range(1, size)]), 24))
        # The outer transform works the hashes out once, not once per passage.
        return F.transform(F.array(hashes), lambda g: F.array_distinct(F.transform(
            F.slice(g, F.lit(1), F.greatest(F.lit(0), F.size(g) - (window - 1))),
            lambda x, i: F.least(x, *[F.get(g, i + k) for k in range(1, window)]))))[0]

    none = F.array().cast("array<bigint>")
    return F.concat(F.when(F.col("n") < 4 * words_per_edit + 3, posted(2)).otherwise(none),
                    F.when(F.col("n") >= 4 * words_per_edit, posted(4)).otherwise(none))


def _hashed(words: Column, *salt: Column) -> Column:
    return F.transform(F.split(words, " "), lambda w: F.xxhash64(w, *salt))


def _bitmap(words: Column) -> Column:
    """64 bits, of which each word flips one."""
    return F.aggregate(_hashed(words), F.lit(0).cast("long"), lambda seen, h: seen.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))))


def _coded(words: Column, salt: int) -> Column:
    """``words`` as a string with one character per word."""
    codes = F.transform(_hashed(words, F.lit(salt)), lambda h: F.lpad(F.hex(F.pmod(h, F.lit(55_000)) + 256), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _several_edits(lines: DataFrame, firsts: DataFrame, dealt: DataFrame, words_per_edit: int) -> DataFrame:
    """``first`` of the lines that an earlier one repeats, where both have room for two edits or more."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    posts = (lines.select("key", "words", _n_words(F.col("words")).alias("n")).filter(F.col("n") >= 2 * words_per_edit)
             .select("key", "n", _hashed(F.col("words")).alias("h"))
             .select("key", F.explode(_passages(words_per_edit)).alias("passage")).repartition(parts, "passage"))
    shared = posts.groupBy("passage").agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a <> b")
    posts = (posts.join(shared.select("passage"), "passage").distinct()
             .join(firsts.select("key", "first", "n", "bits"), "key").checkpoint())
    # Filters that the joins below would add under the exchange would keep them from sharing it.
    side = posts.filter(" AND ".join(f"{c} IS NOT NULL" for c in posts.columns)).repartition(parts, "passage")

    # Every join below takes a line as a whole, so that all of them read one exchange of the lines.
    found = _with_words(dealt, posts.select("key", "first").distinct(), F.struct(
        "first", *[_coded(F.col("words"), salt).alias(f"code{salt}") for salt in (0, 1)]).alias("line"))
    later = found.select(F.col("key").alias("later"), F.col("line").alias("other"))

    def repeating(earlier: DataFrame, open_: DataFrame) -> DataFrame:
        a, b = earlier.alias("a"), open_.alias("b")
        most = F.floor(F.least("a.n", "b.n") / words_per_edit).cast("int")
        # An edit changes two bits at most.
        pairs = a.join(b, (F.col("a.passage") == F.col("b.passage")) & (F.col("a.first") < F.col("b.first"))
                       & (F.abs(F.col("a.n") - F.col("b.n")) <= most)
                       & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= 2 * most))
        pairs = pairs.select(F.col("a.key").alias("key"), F.col("b.key").alias("later"), most.alias("most")).distinct()
        # Two words have the same character by chance once in 55,000, but hardly ever in both codes.
        near = [F.call_function("levenshtein", F.col(f"line.code{i}"), F.col(f"other.code{i}"), F.col("most")) >= 0 for i in (0, 1)]
        return pairs.join(found, "key").join(later, "later").filter(near[0] & near[1]).select("other.first").distinct()

    earliest = side.groupBy("passage").agg(F.min(F.struct("first", "key", "n", "bits")).alias("e")).select("passage", "e.*")
    settled = repeating(earliest, side)
    return settled.union(repeating(side, side.join(settled, "first", "left_anti")))


def _repeated_lines(docs: DataFrame, dealt: DataFrame, words_per_edit: int) -> DataFrame:
    """(doc_id, tag, line) of every line that repeats an earlier one; earlier means a smaller (doc_id, line)."""
    lines = _lines(docs)
    halves = [f"half{i}" for i in range(4)]
    bits = F.when(F.col("n") >= 2 * words_per_edit, _bitmap(F.col("words")))
    firsts = (_halves(lines, words_per_edit).withColumn("bits", bits).groupBy("key")
              .agg(F.min("place").alias("first"), *[F.min(c).alias(c) for c in ("n", "bits", *halves)]).checkpoint())
    open_lines = _open_places(firsts, words_per_edit).join(firsts.select("key", "first"), "key")
    variants = (_variants(_with_words(dealt, open_lines))
                .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "variant"))
    earliest = (variants.groupBy("variant").agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
                .filter("earliest < latest"))
    near = variants.join(earliest, "variant").filter("earliest < first").select("first")
    near = near.union(_several_edits(lines, firsts, dealt, words_per_edit)).distinct()

    known = firsts.select("key", "first").join(near.withColumn("near", F.lit(True)), "first", "left")
    return (lines.select("doc_id", "tag", "line", "place", "key").join(known, "key")
            .filter("near OR place <> first").select("doc_id", "tag", "line"))


def drop_repeated_lines(docs: DataFrame, words_per_edit: int = WORDS_PER_EDIT) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated lines taken out of ``text``; all rows and columns stay.

    Two lines may differ by one word for every ``words_per_edit`` (5 or more) words of the shorter
    one. Blank lines stay. A document whose lines are all repeated keeps a text of what is
    left, maybe ''. NULL texts and rows without doc_id are returned as they are. Rows that
    share a doc_id are compared line by line, the smaller line number first; a row that repeats both
    doc_id and text keeps the same lines as the first.
    """
    if words_per_edit < 5:
        raise ValueError("words_per_edit must be 5 or more")
    checkpoint_dir(docs.sparkSession)
    dealt = _by_document(docs)
    gone = _repeated_lines(docs, dealt, words_per_edit).groupBy("doc_id").agg(F.collect_set(F.struct("tag", "line")).alias("gone"))

    # The lines gone from this text, and not from others under the same doc_id.
    own = F.transform(F.filter("gone", lambda g: g["tag"] == F.col("tag")), lambda g: g["line"])

    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), own)
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    # The outer transform splits a text once, not once per line.
    old = F.col("row")["text"]
    text = F.when(F.col("gone").isNull(), old).otherwise(F.transform(F.array(F.split(old, "\n")), kept)[0])
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return dealt.join(gone, "doc_id", "left").withColumn("tag", _tag(old)).select(*columns).union(docs.filter("doc_id IS NULL"))
