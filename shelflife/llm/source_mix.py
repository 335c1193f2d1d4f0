"""Mix the sources of a corpus to target weights, deterministically.

The mix is a schedule of slots. Every source has as many as its target fills, the last
one maybe in part, so the words taken are the target however small the source is. The
slots of all sources lie side by side, and the schedule visits them in van der Corput
order, so every stretch of it holds the sources in nearly the wanted shares. The k-th slot
of a source takes the k-th block of words of that source's shuffled documents, starting
over when the source is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.sequence import number_rows, running_sum
from shelflife.llm.text import n_words, order_bucket
from shelflife.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: all words shared out by weight.

    ``sizes`` has (source, source_size). Sources in code-point order, NULL last,
    take the weights in turn. No target exceeds ``repeats`` times its source's
    size; what that leaves over goes to the others by weight. Ordering the sources
    by size per weight puts those that hit their limit first, so one pass over the
    (short) list of sources settles all limits. Returns source, src (a number from
    0), source_size, target and before (sum of the targets of earlier sources).
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("src") % len(weights) + 1)
    s = (sizes.withColumn("src", place).withColumn("weight", turn)
         .withColumn("most", (F.col("source_size") * repeats).cast("double")))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "src")
    earlier, later = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                      by_limit.rowsBetween(0, Window.unboundedFollowing))
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    s = s.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    s = s.withColumn("level", F.first(free, ignorenulls=True).over(whole))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    s = s.withColumn("target", target)
    before = F.coalesce(F.sum("target").over(Window.orderBy("src").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    return s.select("source", "src", "source_size", "target", before.alias("before"))


def van_der_corput(i: Column, bits: Column) -> Column:
    """When the base-2 van der Corput sequence of ``2 ** bits`` points visits the i-th place: i's binary digits mirrored."""
    return F.conv(F.reverse(F.lpad(F.bin(i), bits, F.lit("0"))), 2, 10).cast("long")


def schedule(targets: DataFrame, slot_words: Column) -> DataFrame:
    """The mix as slots: (slot, src, turn), ``turn`` counting a source's slots from 0.

    ``targets`` has src and goal, the whole words to take. Slots are ranked per source in
    stretches of the schedule, so a source with a large share is not ranked in one task.
    """
    spark = targets.sparkSession
    stretch = 1 << 16
    counted = targets.select("src", F.ceil(F.col("goal") / slot_words).cast("long").alias("n")).filter("n > 0")
    earlier = F.sum("n").over(Window.orderBy("src").rowsBetween(Window.unboundedPreceding, -1))
    bits = F.length(F.bin(counted.agg(F.sum("n")).scalar()))
    slots = (counted.withColumn("first", F.coalesce(earlier, F.lit(0)))
             .select("src", "n", "first", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / stretch))).alias("part"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "part")
             .select("src", "first", F.explode(F.sequence(
                 F.col("part") * stretch, F.least(F.col("n"), (F.col("part") + 1) * stretch) - 1)).alias("i"))
             .select("src", van_der_corput(F.col("first") + F.col("i"), bits).alias("visit"), F.lit(1).alias("one")))
    numbered = number_rows(slots, ["visit"], "slot", start=-1)
    return running_sum(numbered, ["src"], ["slot"], "one", "turn", F.floor(F.col("slot") / stretch),
                       inclusive=False).select("slot", "src", "turn")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MAX_REPEATS,
                slot_words: int = 1024, seed: int = 7, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, text, source) to the target weights.

    Returns two tables. The first has one row per document row: doc_id, source,
    size (words), source_size, target, taken (words the mix takes, repeats
    counted). The second is the mix itself: slot, doc_id, repeat (0 for the first
    use), first_word and words, i.e. which words of which document fill each slot.

    Documents are shuffled by a hash of their id, so reruns agree. Documents
    without words are never taken. The words taken from a source are its target, rounded
    up to a whole word. A corpus under ``65536 * slot_words`` words uses smaller slots. Repeated ids
    count as separate documents. The first table also has the columns named in ``carry``;
    others are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(*carry, "doc_id", "source", n_words(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("key")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    sources = sources.withColumn("goal", F.ceil("target").cast("long")).checkpoint()
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("total")).scalar()
    slot_size = F.greatest(F.lit(1), F.least(F.lit(slot_words), F.floor(total / 65536))).cast("long")
    slots = schedule(sources, slot_size)

    known = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    lined = running_sum(known, ["src"], ["key", "doc_id", "size"], "size", "start", order_bucket(F.col("key")),
                        inclusive=False).checkpoint()
    # Where each use of a document lies on its source's line of words, cut at the slots' ends and at the goal.
    uses = (lined.filter("size > 0")
            .select("src", "doc_id", "size", "start", slot_size.alias("slot_size"), "source_size", "goal",
                    F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
            .withColumn("from", F.col("start") + F.col("repeat") * F.col("source_size"))
            .withColumn("to", F.least(F.col("from") + F.col("size"), "goal")).filter(F.col("from") < F.col("to"))
            .withColumn("turn", F.explode(F.sequence(F.floor(F.col("from") / F.col("slot_size")),
                                                     F.floor((F.col("to") - 1) / F.col("slot_size")))))
            .withColumn("cut", F.greatest(F.col("from"), F.col("turn") * F.col("slot_size")))
            .withColumn("words", F.least("to", (F.col("turn") + 1) * F.col("slot_size")) - F.col("cut")))
    placed = uses.join(slots, ["src", "turn"])
    mix = placed.select("slot", "doc_id", "repeat", (F.col("cut") - F.col("from")).alias("first_word"), "words")
    # Documents with words differ in where they start in their source; those without take no part.
    taken = placed.groupBy("src", F.col("start").alias("at")).agg(F.sum("words").cast("long").alias("taken"))
    at = F.when(F.col("size") > 0, F.col("start")).otherwise(-1 - F.pmod("key", F.lit(1 << 40)))
    per_doc = lined.withColumn("at", at).join(taken, ["src", "at"], "left")
    return per_doc.select(*carry, "doc_id", "source", "size", "source_size", "target",
                          F.coalesce("taken", F.lit(0).cast("long")).alias("taken")), mix
