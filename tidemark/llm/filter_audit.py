"""How document filters overlap: what each one removes in every order they can be applied.

Four filters look at one text alone.  The fifth removes repeated texts, which takes the
whole table: a counting Bloom filter first clears the texts that occur only once, so that
only possible repeats are compared.  Every document ends as a few bits, one for each filter
it fails, and counts of equal bits are enough to answer for all orders.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
REPEATED = "E"

# The Bloom filter has 16 counters for each text, in buckets of 32,768.  Its bits are sent
# to every task, so it stops growing at 32,768 buckets (128 MiB).  With more than 70 million
# texts it clears fewer of them, and more are compared; the result stays the same.
SLOTS_PER_TEXT = 16
BUCKET_SLOTS = 32_768
MAX_BUCKETS = 32_768


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter, by the filter's letter.

    A: under 50 words.  B: under 65 percent of its words are distinct.  C: over 5 percent
    of its characters are capitals A-Z.  D: it holds one of ``# $ % & * |``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _slots(text_hash: Column, buckets: int) -> list[Column]:
    """The two counters of a text, both in one bucket; counters start at 1."""
    first = F.pmod(text_hash, F.lit(buckets)) * BUCKET_SLOTS + 1
    place = F.xxhash64(text_hash)
    return [first + F.pmod(F.shiftright(place, shift), F.lit(BUCKET_SLOTS)) for shift in (0, 32)]


def _shared_slots(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket, bits``: the counters that reach two or more.

    Each task counts its own texts first, and these partial filters are merged.
    """
    slot = F.col("slot")
    counters = (texts.select(F.explode(F.array(*_slots(F.col("text_hash"), buckets))).alias("slot"))
                .groupBy("slot").count().where("count > 1"))
    return (counters.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))


def _is_set(bits: Column, slot: Column) -> Column:
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.call_function("getbit", byte.cast("int"), (place % 8).cast("int")) == 1


def possible_repeats(texts: DataFrame, n_texts: int) -> DataFrame:
    """The rows of ``texts`` whose ``text_hash`` the Bloom filter can't clear as unique."""
    buckets = min(max(-(-n_texts * SLOTS_PER_TEXT // BUCKET_SLOTS), 1), MAX_BUCKETS)
    slots = _slots(F.col("text_hash"), buckets)
    return (texts.withColumn("bucket", F.bitmap_bucket_number(slots[0]))
            .join(F.broadcast(_shared_slots(texts, buckets)), "bucket")
            .where(_is_set(F.col("bits"), slots[0]) & _is_set(F.col("bits"), slots[1]))
            .drop("bucket", "bits"))


def flag_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source",
                   failures: Callable[[Column], dict[str, Column]] = text_failures) -> DataFrame:
    """``doc_id, part, failed``: the letters of the filters that each document fails.

    Null texts and parts count as empty.  A text is repeated if a smaller id has the same
    one.  Rows repeated with the same id and text are judged alike, and rows without an id
    are neither repeats nor originals.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")
                        ).withColumn("text_hash", F.xxhash64("text"))
    again = possible_repeats(texts.where("doc_id IS NOT NULL").select("doc_id", "text", "text_hash"),
                             docs.count())
    first = again.groupBy("text").agg(F.min("doc_id").alias("first_id"))
    originals = first.select(F.col("first_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    repeats = (again.select("doc_id", "text_hash").distinct()
               .join(originals, ["doc_id", "text_hash"], "left_anti")
               .withColumn("repeated", F.lit(REPEATED)))
    failed = [F.when(fails, F.lit(letter)) for letter, fails in failures(F.col("text")).items()]
    own = texts.select("doc_id", "part", "text_hash", F.concat_ws("", *failed).alias("own"))
    return own.join(repeats, ["doc_id", "text_hash"], "left").select(
        "doc_id", "part", F.concat("own", F.coalesce("repeated", F.lit(""))).alias("failed"))


def count_failures(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the filters they fail.

    ``good`` and ``toxic`` count those whose label says ``quality`` or ``toxic`` 1.  A
    document with several labels has the highest of each.
    """
    best = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return flags.join(best, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"))


def audit_orders(counts: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step, for every part and order of ``letters``.

    Per part, ``n_left`` holds how many documents pass each set of filters.  All columns of the
    result are differences of these numbers.  ``shapley`` adds up what the step's filter
    removes over all orders; a set of filters comes first in as many orders as its members
    and the remaining filters can be arranged.
    """
    sets = range(2 ** len(letters))
    everything = len(sets) - 1

    def members(chosen: int) -> str:
        return "".join(c for i, c in enumerate(letters) if chosen >> i & 1)

    def passing(count: str) -> Column:
        return F.array(*(F.sum(F.when(
            F.translate("failed", members(s), "") == F.col("failed"), F.col(count)).otherwise(0))
            for s in sets))

    parts = counts.groupBy("part").agg(passing("n").alias("n_left"), passing("good").alias("good_left"),
                                       passing("toxic").alias("toxic_left"))

    def shares(i: int) -> Column:
        return sum((F.col("n_left")[s] - F.col("n_left")[s | 1 << i])
                   * (factorial(len(members(s))) * factorial(len(letters) - 1 - len(members(s))))
                   for s in sets if not s >> i & 1)

    orders = F.array(*(F.lit("".join(p)) for p in permutations(letters)))
    steps = (parts.withColumn("shares", F.array(*map(shares, range(len(letters)))))
             .withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    steps = (steps.withColumn("i", F.instr(F.lit(letters), own) - 1)
             .withColumn("bit", F.call_function("shiftleft", F.lit(1), F.col("i")))
             .withColumn("before", sum(F.when(F.contains(earlier, F.lit(c)), 2 ** i).otherwise(0)
                                       for i, c in enumerate(letters))))

    def lost(count: str, before: Column) -> Column:
        return F.get(count, before) - F.get(count, before + F.col("bit"))

    removed = lost("n_left", F.col("before"))
    return steps.select(
        "part", "filter_order", "step", F.get("n_left", F.col("before") + F.col("bit")).alias("kept"),
        removed.alias("removed"), (lost("n_left", F.lit(0)) - removed).alias("redundant"),
        lost("n_left", F.lit(everything) - F.col("bit")).alias("unique_fails"),
        lost("good_left", F.col("before")).alias("good_lost"),
        lost("toxic_left", F.col("before")).alias("toxic_lost"),
        F.get("shares", F.col("i")).alias("shapley"))
