"""Mix documents of several sources to target weights.

Targets are word counts. Each source's documents, in a seeded random order,
form an endless stream of equal blocks. A low-discrepancy sequence (multiples
of the golden ratio) decides which source gives the next block, so every
stretch of the mix has the target shares.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import running_total, saved

GOLDEN = (sqrt(5) - 1) / 2
SLICES = 1024
CELLS = 1024  # parts of the unit interval in which points meet the sources' ranges


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words that the mix should take from each source; one row per source.

    Sources in code-point order, null last, get the weights in turn and share
    the total size. A source gives at most ``max_repeats`` times its size; what
    is above goes to the others by weight. Sorted by size per weight, the
    capped sources come first, so the final share per weight is the largest
    that any source would see with all earlier ones capped.
    """
    # one row per source from here on
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[(F.col("source_no") - 1) % len(weights)])
               .withColumn("_cap", F.col("source_size") * F.lit(max_repeats)))
    from_here = (every.orderBy(F.col("_cap") / F.col("weight"), "source_no")
                 .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    before = (every.orderBy(F.col("_cap") / F.col("weight"), "source_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    shared = sources.withColumn("_level", left / F.sum("weight").over(from_here))
    target = F.least(F.col("_cap").cast("double"), F.col("weight") * F.max("_level").over(every))
    return shared.select("source", "source_no", "source_size", target.alias("target"))


def _schedule(sources: DataFrame, total: int) -> DataFrame:
    """Slot of every block: ``slot``, ``source_no``, ``block``.

    Slot ``i`` goes to the source whose range of the unit interval holds the
    fractional part of ``i`` times the golden ratio. A source's slots are
    ranked; those beyond its last block are left out, and the few blocks that
    got no slot follow at the end.
    """
    order = Window.partitionBy(F.lit(0)).orderBy("source_no")
    high = F.sum("blocks").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = sources.select("source_no", "blocks", ((high - F.col("blocks")) / total).alias("low"), (high / total).alias("high"))
    cells = ranges.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    # the product is split, so that large slot numbers keep their fraction
    far, near = F.floor(F.col("slot") / F.lit(1 << 20)), F.col("slot") % F.lit(1 << 20)
    point = F.pmod(far * F.lit((1 << 20) * GOLDEN % 1) + (near + F.lit(0.5)) * F.lit(GOLDEN), F.lit(1.0))
    slots = (sources.sparkSession.range(total).select(F.col("id").alias("slot")).withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * CELLS)))
    dealt = (slots.join(cells, "cell").where("point >= low and point < high")
             .select("slot", "source_no", "blocks", F.lit(1).cast("long").alias("_one")))
    ranked = saved(running_total(dealt, ["source_no"], F.floor(F.col("slot") * F.lit(SLICES) / total), ["slot"], "_one", "block"))
    given = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .where("given < blocks").withColumn("block", F.explode(F.expr("sequence(given, blocks - 1)")))
               .select((F.lit(total) + F.col("block")).alias("slot"), "source_no", "block"))
    return ranked.where("block < blocks").select("slot", "source_no", "block").unionByName(missing)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = 256, seed: int = 7) -> DataFrame:
    """The mix as pieces of documents.

    ``docs`` has ``doc_id`` (one row each), ``source`` and ``size`` in words.
    Returns a row for each piece of a document in a block: ``slot`` (place of
    the block in the mix; null if the mix does not take the document),
    ``doc_id``, ``size``, ``source_size``, ``target``, ``repeat`` (from 0),
    ``first_word`` and ``words``. Every document has a row, one without words
    too. Pieces of a source add up to its rounded target, and no word is taken
    more than ``max_repeats`` times. Reruns give the same mix.
    """
    sizes = saved(docs.select("doc_id", "source", "size"))
    sources = saved(source_targets(sizes, weights, max_repeats)
                    .withColumn("quota", F.round("target").cast("long"))
                    .withColumn("blocks", F.ceil(F.col("quota") / F.lit(block_words))))
    total = sources.agg(F.sum("blocks")).first()[0] or 0
    known = (sizes.join(sources, sizes.source.eqNullSafe(sources.source))
             .select("doc_id", "size", "source_no", "source_size", "target", "quota",
                     F.xxhash64(F.lit(seed), "doc_id").alias("_order")))
    placed = running_total(known, ["source_no"], F.shiftright("_order", 54), ["_order", "doc_id"], "size", "_start")
    repeats = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    begin = F.col("repeat") * F.col("source_size") + F.col("_start")
    taken = (placed.withColumn("repeat", repeats).withColumn("_begin", begin)
             .withColumn("_end", F.least(F.col("_begin") + F.col("size"), F.col("quota")))
             .where("repeat = 0 or _begin < _end"))
    first, last = F.floor(F.col("_begin") / F.lit(block_words)), F.floor((F.col("_end") - 1) / F.lit(block_words))
    pieces = (taken.withColumn("block", F.explode(F.sequence(first, F.greatest(first, last))))
              .withColumn("_from", F.greatest(F.col("_begin"), F.col("block") * block_words))
              .withColumn("words", F.greatest(F.least(F.col("_end"), (F.col("block") + 1) * block_words) - F.col("_from"), F.lit(0))))
    slots = _schedule(sources, total) if total else None
    mixed = pieces.join(slots, ["source_no", "block"], "left") if slots else pieces.withColumn("slot", F.lit(None).cast("long"))
    return mixed.select(F.when(F.col("words") > 0, F.col("slot")).alias("slot"), "doc_id", "size", "source_size", "target",
                        "repeat", (F.col("_from") - F.col("_begin")).alias("first_word"), "words")
