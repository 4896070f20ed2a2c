"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found without comparing all
pairs. Each fingerprint is embedded as the number of set bits in each of its 32
two-bit segments. Two fingerprints differ in at least as many bits as the sum
of the differences between these counts (their Manhattan distance), so only
neighbours in the grid of counts can link; those are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import map_texts, saved, text_bytes
from riskloom.llm.components import connected_components

SEED = 42
EVEN_BITS = 0x5555555555555555
PART = 1 << 16  # shingles of a very long text are counted in parts


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint as a signed number: a bit is set if over half the shingle hashes set it.

    A to Z are lower-cased. Fewer words than a shingle count as one shingle;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(size)))))
    votes, count = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for start in range(0, count, PART):
        part = np.fromiter(hashes, dtype=np.uint64, count=min(PART, count - start))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of different fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct ``print`` values and a ``first`` each; the result
    holds the ``first`` of both sides as ``a`` and ``b``. The 32 counts are cut
    into so many groups that one group of a linked pair differs by one step at
    most. Each fingerprint stands in its own cell of every group and asks
    there and in the cells one step up.
    """
    groups = 2
    while max_bits >= 2 * groups:
        groups *= 2
    width = 64 // groups
    bits, even = F.col("print"), F.lit(EVEN_BITS)
    odd, one = bits.bitwiseAND(even), F.shiftrightunsigned(bits, 1).bitwiseAND(even)
    counts = F.shiftleft(odd.bitwiseAND(one), 1).bitwiseOR(odd.bitwiseXOR(one))
    cells = [F.shiftrightunsigned("_counts", width * g).bitwiseAND(F.lit((1 << width) - 1)) for g in range(groups)]
    own = [F.struct(F.lit(g).alias("group"), c.alias("cell"), F.lit(False).alias("up")) for g, c in enumerate(cells)]
    up = [F.when(c.bitwiseAND(F.lit(3 << at)) < F.lit(2 << at),
                 F.struct(F.lit(g).alias("group"), (c + F.lit(1 << at)).alias("cell"), F.lit(True).alias("up")))
          for g, c in enumerate(cells) for at in range(0, width, 2)]
    counted = prints.withColumn("_counts", counts)
    asks = (counted.select("print", F.col("first").alias("a"), F.explode(F.array_compact(F.array(*own, *up))).alias("_at"))
            .select("a", "print", "_at.*"))
    stands = (counted.select(F.col("print").alias("other"), F.col("first").alias("b"), F.explode(F.array(*own)).alias("_at"))
              .select("b", "other", "_at.group", "_at.cell"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    return (asks.join(stands, ["group", "cell"]).where(near & (F.col("up") | (F.col("print") < F.col("other"))))
            .select("a", "b").distinct())


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group of near-duplicates of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``max_bits`` apart. Equal fingerprints always
    link, those of empty and null texts (zero) too. One row per row of
    ``docs``; other columns are ignored.
    """
    found = saved(map_texts(docs.select("doc_id", text_bytes()),
                            lambda row: iter([(row["doc_id"], simhash(row["text"], shingle_words))]),
                            "doc_id long, print long"))
    prints = saved(found.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = connected_components(similar_fingerprints(prints, max_bits))
    classes = saved(prints.join(groups, prints["first"] == groups["node"], "left")
                    .select("print", F.coalesce("component", "first").alias("component_id")))
    return (found.join(classes, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
