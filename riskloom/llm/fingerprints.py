"""Winnowed document fingerprints in plain Spark expressions.

A text is cut into words (runs without white space, longer ones into pieces of
sixteen characters). Every run of ``k`` words gets a polynomial hash, and of
every ``window`` neighbouring hashes the smallest is selected, the rightmost of
equal ones. Two texts that share ``k + window - 1`` words in a row therefore
share at least one selected hash, wherever the passage stands: five words by
default, so that short texts can be compared too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASE = 1_000_003
LOW = (1 << 31) - 1  # the low half of a packed value holds the position, counted down
DOCS_PER_BLOCK = 64
MOST_BLOCKS = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for the row."""
    return F.transform(F.array(value), body)[0]


def _joined(values: Column, by: int, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of every value and the one ``by`` places later (null behind the end)."""
    return _let(values, lambda v: F.zip_with(v, F.slice(v, F.lit(by + 1), F.size(v)), lambda a, b: body(a, b)))


def _doublings(length: int) -> list[int]:
    if length < 1 or length & (length - 1):
        raise ValueError("k and window must be powers of two")
    return [1 << i for i in range(length.bit_length() - 1)]


def winnow(text: Column, k: int = 2, window: int = 4) -> Column:
    """Selected hashes of a text as packed numbers, in text order.

    Hashes of ``k`` words come from hashes of ``k / 2`` words (rolling by
    doubling), and so do the window minima; the text counts as followed by
    empty words, so a text of one word has a hash too. A null, empty or blank
    text selects nothing. ``hashes`` and ``positions`` unpack the result.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\S{1,16})"), F.lit(1))
    grams = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME)))
    for half in _doublings(k):
        grams = _joined(grams, half, lambda a, b, power=pow(BASE, half, PRIME): (a * F.lit(power) + F.coalesce(b, F.lit(0))) % F.lit(PRIME))
    # smallest hash first, then the largest position: the minimum is the rightmost of equal hashes
    least = F.transform(grams, lambda g, i: g * F.lit(LOW + 1) + (F.lit(LOW) - i))
    for half in _doublings(window):
        least = _joined(least, half, F.least)
    whole = lambda m: F.slice(m, F.lit(1), F.greatest(F.size(m) - F.lit(window - 1), F.lit(1)))
    return F.array_distinct(_let(least, whole))


def hashes(packed: Column) -> Column:
    """The selected hashes, in text order."""
    return F.transform(packed, lambda m: F.shiftright(m, 31))


def positions(packed: Column) -> Column:
    """The word position at which each selected hash starts."""
    return F.transform(packed, lambda m: (F.lit(LOW) - m.bitwiseAND(F.lit(LOW))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal hashes in text order, parted by spaces."""
    return F.array_join(F.transform(hashes(packed), lambda h: F.lower(F.hex(h))), " ")


def fingerprint_documents(docs: DataFrame, k: int = 2, window: int = 4) -> DataFrame:
    """Add ``fingerprint`` (packed hashes) to every row of ``docs``.

    Repeated rows stay and get equal fingerprints; other columns pass through.
    """
    return docs.withColumn("fingerprint", winnow(F.col("text"), k, window))


def blocks(docs: DataFrame, key: str) -> Column:
    """Number of the block of neighbouring keys that a row belongs to.

    Blocks hold about equally many rows, at least 64, however the keys are
    spread. There are at most 1024 of them.
    """
    shares = [i / MOST_BLOCKS for i in range(1, MOST_BLOCKS)]
    rows, found = docs.agg(F.count(key), F.percentile_approx(key, shares, 10 * MOST_BLOCKS)).first()
    step = -(-MOST_BLOCKS * DOCS_PER_BLOCK // max(rows, 1))
    bounds = sorted(set((found or [])[step - 1::step]))
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(key))) if bounds else F.lit(0)


def with_next(docs: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Add ``next``: the ``carried`` columns of the row with the next larger ``key``.

    The last row gets those of the first. Rows are grouped into blocks of
    neighbouring keys, so the texts are shuffled once; only the first and last
    row of a block, at most 2048 in all, go on to a single ordered pass. Rows
    that share a key follow each other in an unspecified order.
    """
    value = F.struct(*carried)
    order = Window.partitionBy("_block").orderBy(key)
    inside = (docs.withColumn("_block", blocks(docs, key))
              .withColumns({"next": F.lead(value).over(order), "_first": F.row_number().over(order) == 1}))
    # of a block's two edges with the same key, the one that has a next row comes first
    around = Window.partitionBy(F.lit(0)).orderBy(key, F.col("next").isNull())
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = (inside.where("next is null or _first")
            .withColumn("_after", F.coalesce(F.lead(value).over(around), F.first(value).over(whole)))
            .where("next is null").withColumn("next", F.col("_after")))
    columns = [*docs.columns, "next"]
    return inside.where("next is not null").select(*columns).unionByName(ends.select(*columns))
