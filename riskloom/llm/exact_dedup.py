"""Exact duplicates by polynomial fingerprints that combine over chunks.

A text is hashed chunk by chunk. Two neighbouring chunks combine as
``hash(a + b) = hash(a) * BASE ** len(b) + hash(b)``, so a huge text needs no
more memory than its chunks and its parts may be hashed in any order. Texts
with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import map_texts, saved, text_bytes

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
CHUNK = 1 << 16
SHARES = 16  # tasks that a group of copies is dealt to in every join
_POWERS = {}


def _powers(base: int) -> np.ndarray:
    """``base ** 0 .. base ** (CHUNK - 1)`` modulo the prime, by doubling."""
    if base not in _POWERS:
        powers = np.ones(1, dtype=np.uint64)
        while len(powers) < CHUNK:
            powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % np.uint64(PRIME)])
        _POWERS[base] = powers
    return _POWERS[base]


def chunk_hash(chunk: bytes) -> tuple[int, int]:
    """Both polynomial hashes of at most ``CHUNK`` bytes; bytes count from 1, so zeros matter."""
    values = np.frombuffer(chunk, dtype=np.uint8)[::-1].astype(np.uint64) + np.uint64(1)
    return tuple(int((values * _powers(b)[: len(values)]).sum() % np.uint64(PRIME)) for b in BASES)


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Hashes of a text from those of its two parts."""
    return tuple((a * pow(b, right_length, PRIME) + c) % PRIME for a, c, b in zip(left, right, BASES))


def chunks(text: bytes) -> Iterator[bytes]:
    for start in range(0, len(text), CHUNK):
        yield text[start:start + CHUNK]


def text_hash(text: bytes) -> int:
    """62-bit fingerprint of a whole text."""
    total = (0, 0)
    for chunk in chunks(text):
        total = combine(total, chunk_hash(chunk), len(chunk))
    return total[0] << 31 | total[1]


def _share() -> Column:
    """The share of its group that a document belongs to."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))


def _for_each_share(groups: DataFrame) -> DataFrame:
    """One row per share of every group, for joins on the group and ``share``."""
    return groups.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))


def find_exact_duplicates(docs: DataFrame, print_bits: int = 62) -> DataFrame:
    """One row per document with its group of equal texts.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text counts as empty. Returns ``doc_id``, ``keep_id`` (largest ``doc_id``
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    lower-cased text. Repeated rows of one ``doc_id`` count as copies and all
    of them are kept or dropped together. Other columns are ignored. Shorter
    fingerprints (``print_bits``) cost more comparisons and change no result.
    """
    texts, mask = docs.select("doc_id", text_bytes()), (1 << print_bits) - 1

    def prints(row: dict) -> Iterator[tuple]:
        text = row["text"].lower()
        yield row["doc_id"], text_hash(text) & mask, len(text), hashlib.sha256(text).hexdigest()

    found = saved(map_texts(texts, prints, "doc_id long, print long, n_bytes long, text_sha256 string"))
    # equal fingerprints: every chunk must have one content only. Copies are dealt to several
    # tasks, which keep the smallest and largest content, so a group of any size sends little.
    repeated = saved(found.groupBy("print", "n_bytes").agg(F.count("*").alias("n")).where("n > 1").select("print", "n_bytes"))

    def pieces(row: dict) -> Iterator[tuple]:
        text = row["text"].lower()
        key = text_hash(text) & mask
        for number, chunk in enumerate(chunks(text)):
            yield key, len(text), row["doc_id"], number, chunk

    content = (map_texts(texts, pieces, "print long, n_bytes long, doc_id long, number int, chunk binary")
               .withColumn("share", _share()).drop("doc_id"))
    clashes = (content.join(_for_each_share(repeated), ["print", "n_bytes", "share"], "left_semi")
               .groupBy("print", "n_bytes", "number").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
               .where("low <> high").select("print", "n_bytes").distinct().withColumn("clash", F.lit(True)))
    # texts that only share a fingerprint are told apart by their digest
    exact = (found.withColumn("share", _share()).join(_for_each_share(saved(clashes)), ["print", "n_bytes", "share"], "left")
             .withColumn("part", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")))
    key = ["print", "n_bytes", "part"]
    groups = (exact.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return (exact.join(_for_each_share(saved(groups)), [*key, "share"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256"))
