"""Batches of similar length with as little padding as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import running_total, saved

SLICE_BITS = 10


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges that need the least padding.

    ``lengths`` ascend. Dynamic programming over the last range: padding of a
    range is its longest length times its rows, less the lengths themselves.
    """
    size = np.asarray(lengths, dtype=np.float64)
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(size * counts)])
    best = np.full(len(size) + 1, np.inf)
    best[0], cuts = 0, []
    for _ in range(min(buckets, len(size))):
        longer, cut = best.copy(), np.full(len(best), -1)
        for end in range(1, len(best)):
            cost = best[:end] + size[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            if cost[at := int(cost.argmin())] < longer[end]:
                longer[end], cut[end] = cost[at], at
        best = longer
        cuts.append(cut)
    bounds, end = [], len(size)
    for cut in reversed(cuts):
        if end and cut[end] >= 0:
            bounds.append(int(lengths[end - 1]))
            end = int(cut[end])
    return sorted(bounds)


def pack_by_length(docs: DataFrame, max_length: int = 4096, buckets: int = 16, batch_tokens: int = 65536,
                   seed: int = 7) -> DataFrame:
    """Cut, bucket and batch documents of a known ``length``.

    ``docs`` has ``doc_id`` and ``length`` (null counts as 0). Documents over
    ``max_length`` are cut into pieces. The histogram of all piece lengths (at
    most ``max_length`` + 1 rows) decides the buckets. Inside a bucket, pieces
    in a seeded random order fill batches of ``batch_tokens`` padded tokens.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``bucket_length``, ``batch`` (numbered per bucket) and ``place`` in the
    batch. An empty document is one piece of length 0; repeated rows are packed
    each on their own; an empty table gives no rows.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one piece of max_length")
    docs = saved(docs.select("doc_id", "length"))  # texts are measured once
    whole = F.coalesce(F.col("length"), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(whole / F.lit(max_length)) - 1, F.lit(0))
    pieces = (docs.select("doc_id", whole.alias("_whole"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
              .withColumn("start", F.col("piece") * max_length)
              .withColumn("length", F.least(F.col("_whole") - F.col("start"), F.lit(max_length)).cast("int")))
    histogram = sorted(pieces.groupBy("length").count().collect())
    bounds = best_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    bucket = F.coalesce(*(F.when(F.col("length") <= b, F.lit(b)) for b in bounds), F.lit(max_length))
    shuffled = (pieces.drop("_whole").withColumn("bucket_length", bucket).withColumn("_one", F.lit(1).cast("long"))
                .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "piece")))
    ranked = running_total(shuffled, ["bucket_length"], F.shiftright("_order", 64 - SLICE_BITS), ["_order"], "_one", "_rank")
    room = F.floor(F.lit(batch_tokens) / F.greatest(F.col("bucket_length"), F.lit(1)))
    return ranked.select("doc_id", "piece", "start", "length", "bucket_length",
                         F.floor(F.col("_rank") / room).alias("batch"), (F.col("_rank") % room).alias("place"))
