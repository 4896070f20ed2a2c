"""Default rates that never fall, or never rise, along a value.

Neighbours whose rates run the wrong way are joined until none do, which gives
the monotone curve with the least squared error. The order of joining does not
matter, so every range of values can be joined on its own first.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_step(steps: list[tuple], start, rows: int, bad: int) -> None:
    """Put a step at the end, joined with those before it until the share of ``bad`` strictly rises."""
    while steps and steps[-1][2] * rows >= bad * steps[-1][1]:
        start, before, before_bad = steps.pop()
        rows, bad = rows + before, bad + before_bad
    steps.append((start, rows, bad))


def monotone_bins(rows: list[int], bad: list[int]) -> list[int]:
    """Bin number, from 1, of each of the neighbouring groups.

    The share of ``bad`` strictly rises, or strictly falls, from bin to bin.
    The binning with the least squared error is taken, a rising one on ties.
    """
    rising, falling = [], []
    for i, (n, b) in enumerate(zip(rows, bad)):
        add_step(rising, i, n, b)
        add_step(falling, i, n, n - b)
    explained = lambda steps: sum(Fraction(b * b, n) for _, n, b in steps)
    # the error of a binning is the same for the good rows as for the bad ones, but for this constant
    gain_up, gain_down = explained(rising), explained(falling) + 2 * sum(bad) - sum(rows)
    starts = {start for start, _, _ in (rising if gain_up >= gain_down else falling)}
    bins, number = [], 0
    for i in range(len(rows)):
        number += i in starts
        bins.append(number)
    return bins


def rising_curves(labelled: DataFrame, by: str, value: str, label: str = "label") -> DataFrame:
    """One row per ``by``: its ``rows`` and the ``starts`` and ``shares`` of the steps of its rising default rate.

    Every partition joins the steps of one range of values while it reads them.
    The steps that are left are few: as their shares are different fractions of
    whole rows, n rows leave fewer than 2 * n ** (2 / 3), mostly far fewer.
    """
    counts = (labelled.groupBy(by, F.col(value).cast("double").alias("start"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("bad")))
    kind = counts.schema[by].dataType.simpleString()

    def join_range(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, steps = None, []
        as_frame = lambda: pd.DataFrame([(group, *s) for s in steps], columns=[by, "start", "rows", "bad"])
        for frame in frames:
            for own, *step in zip(frame[by], frame["start"], frame["rows"].tolist(), frame["bad"].tolist()):
                if own != group:
                    if steps:
                        yield as_frame()
                    group, steps = own, []
                add_step(steps, *step)
        if steps:
            yield as_frame()

    def join_all(frame: pd.DataFrame) -> pd.DataFrame:
        steps, frame = [], frame.sort_values("start")
        for step in zip(frame["start"].tolist(), frame["rows"].tolist(), frame["bad"].tolist()):
            add_step(steps, *step)
        return pd.DataFrame({by: [frame[by].iloc[0]], "rows": [sum(n for _, n, _ in steps)],
                             "starts": [[s for s, _, _ in steps]], "shares": [[b / n for _, n, b in steps]]})

    ranges = counts.repartitionByRange(by, "start").sortWithinPartitions(by, "start")
    return (ranges.mapInPandas(join_range, f"`{by}` {kind}, start double, rows long, bad long")
            .groupBy(by).applyInPandas(join_all, f"`{by}` {kind}, rows long, starts array<double>, shares array<double>"))


def on_curve(value: Column) -> Column:
    """Share of the last step of ``starts`` and ``shares`` that does not start above ``value``, else of the first step."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(31))))
    # binary search: a place beyond the end is NULL, which counts as above
    reached = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("starts", at + step - 1) <= value, at + step).otherwise(at))
    return F.get("shares", F.greatest(reached - 1, F.lit(0)))
