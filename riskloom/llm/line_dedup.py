"""Remove lines that other documents have too, exactly or with a few edits.

Lines within ``k`` edits are found by segments: a line cut into ``k + 1``
segments keeps at least one of them unchanged. Every line is filed under its own
segments and under those that equally long or shorter lines may have, wherever
they may have moved. What meets is compared by edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import WORD, saved, text_bytes, word_count

SEED = 42
SEEN_LINES = 1 << 17
CHUNK = 1 << 17  # characters that are read at once
MARKS = 1 << 22  # bytes of marks for wanted lines
RUN = 12  # letters of a long segment that are hashed
STEP = 0x9E3779B97F4A7C15
PARTS = 1024  # into which segments are dealt by their hash
PACKED = 1 << 17  # segments that leave a task together
OWN = 1 << 31  # marks a line's own segment in the number of the line
FILED = np.dtype([("segment", "<u4"), ("line", "<i8")])


def line_key(line: str | bytes) -> int:
    """The hash that Spark's xxhash64 gives the line."""
    value = xxhash.xxh64_intdigest(line, SEED)
    return value - (1 << 64) if value >> 63 else value


def allowed_edits(length: int) -> int:
    """Edits within which two lines count as one: 1 at 30 characters, then one more for every ten, 8 (a replaced word) from 100 on."""
    return min(8, max(1, (length - 20) // 10))


def cut_length(length: int) -> int:
    """Part of a line that is cut into segments; below 100 characters it changes where ``allowed_edits`` does."""
    if 30 <= length < 128:
        return min(100, length // 10 * 10)
    spare = max(0, length.bit_length() - (4 if length < 30 else 3))
    return length >> spare << spare


def segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """Start and size of the ``max_edits + 1`` nearly equal segments of a line."""
    parts = max_edits + 1
    ends = [length * (i + 1) // parts for i in range(parts)]
    return [(start, end - start) for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1 << 14)
def _places(length: int, max_edits: int | None) -> np.ndarray:
    """Where a line of this length is read: rows of (own, segment name, first place, window, run).

    Lines of similar length are cut alike, so a line asks for one or two cuts
    only. If fewer edits than segments separate two
    lines, some segment ``i`` is unchanged and has exactly ``i`` edits on its
    left. It has then moved by at most ``i``, and to the left by no more than
    the edits that remain on its right, as the asking line is not the shorter one.
    """
    def cut(of: int) -> tuple[int, int]:
        return cut_length(of), allowed_edits(of) if max_edits is None else max_edits

    rows, own = [], cut(length)
    most = own[1]
    for base, limit in sorted({cut(of) for of in range(max(1, length - most), length + 1) if length - of <= cut(of)[1]}):
        for i, (start, size) in enumerate(segments(base, limit)):
            window = max(1 << max(1, size // 2).bit_length() - 1, size - RUN + 1)
            name = line_key(f"{base}:{limit}:{i}")
            rows += [((base, limit) == own and m == 0, name, start + m, window, max(0, size - window + 1))
                     for m in range(-min(i, limit - i), i + 1) if 0 <= start + m <= length - size]
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def line_segments(lines: list[str], max_edits: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of segments: (line number, whether it is the line's own segment, hash).

    Of each segment only a run counts that starts at the smallest three-letter
    hash of its first part. Neighbouring places mostly agree on that start, so
    a segment that may have moved costs few hashes.
    """
    sizes = np.array([len(x) for x in lines])
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    total = len(letters)
    plans = [_places(n, max_edits) for n in sizes.tolist()]
    owner = np.repeat(np.arange(len(lines)), [len(p) for p in plans])
    own, name, place, window, run = np.concatenate(plans).T
    place = place + (np.cumsum(sizes) - sizes)[owner]

    ahead = np.concatenate([letters, np.zeros(2, np.uint64)])
    grams = (ahead[:-2] * np.uint64(0x9E3779B1) + ahead[1:-1] * np.uint64(0x85EBCA77) + ahead[2:] * np.uint64(0xC2B2AE3D)) * np.uint64(STEP)
    least = np.append(grams >> np.uint64(32) << np.uint64(31) | np.arange(total, dtype=np.uint64), np.uint64(total))
    start = np.empty(len(place), dtype=np.int64)
    levels = np.frexp(window)[1] - 1
    for level in range(int(levels.max()) + 1):
        at, half = np.flatnonzero(levels == level), 1 << level
        first = np.minimum(least[place[at]], least[place[at] + window[at] - half])  # two halves cover the window
        start[at] = (first & np.uint64((1 << 31) - 1)).astype(np.int64)
        least[:-half] = np.minimum(least[:-half], least[half:])

    sums = np.zeros(total + 1, dtype=np.uint64)
    np.cumsum((letters + np.uint64(1)) * _powers(STEP, total)[:total], dtype=np.uint64, out=sums[1:])
    back = _powers(pow(STEP, -1, 1 << 64), total)
    value = (sums[start + run] - sums[start]) * back[start]
    value = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + name.astype(np.uint64)
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], np.maximum.reduceat(own, np.flatnonzero(new)) == 1, value[new].view(np.int64)


def stored_segments(line: str, max_edits: int | None) -> set[int]:
    _, own, found = line_segments([line], max_edits)
    return set(found[own].tolist())


def asked_segments(line: str, max_edits: int | None) -> set[int]:
    """Hashes of which one is stored for every line that is not longer and within the allowed edits."""
    return set(line_segments([line], max_edits)[2].tolist())


def letter_counts(line: str) -> int:
    """How often each of eight letter classes occurs, modulo 16, four bits each; one edit changes at most two of them by one."""
    counts = np.bincount(np.frombuffer(line.encode("utf-32-le"), dtype=np.int32) & 7, minlength=8)
    return int(((counts & 15) << np.arange(0, 32, 4)).sum())


def within_edits(a: str, b: str, max_edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``max_edits`` insertions, deletions and replacements.

    Bit ``d`` of ``reached[k]`` says that, with ``k`` edits, the text read of
    ``a`` matches ``b`` up to diagonal ``d - max_edits``.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    places: dict[str, int] = {}
    for i, letter in enumerate(b):
        places[letter] = places.get(letter, 0) | 1 << (i + max_edits)
    band = (1 << (2 * max_edits + 1)) - 1
    reached = [(1 << (max_edits + k + 1)) - (1 << max_edits) for k in range(max_edits + 1)]
    for i, letter in enumerate(a):
        same = places.get(letter, 0) >> i & band
        now = [reached[0] & same]
        for k in range(1, max_edits + 1):
            now.append((reached[k] & same | reached[k - 1] | reached[k - 1] >> 1 | now[k - 1] << 1) & band)
        if not now[-1]:
            return False
        reached = now
    return bool(reached[-1] >> (len(b) - len(a) + max_edits) & 1)


def line_number(key: int, line: str) -> int:
    """A line's letter counts and 31 bits of its key in one number."""
    number = letter_counts(line) << 32 | key & OWN - 1
    return number - (1 << 64) if number >> 63 else number


def packed_segments(segment: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
    """Segments with their lines, 12 bytes each, in one row for every part."""
    part = segment & PARTS - 1
    order = np.argsort(part.astype(np.uint16), kind="stable")
    rows = np.empty(len(order), dtype=FILED)
    rows["segment"], rows["line"] = (segment[order] >> 32) & 0xFFFFFFFF, line[order]
    present, start = np.unique(part[order], return_index=True)
    ends = np.append(start[1:], len(rows))
    return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), pa.array([rows[a:b].tobytes() for a, b in zip(start, ends)], pa.binary())],
                                      names=["part", "rows"])


def paired_lines(rows: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of lines that share a segment, one line's own, and whose letters differ by no more than ``most`` edits can explain."""
    segment, line = rows["segment"], rows["line"]
    order = np.argsort(segment)
    shared = segment[order][1:] == segment[order][:-1]
    order = order[np.append(shared, False) | np.append(False, shared)]
    order = order[np.lexsort((line[order], segment[order]))]
    segment, line = segment[order], line[order]
    new = np.ones(len(line), dtype=bool)  # several tasks may have filed the same line
    new[1:] = (segment[1:] != segment[:-1]) | (line[1:] != line[:-1])
    segment, line = segment[new], line[new]
    first, step = np.arange(len(line)), 1
    while len(first := first[first + step < len(line)]) and len(first := first[segment[first] == segment[first + step]]):
        a, b = line[first], line[first + step]
        stored = (a | b) & OWN != 0
        a, b = a[stored] & ~OWN, b[stored] & ~OWN
        apart = np.zeros(len(a), dtype=np.int64)
        for place in range(32, 64, 4):
            change = np.abs((a >> place & 15) - (b >> place & 15))
            apart += np.minimum(change, 16 - change)
        alike = (apart <= 2 * most) & (a != b)
        if alike.any():
            yield np.minimum(a, b)[alike], np.maximum(a, b)[alike]
        step += 1


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit for each key, so that most lines that nobody asks for are left where they are; its size is fixed."""
    place = f"shiftright(key, 3) & {MARKS - 1}"
    rows = keys.groupBy(F.expr(place).alias("place")).agg(F.expr("bit_or(shiftleft(1, cast(key & 7 as int)))").alias("bits")).toPandas()
    marks = np.zeros(MARKS, dtype=np.uint8)
    marks[rows["place"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.uint8)
    return marks


def _near_lines(docs: DataFrame, owners: DataFrame, min_chars: int, max_edits: int | None) -> DataFrame:
    """Keys of lines that are within the allowed edits of another line that appears earlier."""
    texts, seen = docs.select("doc_id", text_bytes()), set()

    most = allowed_edits(1 << 30) if max_edits is None else max_edits

    def found_in(keys: list[int], lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        number, own, segment = line_segments(lines, max_edits)
        return segment, np.array([line_number(*x) for x in zip(keys, lines)])[number] | own * OWN

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lines, held, filed = [], [], 0, []
        for text in (x.as_py() for batch in batches for x in batch.column("text")):
            for raw in text.split(b"\n"):
                if len(raw) < min_chars or (key := line_key(raw)) in seen or len(line := raw.decode()) < min_chars:
                    continue
                if len(seen) >= SEEN_LINES:
                    seen.clear()
                seen.add(key)
                keys.append(key)
                lines.append(line)
                held += len(line)
                if held >= CHUNK:
                    filed.append(found_in(keys, lines))
                    keys, lines, held = [], [], 0
                    if sum(len(segment) for segment, _ in filed) >= PACKED:
                        yield packed_segments(*map(np.concatenate, zip(*filed)))
                        filed = []
        if lines:
            filed.append(found_in(keys, lines))
        if filed:
            yield packed_segments(*map(np.concatenate, zip(*filed)))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(batch.column("part").to_pylist(), batch.column("rows").to_pylist()))
        for _, part in groupby(given, itemgetter(0)):
            for a, b in paired_lines(np.frombuffer(b"".join(rows for _, rows in part), dtype=FILED), most):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    filed = texts.mapInArrow(read, "part int, rows binary").repartition("part").sortWithinPartitions("part")
    pairs = saved(filed.mapInArrow(meet, "a long, b long").distinct())

    marked = _marks(pairs.select(F.explode(F.array("a", "b")).alias("key")))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            chosen = {}
            for text in batch.column("text"):
                for raw in text.as_py().split(b"\n"):
                    if len(raw) >= min_chars and marked[(key := line_key(raw)) >> 3 & MARKS - 1] >> (key & 7) & 1 and key not in sent:
                        if len(sent) >= SEEN_LINES:
                            sent.clear()
                        sent.add(key)
                        chosen[key] = raw.decode()
            numbers = [line_number(*x) for x in chosen.items()]
            yield pa.RecordBatch.from_arrays([pa.array(chosen.keys(), pa.int64()), pa.array(numbers, pa.int64()), pa.array(chosen.values(), pa.string())],
                                             names=["key", "number", "line"])

    found = saved(texts.mapInArrow(lines, "key long, number long, line string").dropDuplicates(["key"]).join(owners, "key"))
    side = lambda name: found.select(F.col("number").alias(name), F.struct("owner", "key").alias(f"{name}_at"), F.col("line").alias(f"{name}_line"))
    shorter = F.least(F.length("a_line"), F.length("b_line"))
    limit = F.least(F.lit(most), F.greatest(F.lit(1), F.floor((shorter - 20) / 10))) if max_edits is None else F.lit(max_edits)
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("a_line", "b_line", most).between(0, limit))
            .select(F.greatest("a_at", "b_at")["key"].alias("key")).distinct())


def drop_repeated_lines(docs: DataFrame, min_chars: int = 30, max_edits: int | None = None, min_words: int = 3) -> DataFrame:
    """Keep each line of ``min_chars`` characters or ``min_words`` words only where it appears first.

    The document with the smallest ``doc_id`` keeps an exactly repeated line,
    once. A line of ``min_chars`` characters within ``max_edits`` edits of an
    earlier one goes everywhere; by default the number grows with the shorter
    line (``allowed_edits``). Lines with fewer characters and words stay.
    Returns every row of ``docs`` with its new ``text`` and ``dropped_lines``; a
    null text stays null. Rows that share a ``doc_id`` count as one document.
    """
    line = F.explode(F.split(F.coalesce("text", F.lit("")), "\n"))
    lines = (docs.select("doc_id", line.alias("line")).where((F.length("line") >= min_chars) | (word_count(F.col("line")) >= min_words))
             .select("doc_id", F.xxhash64("line").alias("key")))
    owners = saved(lines.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("_last")))
    near = _near_lines(docs, owners.select("key", "owner"), min_chars, max_edits).withColumn("near", F.lit(True))
    judged = saved(owners.join(near, "key", "left").where("near or owner < _last")
                   .select("key", F.when(F.col("near"), F.lit(None)).otherwise(F.col("owner")).alias("owner")))
    gone = (lines.join(judged, "key").where("owner is null or owner <> doc_id")
            .groupBy("doc_id").agg(F.collect_set("key").alias("_gone")))

    words = re.compile(WORD).findall

    @F.pandas_udf("text string, dropped int")
    def shortened(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, gone):
            if text is None:
                out.append((None, 0))
                continue
            done, kept, all_lines = set() if keys is None else set(keys), [], text.split("\n")
            for line in all_lines:
                if len(line) >= min_chars or len(words(line)) >= min_words:
                    if (key := line_key(line)) in done:
                        continue
                    done.add(key)
                kept.append(line)
            out.append(("\n".join(kept), len(all_lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "dropped"])

    columns = [c for c in docs.columns if c not in ("text", "dropped_lines")]
    result = docs.join(gone, "doc_id", "left").select(*columns, shortened("text", "_gone").alias("_new"))
    order = [F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "dropped_lines"]
    return result.select(*order, F.col("_new.dropped").alias("dropped_lines"))
