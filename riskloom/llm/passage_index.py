"""Find passages of a test set in training documents with a positional inverted index.

Documents are indexed in segments: every word has the list of its places. A
test passage is looked up from its rarest word, counted over all segments:
those places, moved by the word's offset, are where the passage may start, and
they are intersected with the places of the next rarest word, then of all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.common import map_texts, saved, text_bytes

SEGMENT_WORDS = 1 << 20  # a segment ends with the document that reaches this size
BLOCK_WORDS = 1 << 20  # test words that are sent to the executors at once
PIECE_WORDS = 1 << 14  # longer test items are looked up in pieces
STARTS_AT_ONCE = 1 << 21
SEGMENT = pa.schema([("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("terms", pa.binary()), ("counts", pa.binary()),
                     ("places", pa.binary()), ("hits", pa.binary()),
                     ("found", pa.list_(pa.struct([("doc", pa.int32()), ("item", pa.string()), ("exact", pa.bool_())])))])
# A to Z become lower case; of the rest below 128 only digits and letters belong to words
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in lower case: runs of ASCII letters, digits and all letters beyond ASCII."""
    return text.translate(_LETTERS).split()


def build_index(docs: DataFrame, gap: int) -> DataFrame:
    """The positional index: a row for each segment, with its documents and the places of every word.

    Words are named by 64-bit hashes. Documents lie ``gap`` places apart.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = defaultdict(count().__next__)
        ids, sizes, parts, held = [], [], [], 0

        def indexed() -> pa.RecordBatch:
            lengths = np.array(sizes, dtype=np.int64)
            number = np.concatenate(parts)
            place = np.arange(len(number)) + np.repeat(np.arange(len(sizes)) * gap, lengths)
            terms = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), dtype=np.uint64, count=len(numbers))
            places = place[np.argsort(number, kind="stable")].astype(np.int32)
            row = {"docs": ids, "sizes": sizes, "terms": terms.tobytes(), "counts": np.bincount(number, minlength=len(terms)).astype(np.int32).tobytes(),
                   "places": places.tobytes(), "hits": None, "found": []}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                ids.append(doc)
                sizes.append(len(words))
                parts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
                held += len(words) + gap
                if held >= SEGMENT_WORDS:
                    yield indexed()
                    numbers = defaultdict(count().__next__)
                    ids, sizes, parts, held = [], [], [], 0
        if ids:
            yield indexed()

    return saved(docs.select("doc_id", text_bytes()).mapInArrow(segments, from_arrow_schema(SEGMENT)))


class Passages:
    """All windows of some test items; ``rank`` orders each one's words by how rare they are."""

    def __init__(self, pieces: list[tuple[str, bytes]], window: int):
        words = [text.split() for _, text in pieces]
        sizes = np.array([len(w) for w in words])
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for piece in words for w in piece], dtype=np.uint64)
        self.items = [item for item, _ in pieces]
        self.terms, numbers = np.unique(hashes, return_inverse=True)
        windows = np.maximum(sizes - window, 0) + 1
        self.item = np.repeat(np.arange(len(pieces)), windows)
        first = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(np.cumsum(sizes) - sizes, windows)
        self.size = np.minimum(sizes, window)[self.item]
        # a window shorter than the others repeats its first word at the end
        offset = np.where(np.arange(window) < self.size[:, None], np.arange(window), 0)
        self.words, self.offset, self.rank = numbers[first[:, None] + offset].astype(np.int32), offset, None

    def order(self, frequency: np.ndarray) -> None:
        self.rank = np.argsort(frequency[self.words], axis=1, kind="stable").astype(np.int8)

    def known(self, terms: np.ndarray) -> np.ndarray:
        """Number of each hashed word among the test words, -1 for others."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)


def _occurrences(passages: Passages, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, total: int, reach: int) -> Iterator[tuple]:
    """Where windows occur in a segment: (windows, starts, True), and where their words lie close together: (windows, places, False)."""
    number = passages.known(terms)
    text = np.full(total + 2 * reach, -1, dtype=np.int32)  # the segment's test words in order, with room on both sides
    text[places + reach] = np.repeat(number, counts)
    first, often = np.zeros(len(passages.terms), dtype=np.int64), np.zeros(len(passages.terms), dtype=np.int64)
    test = number >= 0
    first[number[test]], often[number[test]] = (np.cumsum(counts) - counts)[test], counts[test]

    rows = np.arange(len(passages.words))
    rare, next_rare = passages.rank[:, 0], passages.rank[:, min(1, passages.rank.shape[1] - 1)]
    rare_word, next_word = passages.words[rows, rare], passages.words[rows, next_rare]
    start, starts_until = 0, np.cumsum(often[rare_word])
    while start < len(rows):
        before = starts_until[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(starts_until, before + STARTS_AT_ONCE, side="right")))
        n = often[rare_word[start:end]]
        window = np.repeat(rows[start:end], n)
        listed = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[rare_word[start:end]], n)
        at = places[listed].astype(np.int64) + reach
        start = end

        begin = at - passages.offset[window, rare[window]]
        kept = text[begin + passages.offset[window, next_rare[window]]] == next_word[window]
        exact, begin = window[kept], begin[kept]
        for place in range(passages.words.shape[1]):
            kept = text[begin + passages.offset[exact, place]] == passages.words[exact, place]
            exact, begin = exact[kept], begin[kept]
        yield exact, begin - reach, True

        kept = np.zeros(len(window), dtype=bool)
        for moved in range(1 - reach, reach):
            kept |= text[at + moved] == next_word[window]
        near, at = window[kept], at[kept]
        for some in np.array_split(np.arange(len(near)), len(near) // 10_000 + 1):
            around = text[at[some, None] + np.arange(1 - reach, reach)]
            together = np.ones((len(some), reach), dtype=bool)
            for place in range(passages.words.shape[1]):
                seen = np.cumsum(np.pad(around == passages.words[near[some], place, None], ((0, 0), (1, 0))), axis=1)
                together &= seen[:, reach:] > seen[:, :reach]
            met = together.any(axis=1)
            yield near[some][met], at[some][met] - reach, False


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, reach: int = 15) -> DataFrame:
    """Which passages of the test ``items`` (``item_id``, ``text``) every document holds.

    A passage is any ``window`` words of an item in a row, or all words of a
    shorter item. Returns, for each row of ``docs``, ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any passage), ``items`` (sorted ids of the items
    with passages in the document) and ``near_items``: those with a passage whose
    words all lie within ``reach`` words, in any order. Null texts have no
    words, and items without words are never found; a null ``item_id`` counts as
    an empty one, and rows that share an id count as one item. Other columns are ignored.

    The test set is sent out in blocks of bounded size; with more than one, the
    index is read once for each.
    """
    if reach < window:
        raise ValueError("reach must be at least the window")

    def pieces(row: dict) -> Iterator[tuple]:
        words = words_of(row["text"])
        for number, start in enumerate(range(0, max(1, len(words) - window + 1), PIECE_WORDS)):
            part = words[start:start + PIECE_WORDS + window - 1]
            if part:
                yield row["item_id"], number, len(part), b" ".join(part)

    test = saved(map_texts(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text_bytes()), pieces,
                           "item_id string, piece int, n_words int, words binary"))
    blocks = -(-(test.agg(F.sum("n_words")).first()[0] or 0) // BLOCK_WORDS)
    index = build_index(docs, reach)
    for number in range(blocks):
        block = test.where(F.pmod(F.xxhash64("item_id", "piece"), F.lit(blocks)) == number)
        rows = [(r.item_id, bytes(r.words)) for r in block.collect()]
        if rows:
            index = _look_up(index if number == 0 else saved(index), Passages(rows, window), reach)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            sizes = np.array(row["sizes"], dtype=np.int64)
            hit = np.zeros(len(sizes), dtype=np.int64)
            if row["hits"] is not None:
                hit = np.add.reduceat(np.unpackbits(np.frombuffer(row["hits"], dtype=np.uint8)), np.cumsum(sizes + reach) - sizes - reach, dtype=np.int64)
            exact, near = [set() for _ in sizes], [set() for _ in sizes]
            for found in row["found"]:
                (exact if found["exact"] else near)[found["doc"]].add(found["item"])
            yield pa.RecordBatch.from_arrays([pa.array(row["docs"], pa.int64()), pa.array(sizes), pa.array(hit), pa.array(map(sorted, exact), pa.list_(pa.string())),
                                              pa.array(map(sorted, near), pa.list_(pa.string()))], names=["doc_id", "n_words", "n_hit", "items", "near_items"])

    return (index.select("docs", "sizes", "hits", "found")
            .mapInArrow(results, "doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>"))


def _look_up(index: DataFrame, passages: Passages, reach: int) -> DataFrame:
    """The index with the words and documents marked that hold one of the passages."""
    context = index.sparkSession.sparkContext
    shared = context.broadcast(passages)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.terms), dtype=np.int64)
        for terms, counts in (x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns))):
            number = shared.value.known(np.frombuffer(terms, dtype=np.uint64))
            total[number[number >= 0]] += np.frombuffer(counts, dtype=np.int32)[number >= 0]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    counted = index.select("terms", "counts").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(passages.terms), dtype=np.int64)
    frequency[[r.term for r in counted]] = [r.n for r in counted]
    passages.order(frequency)
    ordered = context.broadcast(passages)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ordered.value
        for row in (r for batch in batches for r in batch.to_pylist()):
            terms, counts, places = (np.frombuffer(row[c], dtype=t) for c, t in (("terms", np.uint64), ("counts", np.int32), ("places", np.int32)))
            ends = np.cumsum(np.array(row["sizes"], dtype=np.int64) + reach)
            cover, found = np.zeros(int(ends[-1]) + 1, dtype=np.int32), [np.empty(0, dtype=np.int64)]
            for window, start, exact in _occurrences(known, terms, counts, places, int(ends[-1]), reach):
                if exact:
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + known.size[window], -1)
                doc = np.searchsorted(ends, start, side="right")
                found.append(np.unique((doc * len(known.items) + known.item[window]) * 2 + exact))
            hits = np.packbits(np.cumsum(cover[:-1]) > 0)
            row["hits"] = (hits if row["hits"] is None else hits | np.frombuffer(row["hits"], dtype=np.uint8)).tobytes()
            row["found"] += [{"doc": x // 2 // len(known.items), "item": known.items[x // 2 % len(known.items)], "exact": bool(x % 2)}
                             for x in np.unique(np.concatenate(found)).tolist()]
            yield pa.RecordBatch.from_pylist([row], schema=SEGMENT)

    return index.mapInArrow(matched, from_arrow_schema(SEGMENT))
