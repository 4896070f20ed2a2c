"""Align the tokens of two vocabularies and count in how many documents each pair meets.

Tokens of both are cut into groups where a token of each ends at the same
byte; within a group every token of one is linked to every token of the other.
The texts are aligned once; each document's distinct pairs are saved in the
shared folder. A minimal perfect hash gives each pair a place in a dense vector,
where the counts of all tasks are summed, and the saved pairs are looked up there.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import saved, text_bytes
from riskloom.llm.token_counts import _byte_letters

KNOWN_WORDS = 400_000  # words whose alignment a Python worker remembers
KNOWN_LINKS = 3_000_000  # and their linked pairs
CHUNK = 1 << 20  # characters that are aligned together
LARGE_GROUP = 64  # links from which equal ones are counted and not listed
PAIRS_AT_ONCE = 1 << 22  # pairs that a task counts before it sends them on
SLICE_PAIRS = 1 << 22  # pairs in one table: at most 100 MB with their counts
PLACES = 1 << 16  # counts in one piece of a vector
FAN_IN = 8
# how byte-level vocabularies cut a text before they merge bytes
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
RESULT = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]


class PerfectHash:
    """Gives ``n`` distinct keys the places 0 to n-1.

    Every level is a row of bits, twice as many as keys are left. Keys that are
    alone on their bit stay there, the others go on to the next level. A key's
    place is the number of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, before, left = [], 0, keys
        while len(left):
            size = 2 * len(left) + 64
            slots = self._slots(left, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            bits = np.packbits(np.append(alone, np.zeros(-size % 64, dtype=bool)), bitorder="little").view(np.uint64)
            ranks = before + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((size, bits, ranks[:-1].astype(np.int32)))
            before, left = int(ranks[-1]), left[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        value = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((value ^ value >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; keys that were not among the first ones get any place or -1."""
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (size, bits, ranks) in enumerate(self.levels):
            slots = self._slots(keys[left], level, size)
            word, bit = bits[slots >> 6], (slots & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = ranks[slots[here] >> 6] + below[here]
            left = left[~here]
        return found


class PairTable:
    """Distinct pairs by their perfect hash. The stored keys tell pairs of this table from all others."""

    def __init__(self, keys: np.ndarray):
        self.hash = PerfectHash(keys)
        self.keys = np.empty_like(keys)
        self.keys[self.hash.places(keys)] = keys
        self.counts = self.best = None

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key, and whether the table has it."""
        places = self.hash.places(keys)
        return places, (places >= 0) & (self.keys[places] == keys) if len(self.keys) else np.zeros(len(keys), dtype=bool)

    def fill(self, counts: np.ndarray, second: int) -> None:
        """Set the counts, and mark the pairs with the highest one of their first token."""
        top = np.zeros(int(self.keys.max()) // second + 1 if len(self.keys) else 0, dtype=np.int64)
        np.maximum.at(top, self.keys // second, counts)
        self.best = counts == top[self.keys // second]
        self.counts = counts.astype(np.uint32) if counts.max(initial=0) < 1 << 32 else counts


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the given spans, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Rows:
    """An array that grows at its end."""

    def __init__(self, *shape: int):
        self.data, self.size = np.empty((1 << 12, *shape), dtype=np.int64), 0

    def add(self, rows: np.ndarray) -> None:
        end = self.size + len(rows)
        if end > len(self.data):
            self.data = np.concatenate([self.data[:self.size], np.empty((end, *self.data.shape[1:]), dtype=np.int64)])
        self.data[self.size:end] = rows
        self.size = end


class Aligner:
    """Aligns texts under a byte-level vocabulary (A) and a piece vocabulary (B), word by word.

    A word is what lies between single spaces; neither vocabulary has a token
    that reaches over its start. New words are aligned together and remembered:
    ``words[word]`` is a word's place in ``numbers`` (A tokens, B tokens, groups,
    links, first and number of its rows in ``links``) and in ``spelled`` (its
    groups as text). ``links`` holds pairs (A * size of B + B) and how often each
    is linked. A word whose B tokens do not spell it has no groups.
    """

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        given = json.loads(byte_vocabulary)["model"]
        value = {letter: byte for byte, letter in enumerate(_byte_letters())}
        special = {t["content"] for t in json.loads(byte_vocabulary)["added_tokens"]}
        ranks = {bytes(value[x] for x in token): number for token, number in given["vocab"].items() if token not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in given["merges"]]
        numbers = [given["vocab"][m] for m in merged]
        if numbers != sorted(numbers):
            raise ValueError("the byte-level vocabulary must number its tokens in the order of their merges")
        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.size = len(pieces)
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.first_size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.first_size[list(ranks.values())] = [len(token) for token in ranks]
        self.second_size = np.array([len(x) for x in self.second_bytes])
        # a token's number and what follows it: a token of its side, the other side or group, the next word
        self.written = [f"{i}{end}" for count, ends in ((len(self.first_size), ",|"), (self.size, ",;\n")) for end in ends for i in range(count)]
        self.apart = not any(re.search("[^▁]▁", p) for p in pieces)
        self.cut = re.compile(r"(?<=\S) ").split
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.spelled: list[str] = []
        self.numbers, self.links = Rows(6), Rows(2)

    def _learn(self, words: list[str]) -> None:
        """Align words that may follow each other in one text, and remember them."""
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        text = " " + " ".join(words)
        a = self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)  # byte-level tokens always spell the text
        found = [b if word else [self.second.piece_to_id("▁")] for word, b in zip(words, self.second.encode(words, num_threads=1))]
        b = np.fromiter(chain.from_iterable(found), dtype=np.int64)
        sizes = np.array([len(word.encode()) + 1 for word in words])
        of_a = np.searchsorted(np.cumsum(sizes), np.cumsum(self.first_size[a]))
        of_b = np.repeat(np.arange(len(words)), [len(x) for x in found])
        if b"".join(map(self.second_bytes.__getitem__, b.tolist())) != text.encode() or (np.bincount(of_b, self.second_size[b], len(words)) != sizes).any():
            good = np.array([b"".join(map(self.second_bytes.__getitem__, x)) == b" " + word.encode() for word, x in zip(words, found)])
            a, of_a, b, of_b, sizes = a[good[of_a]], of_a[good[of_a]], b[good[of_b]], of_b[good[of_b]], sizes * good

        end_a, end_b = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        many_a, many_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        after_a, after_b = np.cumsum(many_a), np.cumsum(many_b)
        from_a, from_b, linked = after_a - many_a, after_b - many_b, many_a * many_b
        of_group = of_a[from_a]

        small = np.flatnonzero(linked <= LARGE_GROUP)
        at, each = _spans(np.zeros(len(small), dtype=np.int64), linked[small]), np.repeat(small, linked[small])
        pairs = a[from_a[each] + at // many_b[each]] * self.size + b[from_b[each] + at % many_b[each]]
        links, owner = np.column_stack([pairs, np.ones_like(pairs)]), of_group[each]
        for g in np.flatnonzero(linked > LARGE_GROUP).tolist():
            right = Counter(b[from_b[g]:after_b[g]].tolist()).items()
            counted = [(x * self.size + y, times * more) for x, times in Counter(a[from_a[g]:after_a[g]].tolist()).items() for y, more in right]
            links, owner = np.concatenate([links, counted]), np.append(owner, np.full(len(counted), of_group[g]))
        number = np.bincount(owner, minlength=len(words))
        count = lambda of, weights=None: np.bincount(of, weights, len(words)).astype(np.int64)
        self.numbers.add(np.column_stack([count(of_a), count(of_b), count(of_group), count(of_group, linked),
                                          self.links.size + np.cumsum(number) - number, number]))
        self.links.add(links[np.argsort(owner, kind="stable")])

        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + from_b[group_a]] = a + len(self.first_size) * (np.arange(1, len(a) + 1) == after_a[group_a])
        last = (np.arange(1, len(b) + 1) == after_b[group_b]).astype(np.int64)
        last[np.flatnonzero(np.append(of_b[1:] != of_b[:-1], True)[:len(b)])] = 2
        order[np.arange(len(b)) + after_a[group_b]] = b + 2 * len(self.first_size) + self.size * last
        spelled = iter("".join(map(self.written.__getitem__, order.tolist())).split("\n"))
        self.spelled += [next(spelled) if size else "" for size in sizes.tolist()]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its ``COUNTS`` and the hash of its groups; for all texts their distinct pairs: text, pair, times linked.

        A text that is empty or not spelled by its tokens has zeros, an empty hash and no pairs.
        """
        if len(self.words) > KNOWN_WORDS or self.links.size > KNOWN_LINKS:
            self._forget()
        parts = [text.split(" ") if self.apart and "  " not in text else self.cut(text) if self.apart else [text] for text in texts]
        new = [word for word in set(chain.from_iterable(parts)) if word not in self.words]
        alone = [word for word in new if not self.apart or word[-1:] in ("", " ")]  # the end of a text
        if len(alone) < len(new):
            self._learn([word for word in new if self.apart and word[-1:] not in ("", " ")])
        for word in alone:
            self._learn([word])

        sizes = np.array([len(x) for x in parts])
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(parts)), dtype=np.int64, count=sizes.sum())
        numbers, starts = self.numbers.data[words], np.cumsum(sizes) - sizes
        good = (np.minimum.reduceat(numbers[:, 2], starts) > 0) & np.array([text != "" for text in texts])
        counts = np.add.reduceat(numbers[:, :4], starts) * good[:, None]
        digests = [hashlib.sha256(";".join(map(self.spelled.__getitem__, words[start:start + size].tolist())).encode()).hexdigest() if fine else ""
                   for start, size, fine in zip(starts.tolist(), sizes.tolist(), good.tolist())]

        kept = np.repeat(good, sizes)
        first, number = numbers[kept, 4], numbers[kept, 5]
        pairs, times = self.links.data[_spans(first, number)].T
        keys = np.repeat(np.repeat(np.arange(len(texts)), sizes)[kept], number) * (len(self.first_size) * self.size) + pairs
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        owner, pairs = np.divmod(keys[new], len(self.first_size) * self.size)
        return counts, digests, owner, pairs, np.add.reduceat(times[order], new) if len(new) else times


_ALIGNERS: dict[int, Aligner] = {}


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """The 50k byte-level and 32k piece vocabularies in ``folder``, else in the folder that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _packed(values: np.ndarray) -> bytes:
    """Numbers above 0 in as few bytes as the largest needs, which the first byte tells."""
    kind = np.min_scalar_type(values.max(initial=0))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _unpacked(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=f"u{x[0]}", offset=1) for x in column.to_pylist()]


def _slices(aligned: DataFrame, size: int) -> list[PairTable]:
    """Tables of all linked pairs with the number of documents that hold them, in bounded slices by first token."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            found, docs = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(docs.astype(np.int64))], names=["pair", "docs"])

        held, number = [], 0
        for batch in batches:
            for found in _unpacked(batch.column("pairs")):
                held.append(found)
                number += len(found)
                if number > PAIRS_AT_ONCE:
                    yield counted(held)
                    held, number = [], 0
        if held:
            yield counted(held)

    found = saved(aligned.select("pairs").mapInArrow(pairs, "pair long, docs long"))
    distinct = saved(found.select("pair").distinct())
    number, rows = distinct.count(), found.count()
    parts = max(1, -(-number // SLICE_PAIRS))
    leaves = max(1, min(found.rdd.getNumPartitions(), rows // max(1, number)))
    part = F.pmod(F.xxhash64(F.floor(F.col("pair") / size)), F.lit(parts))
    tables = []
    for i in range(parts):
        table = PairTable(distinct.where(part == i).toArrow()["pair"].to_numpy())
        shared = aligned.sparkSession.sparkContext.broadcast(table)

        def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.keys), dtype=np.int64)
            for batch in batches:
                places, known = shared.value.find(batch.column("pair").to_numpy())
                np.add.at(total, places[known], batch.column("docs").to_numpy()[known])
            pieces = [total[at:at + PLACES].tobytes() for at in range(0, len(total), PLACES)]
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()] * len(pieces), pa.int32()),
                                              pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())],
                                             names=["leaf", "piece", "counts"])

        table.fill(_tree_sum(found.where(part == i).coalesce(leaves).mapInArrow(vector, "leaf int, piece int, counts binary"), leaves), size)
        shared.unpersist()
        tables.append(table)
    return tables


def _tree_sum(vectors: DataFrame, leaves: int) -> np.ndarray:
    """Sum of the leaves' vectors, a few at a time."""
    def added(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=np.int64) for x in rows["counts"])
        return pa.table({"leaf": rows["leaf"][:1], "piece": rows["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    while leaves > 1:
        leaves = -(-leaves // FAN_IN)
        vectors = (vectors.withColumn("leaf", F.floor(F.col("leaf") / FAN_IN).cast("int"))
                   .groupBy("leaf", "piece").applyInArrow(added, "leaf int, piece int, counts binary"))
    pieces = sorted((r.piece, bytes(r.counts)) for r in vectors.collect())
    return np.frombuffer(b"".join(counts for _, counts in pieces), dtype=np.int64)


def align_tokens(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str) -> DataFrame:
    """Alignment of every whole text under two vocabularies, weighed by how common its token pairs are.

    The paths name vocabulary files on the driver; their contents (2 MB) go to
    the executors. Texts start with one space in both. Returns ``doc_id``, the
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (linked occurrences),
    ``n_best`` (links whose pair is the most common one of its A token, ties
    included), ``count_sum`` (over links, the documents that hold the pair) and
    ``groups_sha256`` of the groups' token numbers, one row per row of ``docs``.
    A row with a null or empty text, or one that the tokens do not spell exactly,
    has zeros and an empty hash. Repeated rows count as documents of their own;
    other columns are ignored. The table of pairs is cut into slices of bounded
    size; with more than one, the documents' pairs are read once for each.
    """
    with open(byte_vocabulary_path, encoding="utf-8") as first, open(piece_model_path, "rb") as second:
        given = (first.read(), second.read())
    context, size = docs.sparkSession.sparkContext, sentencepiece.SentencePieceProcessor(model_proto=given[1]).get_piece_size()
    files = context.broadcast(given)

    def aligner() -> Aligner:
        key = hash(files.value)
        if key not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(*files.value)
        return _ALIGNERS[key]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner().align
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            cuts = np.flatnonzero(np.diff(ends // CHUNK, prepend=0)).tolist()
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                counts, digests, owner, pairs, times = align([x.decode() for x in part.column("text").to_pylist()])
                at = np.searchsorted(owner, np.arange(1, part.num_rows))
                packed = [pa.array(list(map(_packed, np.split(x, at))), pa.binary()) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T), pa.array(digests, pa.string()), *packed],
                                                 names=["doc_id", *COUNTS, "groups_sha256", "pairs", "times"])

    rows = saved(docs.select("doc_id", text_bytes()).mapInArrow(aligned, ALIGNED))
    tables = _slices(rows, size)
    rows = rows.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))

    def looked_up(table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = table.value
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    pairs, times = _unpacked(part.column("pairs")), _unpacked(part.column("times"))
                    owner = np.repeat(np.arange(len(pairs)), [len(x) for x in pairs])
                    places, known = found.find(np.concatenate(pairs).astype(np.int64))
                    owner, places, times = owner[known], places[known], np.concatenate(times).astype(np.int64)[known]
                    best, total = (part.column(c).to_numpy().copy() for c in ("n_best", "count_sum"))
                    np.add.at(best, owner, times * found.best[places])
                    np.add.at(total, owner, times * found.counts[places].astype(np.int64))
                    yield (part.set_column(part.schema.get_field_index("n_best"), "n_best", pa.array(best))
                           .set_column(part.schema.get_field_index("count_sum"), "count_sum", pa.array(total)))
        return run

    for i, table in enumerate(tables):
        rows = rows.mapInArrow(looked_up(context.broadcast(table)), rows.schema)
        rows = rows if i == len(tables) - 1 else saved(rows)
    return rows.select(*RESULT)
