"""Token counts by heap-driven byte-pair merging.

Only the count is wanted, so no token identifiers are made: a word of ``n``
bytes has ``n`` symbols at first and loses one with every merge.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import map_texts, text_bytes

KNOWN_WORDS = 1 << 20  # words whose counts a Python worker remembers
LONG_PIECE = 48  # characters from which text without a space is not remembered, as it hardly comes again


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairMerger(dict):
    """Token counts of words under a byte-pair vocabulary; a dict that computes what it lacks."""

    def __init__(self, merges: list, word_end: str):
        super().__init__()
        ids: dict[str, int] = {}
        number = lambda symbol: ids.setdefault(symbol, len(ids))
        letters = _byte_letters()
        self.inner = [number(x) for x in letters]
        self.last = [number(x + word_end) for x in letters]
        self.ranks: dict[int, int] = {}  # by left and right symbol in one number
        self.merged = []
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(number(left) << 32 | number(right), rank)
            self.merged.append(number(left + right))

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        count = self[word] = self.count(word.encode())
        return count

    def count(self, word: bytes) -> int:
        """Symbols left when no neighbouring pair can merge any more.

        ``after`` and ``before`` link the symbols that are left. The heap holds
        rank and place of pairs in one number; entries whose pair has changed
        meanwhile, as ``current`` tells, are skipped.
        """
        size, rank_of = len(word), self.ranks.get
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        current = [rank_of(left << 32 | right) for left, right in zip(symbols, symbols[1:])]
        heap = [rank << 32 | i for i, rank in enumerate(current) if rank is not None]
        if not heap:
            return size
        heapify(heap)
        current.append(None)
        after, before, left = list(range(1, size + 1)), list(range(-1, size - 1)), size
        while heap:
            entry = heappop(heap)
            at, rank = entry & 0xFFFFFFFF, entry >> 32
            if current[at] != rank:
                continue
            right = after[at]
            merged = symbols[at] = self.merged[rank]
            current[right] = None
            left -= 1
            follower = after[at] = after[right]
            if follower < size:
                before[follower] = at
                found = current[at] = rank_of(merged << 32 | symbols[follower])
                if found is not None:
                    heappush(heap, found << 32 | at)
            else:
                current[at] = None
            if (ahead := before[at]) >= 0:
                found = current[ahead] = rank_of(symbols[ahead] << 32 | merged)
                if found is not None:
                    heappush(heap, found << 32 | ahead)
        return left


class TokenCounter:
    """Counts the tokens of whole texts as a lower-casing, word-splitting vocabulary gives them."""

    def __init__(self, vocabulary: str):
        given = json.loads(vocabulary)
        steps = given["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")).findall
        self.words = PairMerger(given["model"]["merges"], given["model"]["end_of_word_suffix"] or "")
        self.pieces: dict[str, int] = {}
        special = [regex.escape(t["content"]) for t in given["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def piece(self, text: str) -> int:
        """Tokens of lower-cased text between two spaces, such as a word with its comma; no token reaches over a space."""
        total = sum(map(self.words.__getitem__, self.split(text)))
        if len(text) < LONG_PIECE:
            if len(self.pieces) >= KNOWN_WORDS:
                self.pieces.clear()
            self.pieces[text] = total
        return total

    def count(self, text: str) -> int:
        """Special strings inside the text count as one token each; white space counts nothing."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            if part.isascii():
                lowered = part.lower()
            else:  # capital sigma is lowered letter by letter, without a look at the word's end
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            pieces = lowered.split(" ")
            for piece, known in zip(pieces, map(self.pieces.get, pieces)):
                total += self.piece(piece) if known is None else known
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def vocabulary_file(folder: str | None = None) -> str:
    """The 49k word vocabulary in ``folder``, else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Token count of every whole text.

    ``vocabulary_path`` names a tokenizer file on the driver; its text is sent
    to the executors (about 2 MB). Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``, one row per row of ``docs``. Null texts
    count as empty: 0 bytes, 0 tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(row: dict) -> Iterator[tuple]:
        key = hash(vocabulary.value)
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(vocabulary.value)
        yield row["doc_id"], len(row["text"]), _COUNTERS[key].count(row["text"].decode())

    found = map_texts(docs.select("doc_id", text_bytes()), counted, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
