"""Personal data and secrets in texts: strict patterns plus a learned character tagger.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A
bidirectional LSTM with CRF transitions, trained on made-up examples, adds
secrets such as access tokens, which no pattern describes well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.char_tagger import CharTagger, fit, letter_ids
from riskloom.llm.common import text_bytes

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
WINDOW, MIDDLE = 128, 64  # a window decides on its middle characters
EDGE = (WINDOW - MIDDLE) // 2
WINDOWS_AT_ONCE = 2048

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a number is tried from its first digit only: later starts would read the same rest
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", re.S)  # what is learned has both letters and digits

Span = tuple[int, int, int]  # start, number of the kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each at sign; everything before it that may belong to a name does."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _small(part: str) -> bool:
    return len(part := part.lstrip("0")) < 4 and int(part or 0) <= 255


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four strict kinds, by start and then kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if MARKED.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(_small, m.group().split(".")))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := _digits(m.group())) <= 19 and _luhn(d)]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def made_up_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Invented texts with labelled spans; no part of them is real data.

    Numbers that are no personal data (dates, prices, versions) stand between
    them, and some texts are all capitals or have symbols after each word.
    """
    random = Random(seed)
    small, digits = "aeiounrstldmchgpbéñüó", "0123456789"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pick = lambda letters, low, high: "".join(random.choices(letters, k=random.randint(low, high)))
    number = lambda low, high: pick(digits, low, high)
    word = lambda: pick(small, 1, 9)

    def email() -> str:
        return f"{pick('abcdefghijklmnop._', 1, 8)}{number(0, 2)}@{pick('abcdefgmil', 3, 8)}{number(0, 1)}.{pick('abcdexmpl', 2, 7)}.com"

    def secret() -> str:
        return pick(*random.choices([("0123456789abcdef", 24, 64), (digits + capitals, 20, 40), (digits + capitals + capitals.lower() + "_-", 20, 64)],
                                    [6, 1.5, 2.5])[0])

    def piece() -> tuple[str, int | None, str, str]:
        """Text before the span, its kind (none for plain numbers), the span, text after."""
        kind = random.choice([None, None, None, *range(len(KINDS)), 2, 4, 4])
        if kind is None:
            return "", None, random.choice([number(1, 6), f"{number(1, 2)}.{number(1, 2)}.", f"20{number(2, 2)}-{number(2, 2)}-{number(2, 2)}",
                                            f"${number(1, 3)}.{number(2, 2)}", word() + number(1, 3)]), ""
        if kind == 4:
            quote = random.choice(['"', '"', '"', "'", ""])
            name = random.choice(["token", "token", "key", "secret", "password", "api_key", word()])
            return name + random.choice([" = ", " = ", "=", ": ", " "]) + quote, 4, secret(), quote
        return "", kind, [email, lambda: ".".join(str(random.randrange(256)) for _ in range(4)),
                          lambda: random.choice(["", "", " ", "-"]).join(number(4, 4) for _ in range(4)),
                          lambda: f"+{number(1, 2)} ({number(3, 3)}) {number(3, 3)}-{number(4, 4)}"][kind](), ""

    examples = []
    for _ in range(count):
        text, spans, ending = "", [], random.choice(["", "", "", "", "!!", "***", "$$$", " |"])
        while len(text) < 2 * WINDOW:
            text += "".join(f"{word()}{random.choice(['', '', '', '', '', ',', '.', chr(10)])}{ending} " for _ in range(random.randint(1, 9)))
            before, kind, span, after = piece()
            start = len(text) + len(before)
            text += f"{before}{span}{after}{ending}{random.choice([' ', ' ', '. ', ', '])}"
            if kind is not None:
                spans.append((start, kind, start + len(span)))
        cut = random.randrange(len(text) - WINDOW + 1)
        inside = [(max(0, s - cut), k, min(WINDOW, e - cut)) for s, k, e in spans if e > cut and s < cut + WINDOW]
        text = text[cut:cut + WINDOW]
        examples.append((text.upper() if random.random() < 0.12 else text, inside))
    return examples


@lru_cache(maxsize=2)
def trained_tagger(examples: int = 4000, seed: int = 7) -> CharTagger:
    """The tagger that finds secrets, trained on made-up examples. Tag 0 is plain text, 2k + 1 begins kind k, 2k + 2 goes on."""
    given = made_up_examples(examples, seed)
    tags = np.zeros((len(given), WINDOW), dtype=np.int64)
    for row, (_, spans) in zip(tags, given):
        for start, kind, end in spans:
            row[start:end] = 2 * kind + 2
            row[start] = 2 * kind + 1
    return fit(np.stack([letter_ids(text) for text, _ in given]), tags, 2 * len(KINDS) + 1)


def _marked_windows(text: str) -> list[int]:
    """Numbers of the middles to decide on: those with a digit or at sign in their window.

    Every kind that the tagger knows holds such a character.
    """
    wanted, found = set(), MARKED.search(text)
    while found:
        middle = found.start() // MIDDLE
        wanted.update(range(max(0, middle - 1), middle + 2))
        found = MARKED.search(text, (middle + 1) * MIDDLE)
    return sorted(w for w in wanted if w * MIDDLE < len(text))


def tagged_spans(texts: list[str], tagger: CharTagger, kinds: tuple[str, ...]) -> list[list[Span]]:
    """Spans of ``kinds`` in each text.

    Overlapping windows are decoded; each character takes its tag from the
    window that has it in the middle, and spans are read from the joined tags.
    """
    places, windows, spans = [], [], [[] for _ in texts]

    def decide() -> None:
        if not places:
            return
        tags = tagger.decode(np.stack(windows))[:, EDGE:EDGE + MIDDLE]
        for (which, middle), row in zip(places, tags):
            for at in np.flatnonzero(row):
                kind, position = (row[at] - 1) // 2, middle * MIDDLE + int(at)
                if position >= len(texts[which]) or KINDS[kind] not in kinds:
                    continue
                own = spans[which]
                if own and own[-1][2] == position and own[-1][1] == kind and row[at] % 2 == 0:
                    own[-1] = (own[-1][0], int(kind), position + 1)
                else:
                    own.append((position, int(kind), position + 1))
        places.clear()
        windows.clear()

    for which, text in enumerate(texts):
        for middle in _marked_windows(text):
            start = middle * MIDDLE - EDGE
            piece = text[max(0, start):start + WINDOW]
            padded = np.full(WINDOW, 32, dtype=np.uint8)
            padded[max(0, -start):max(0, -start) + len(piece)] = letter_ids(piece)
            places.append((which, middle))
            windows.append(padded)
            if len(places) >= WINDOWS_AT_ONCE:
                decide()
    decide()
    return spans


def find_personal_data(docs: DataFrame, added: tuple[str, ...] = ("secret",), least_length: int = 12) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (start, kind, end, learned) by start and kind; positions count code points,
    the end is exclusive. Pattern spans always stay; tagger spans of the
    ``added`` kinds join them where they overlap none and have at least
    ``least_length`` characters. Null texts count as empty and have no spans.
    """
    tagger = trained_tagger()
    kind = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("learned", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            texts = [t.as_py().decode() for t in given["text"]]
            rows = []
            for text, learned in zip(texts, tagged_spans(texts, tagger, added)):
                fixed = pattern_spans(text)
                new = [s for s in learned if s[2] - s[0] >= least_length and MIXED.search(text[s[0]:s[2]])
                       and not any(s[0] < f[2] and f[0] < s[2] for f in fixed)]
                rows.append([{"start": s, "kind": KINDS[k], "end": e, "learned": own}
                             for s, k, e, own in sorted([(*f, False) for f in fixed] + [(*n, True) for n in new])])
            yield pa.RecordBatch.from_arrays([given["doc_id"], pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])

    return docs.select("doc_id", text_bytes()).mapInArrow(
        run, "doc_id long, spans array<struct<start: long, kind: string, end: long, learned: boolean>>")
