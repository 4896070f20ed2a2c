"""Aligned tokens against the libraries and plain counting."""

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from riskloom.llm import token_alignment
from riskloom.llm.token_alignment import PerfectHash, align_tokens, vocabulary_files
from riskloom.llm.token_counts import _byte_letters
from tests.llm.conftest import prose


def plain_alignment(texts):
    """The whole result by brute force: whole texts in the libraries, every link in a list."""
    first_file, second_file = vocabulary_files()
    first = Tokenizer.from_file(first_file)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=second_file)
    value = {letter: byte for byte, letter in enumerate(_byte_letters())}
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spell_a = [bytes(value[x] for x in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(second.id_to_piece, b)]
        if not text or not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in spell_a]), np.cumsum([len(x) for x in spell_b])
        cuts = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
        groups = [([], []) for _ in cuts]
        for side, tokens, ends in ((0, a, ends_a), (1, b, ends_b)):
            for token, group in zip(tokens, np.searchsorted(cuts, ends)):
                groups[group][side].append(token)
        links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        rows.append((len(a), len(b), groups, links))
    top = Counter()
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    spelled = lambda groups: ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
    return [(a, b, len(groups), len(links), sum(counts[p] == top[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(spelled(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in rows]


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    places = PerfectHash(keys).places(keys)
    assert np.array_equal(np.sort(places), np.arange(len(keys)))
    assert len(PerfectHash(keys[:0]).places(keys[:5])) == 5


def test_alignment_equals_brute_force(spark, odd_docs, monkeypatch):
    odd = ["two  spaces   and\ttabs \n\n  lines ", " starts with one", "ends \n", "it's <|endoftext|> and <s> </s> <unk> here", "▁ low line", "ﬁne Ａ é",
           "\x00 zero", "   ", "\n", "don't 12345 67 !!! ...", " no break 　 wide"]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(1000 + i, t) for i, t in enumerate(odd)]
    wanted = {i: w for (i, _), w in zip(rows, plain_alignment([t for _, t in rows]))}
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_best int").repartition(5)
    for slices in (1 << 22, 2500):  # one table of pairs, and several
        monkeypatch.setattr(token_alignment, "SLICE_PAIRS", slices)
        found = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *vocabulary_files()).collect()}
        assert found == wanted


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *vocabulary_files()).collect() == []


def test_new_words_of_many_texts_are_read_together():
    """Each call of a tokenizer costs more than a word; words seen before need none."""
    first_file, second_file = vocabulary_files()
    with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
        aligner = token_alignment.Aligner(first.read(), second.read())
    calls, library = [], aligner.second

    class Counted:
        piece_to_id = library.piece_to_id

        @staticmethod
        def encode(words, **options):
            calls.append(len(words))
            return library.encode(words, **options)

    aligner.second = Counted
    texts = [f"{prose(i, 30)} number{i}" for i in range(200)]
    once, again = aligner.align(texts), aligner.align(texts)
    assert calls == [len({w for t in texts for w in t.split(" ")})]
    assert all(np.array_equal(x, y) for x, y in zip(once, again))
