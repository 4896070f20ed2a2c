"""Passages found through the index against a plain search."""

import random
import re

from riskloom.llm import passage_index
from riskloom.llm.passage_index import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window, reach):
    """Every window at every place, word by word."""
    windows = [(item or "", w[i:i + window]) for item, w in ((i, words(t)) for i, t in items) for i in range(max(0, len(w) - window) + 1 if w else 0)]
    for doc, text in docs:
        have, hit, exact, near = words(text), set(), set(), set()
        for item, wanted in windows:
            for start in range(len(have)):
                if have[start:start + len(wanted)] == wanted:
                    hit.update(range(start, start + len(wanted)))
                    exact.add(item)
                if set(wanted) <= set(have[start:start + reach]):
                    near.add(item)
        yield doc, (len(have), len(hit), sorted(exact), sorted(near))


def test_passages_equal_a_plain_search(spark, monkeypatch):
    chance = random.Random(3)
    some = lambda n, letters="abcdefgh": " ".join(chance.choice(letters) for _ in range(n))
    passage = "The quick-brown Fox, 12 times: über die Brücke ging der Hund"
    items = [("b", passage), ("a", some(14)), ("a", some(5)), (None, some(6, "ij")), ("empty", " . "), ("none", None), ("one", "Solo"), ("c", some(40))]
    docs = [(i, some(chance.randint(0, 60))) for i in range(60)]
    docs += [(100, f"x {passage.upper().replace('Ü', 'ü')} y SOLO"), (101, " ".join(reversed(words(passage)))), (102, None), (103, ""), (104, items[7][1] * 2),
             (104, "solo solo"), (105, items[3][1]), (106, passage[:-5])]
    wanted = sorted(map(repr, plain(docs, items, 6, 9)))
    given = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string").repartition(3)
    test = spark.createDataFrame(items, "item_id string, text string")
    for block, segment, piece in ((1 << 20, 1 << 20, 1 << 14), (30, 200, 7)):  # all at once, and in many small parts
        monkeypatch.setattr(passage_index, "BLOCK_WORDS", block)
        monkeypatch.setattr(passage_index, "SEGMENT_WORDS", segment)
        monkeypatch.setattr(passage_index, "PIECE_WORDS", piece)
        found = find_passages(given, test, window=6, reach=9).collect()
        assert sorted(repr((r.doc_id, (r.n_words, r.n_hit, r["items"], r.near_items))) for r in found) == wanted


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert find_passages(docs, items).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in find_passages(some, items).collect()] == [(1, 2, 0, [], [])]
    assert find_passages(docs, some.withColumnRenamed("doc_id", "item_id")).collect() == []
