"""Fingerprints, exact and near duplicates, and repeated lines against brute-force versions."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, fingerprints, line_dedup, near_dedup
from riskloom.llm.components import connected_components
from tests.llm.conftest import prose


def lowered(text):
    return (text or "").encode().lower()


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.mark.parametrize("bits", [62, 0])
def test_exact_groups_equal_brute_force(odd_docs, bits):
    """Without fingerprint bits, all texts of one length clash and must be told apart."""
    odd_docs = odd_docs.union(odd_docs.where("text = 'word'").selectExpr("900 + doc_id", "'wore'", "lang", "source", "n_chars", "score"))
    texts = {r.doc_id: lowered(r.text) for r in odd_docs.collect()}
    expected = []
    for doc_id, text in texts.items():
        group = [d for d, t in texts.items() if t == text]
        expected.append((doc_id, max(group), len(group), doc_id == max(group), hashlib.sha256(text).hexdigest()))
    found = exact_dedup.find_exact_duplicates(odd_docs, bits)
    assert rows_of(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected)


def test_parts_combine_to_the_whole():
    text = b"ab" * 100
    assert exact_dedup.text_hash(text) != exact_dedup.text_hash(b"ba" * 100)
    cut = 37
    whole = exact_dedup.combine(exact_dedup.chunk_hash(text[:cut]), exact_dedup.chunk_hash(text[cut:]), len(text) - cut)
    assert whole == exact_dedup.chunk_hash(text)


def test_chunks_of_a_long_text_combine():
    text = random.Random(5).randbytes(3 * exact_dedup.CHUNK + 11)
    slow = [0, 0]
    for byte in text:
        slow = [(h * b + byte + 1) % exact_dedup.PRIME for h, b in zip(slow, exact_dedup.BASES)]
    assert exact_dedup.text_hash(text) == slow[0] << 31 | slow[1]


def test_operators_accept_an_empty_table(odd_docs):
    nothing = odd_docs.where("doc_id is null")
    assert exact_dedup.find_exact_duplicates(nothing).count() == 0
    assert near_dedup.group_near_duplicates(nothing).count() == 0
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert fingerprints.with_next(fingerprints.fingerprint_documents(nothing), "doc_id", ["text"]).count() == 0


def plain_simhash(text):
    words = text.split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(odd_docs):
    prints = {r.doc_id: plain_simhash(lowered(r.text)) for r in odd_docs.collect()}
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    found = near_dedup.group_near_duplicates(odd_docs)
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == sorted((d, f"{p:016x}", group[d]) for d, p in prints.items())


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 7])
def test_similar_fingerprints_find_every_pair(spark, bits):
    chosen = random.Random(bits)
    values = {0, (1 << 64) - 1, 1 << 63}
    while len(values) < 300:
        value = chosen.choice(sorted(values)) if chosen.random() < 0.8 else chosen.getrandbits(64)
        for _ in range(chosen.randint(0, bits + 2)):
            value ^= 1 << chosen.randrange(64)
        values.add(value)
    values = sorted(values)
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    found = near_dedup.similar_fingerprints(spark.createDataFrame(signed, "print long, first long"), bits)
    expected = {(i, j) for i, a in enumerate(values) for j in range(i) if (a ^ values[j]).bit_count() <= bits}
    assert {tuple(sorted(r, reverse=True)) for r in found.collect()} == expected


def test_components_of_a_chain_a_ring_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(500, 200 + i) for i in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(61)} == {0} and {found[100 + i] for i in range(9)} == {100}
    assert {found[200 + i] for i in range(40)} == {200} and found[500] == 200


def plain_winnow(text, k=4, window=16):
    words = [w[i:i + 16] for w in (text or "").lower().split() for i in range(0, len(w), 16)]
    hashed = [xxhash.xxh64_intdigest(w, 42) for w in words]
    hashed = [(h - (1 << 64) if h >> 63 else h) % fingerprints.PRIME for h in hashed] + [0] * (k - 1)
    grams = [sum(h * fingerprints.BASE ** (k - 1 - j) for j, h in enumerate(hashed[i:i + k])) % fingerprints.PRIME for i in range(len(words))]
    chosen = []
    for i in range(max(1, len(grams) - window + 1) if grams else 0):
        least = min(grams[i:i + window])
        at = max(j for j in range(i, min(len(grams), i + window)) if grams[j] == least)
        if (least, at) not in chosen[-1:]:
            chosen.append((least, at))
    return chosen


@pytest.mark.parametrize("k, window", [(4, 16), (2, 4)])
def test_winnowing_selects_the_rightmost_minimum(odd_docs, k, window):
    docs = odd_docs.where("length(text) < 5000 or text is null")
    found = fingerprints.fingerprint_documents(docs, k, window).select(
        "text", fingerprints.hashes(F.col("fingerprint")).alias("h"), fingerprints.positions(F.col("fingerprint")).alias("p"))
    for row in found.collect():
        assert list(zip(row.h, row.p)) == plain_winnow(row.text, k, window)


def test_short_texts_with_a_common_half_are_alike(spark):
    rows = [(prose(i, 7) + " " + prose(100 + i, 7), prose(i, 7) + " " + prose(200 + i, 7)) for i in range(40)]
    own, edited = (fingerprints.hashes(fingerprints.winnow(F.col(c))) for c in ("own", "edited"))
    found = spark.createDataFrame(rows, "own string, edited string").select(fingerprints.likeness(own, edited).alias("alike")).collect()
    assert all(r.alike > 0 for r in found)


def test_next_document_follows_by_id_and_wraps(spark):
    ids = sorted({random.Random(9).randrange(-10**6, 10**12) for _ in range(50)} | set(range(700)))
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.next.text for r in fingerprints.with_next(docs, "doc_id", ["text"]).collect()}
    assert found == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_blocks_hold_few_rows_however_ids_are_spread(spark):
    ids = [*range(3000), *range(10**9, 10**9 + 3000), 10**15]
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    sizes = [r["count"] for r in docs.groupBy(fingerprints.blocks(docs, "doc_id").alias("block")).count().collect()]
    assert max(sizes) < 200
    found = {r.doc_id: r.next.doc_id for r in fingerprints.with_next(docs, "doc_id", ["doc_id"]).collect()}
    assert found == dict(zip(ids, ids[1:] + ids[:1]))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[-1] + 1))
    return row[-1]


def changed(chosen, text):
    letters = list(text)
    for _ in range(chosen.randint(0, 4)):
        at = chosen.randrange(len(letters) + 1)
        letters[at:at + chosen.randint(0, 1)] = chosen.choice(["", "a", "b", "ñ"])
    return "".join(letters)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_band_and_segments_lose_no_pair(limit):
    chosen = random.Random(limit)
    for _ in range(3000):
        a = "".join(chosen.choice("abñ") for _ in range(chosen.randint(4, 12)))
        b = changed(chosen, a)
        near = edits(a, b) <= limit
        assert line_dedup.within_edits(a, b, limit) == near
        if near and min(len(a), len(b)) > limit:
            short, long = sorted((a, b), key=len)
            assert set(line_dedup.stored_segments(short, limit)) & set(line_dedup.asked_segments(long, limit))


@pytest.mark.parametrize("limit", [1, 2])
def test_repeated_lines_equal_brute_force(spark, limit):
    chosen = random.Random(limit)
    pool = ["".join(chosen.choice("abcdefgh ") for _ in range(34)) for _ in range(12)] + ["short", ""]
    docs = {d: "\n".join(changed(chosen, line) if chosen.random() < 0.3 and line else line for line in chosen.choices(pool, k=6)) for d in range(40)}
    docs[40] = None
    first = {}
    for d, text in docs.items():
        for line in (text or "").split("\n"):
            if len(line) >= 30:
                first.setdefault(line, d)
    rank = {line: (d, line_dedup.line_key(line)) for line, d in first.items()}
    late = {a for a in rank for b in rank if rank[b] < rank[a] and edits(a, b) <= limit}
    expected, seen = {}, set()
    for d, text in docs.items():
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 30 or line not in seen and line not in late:
                kept.append(line)
            if len(line) >= 30:
                seen.add(line)
        expected[d] = None if text is None else "\n".join(kept)
    rows = [(d, text, d) for d, text in docs.items()]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, dropped_lines int"), max_edits=limit)
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_line_dedup_keeps_odd_rows(odd_docs):
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(odd_docs).collect()}
    given = {r.doc_id: r for r in odd_docs.collect()}
    assert found.keys() == given.keys()
    assert all(found[d].text == given[d].text for d in given if found[d].dropped_lines == 0)
    assert all(found[d].score == given[d].score for d in given)


def test_a_replaced_word_in_a_long_line_counts_as_the_same_line(spark):
    chosen = random.Random(4)
    for _ in range(1500):
        a = "".join(chosen.choice("abcdefgh ") for _ in range(chosen.choice([30, 45, 99, 100, 128, 260, 515])))
        b = changed(chosen, changed(chosen, a))
        short, long = sorted((a, b), key=len)
        if line_dedup.within_edits(short, long, line_dedup.allowed_edits(len(short))):
            assert line_dedup.stored_segments(short, None) & line_dedup.asked_segments(long, None)
    line = prose(11, 20) + " garden " + prose(12, 5)
    rows = [(1, line), (2, line.replace(" garden ", " valley ") + "\nits own words"), (3, prose(13, 26))]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: line, 2: "its own words", 3: rows[2][1]}


def test_short_lines_go_when_they_repeat_exactly(spark):
    rows = [(1, "All rights reserved.\nThe end"), (2, "Own text\nAll rights reserved.\nThe end"), (3, "All rights reserved!")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "Own text\nThe end", 3: rows[2][1]}


def test_a_line_is_filed_under_few_segments():
    """The segments are what is shuffled: a long line needs nine, and not many more for those that may have moved."""
    lines = [prose(i, 12 + i % 60) for i in range(400)]
    number, own, _ = line_dedup.line_segments(lines, None)
    assert own.sum() <= 9 * len(lines) and len(number) < 25 * len(lines)


def test_segments_are_packed_and_still_meet():
    """Twelve bytes a segment leave a task; lines meet as if every segment had its own row."""
    lines = [prose(i, 20) for i in range(150)]
    lines += [line.replace(line.split()[5], "lamp", 1) for line in lines[:60]]
    number, own, segment = line_dedup.line_segments(lines, None)
    names = np.array([line_dedup.line_number(line_dedup.line_key(x), x) for x in lines])
    packed = line_dedup.packed_segments(segment, names[number] | own * line_dedup.OWN).to_pydict()
    assert sum(map(len, packed["rows"])) == 12 * len(segment)
    found = {pair for rows in packed["rows"] for a, b in line_dedup.paired_lines(np.frombuffer(rows, line_dedup.FILED), 8) for pair in zip(a.tolist(), b.tolist())}
    near = {tuple(sorted((int(names[i]), int(names[i + 150])))) for i in range(60) if line_dedup.within_edits(lines[i], lines[i + 150], 8)}
    assert len(near) > 30 and near <= found
