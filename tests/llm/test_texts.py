"""Token counts, personal data, page texts, quality, mixing and packing."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import packing, page_text, personal_data, quality, queries, source_mix, token_counts
from riskloom.llm.common import running_total, word_count
from tests.llm.conftest import prose

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary file in TOKENIZER_DIR")
def test_token_counts_equal_the_library(odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    found = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, VOCABULARY).collect()}
    assert {d: r.n_tokens for d, r in found.items()} == {d: len(library.encode(t, add_special_tokens=False)) for d, t in texts.items()}
    assert {d: r.n_bytes for d, r in found.items()} == {d: len(t.encode()) for d, t in texts.items()}
    counter = token_counts.TokenCounter(open(VOCABULARY, encoding="utf-8").read())
    chosen = random.Random(3)
    for _ in range(4000):
        text = "".join(chosen.choice(["aA'stΣσİß", "é́ \u0085\x1c​１²½中ÅÅﬁ", "\n\t!?😀", "0123"][chosen.randrange(4)]) for _ in range(chosen.randint(0, 14)))
        text += chosen.choice(["", "", "<|endoftext|>", "<|startoftext|>x"])
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), repr(text)


def plain_spans(text):
    """The four patterns as they read, without any care for speed."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(number):
        values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_pattern_spans_equal_the_plain_patterns():
    chosen = random.Random(4)
    for _ in range(30_000):
        text = "".join(chosen.choice("a@.0125+-( )%é\n") for _ in range(chosen.randint(0, 28)))
        assert personal_data.pattern_spans(text) == plain_spans(text), repr(text)
    assert personal_data.pattern_spans("1" * 200_000 + "." + "a" * 200_000 + "@") == []


def test_tagger_finds_held_out_secrets(spark):
    """All secrets here are made up for the test."""
    chosen = random.Random(8)
    rows, truth = [(-1, None, "x"), (0, "", "x")], {-1: [], 0: []}
    for d in range(1, 300):
        text, secret = prose(d, chosen.randint(3, 60)), "".join(chosen.choice("0123456789abcdef") for _ in range(40))
        at = text.index(" ") + 1
        inserted = f'token = "{secret}" ' if d % 3 else f"version {d}. "
        rows.append((d, text[:at] + inserted + text[at:], "x"))
        truth[d] = [(at + 9, at + 49)] if d % 3 else []
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in
             personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert found.keys() == truth.keys()
    assert sum(found[d] == truth[d] for d in truth) >= 0.97 * len(truth)


def test_windows_do_not_depend_on_the_batch():
    tagger = personal_data.trained_tagger()
    texts = [text + prose(i, 50) for i, (text, _) in enumerate(personal_data.made_up_examples(30, 5))]
    together = personal_data.tagged_spans(texts, tagger, personal_data.KINDS)
    assert together == [personal_data.tagged_spans([t], tagger, personal_data.KINDS)[0] for t in texts]


PAGE = ('<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>'
        '<div class="cookie-notice">We use cookies, a long text about cookies that goes on and on and on.</div>'
        '<div class="post post-%d"><h1>Title</h1><p>First  part,\n with <b>bold</b> &amp; more.<br>Same block<p>Second 1 < 2 part'
        '<script>var x = "<p>no</p>";</script><div class="ad">Buy</div></div><section id=comments><p>Nice text, reader says a lot here.</section>'
        '<footer>Foot</footer>')


def test_pages_are_read_along_the_path_of_their_host(spark):
    short = '<body><div class="post post-7"><p>Tiny</p></div><div class="links"><p>A longer piece of text that is not the article at all</p></div>'
    rows = [(i, "http://a.example/x", PAGE % i) for i in range(4)] + [
        (4, "https://A.example:80/y", short), (5, None, None), (6, "http://b.example", ""), (7, "http://b.example", "plain &eacute; text"), (8, "x", "<p>cut <b")]
    found = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = "Title\n\nFirst part, with bold & more. Same block\n\nSecond 1 < 2 part"
    assert all(found[i].text == expected for i in range(4))
    assert found[4].text == "Tiny" and found[5].text == "" and found[6].text == "" and found[7].text == "plain é text" and found[8].text == "cut"
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{queries.HELD_OUT} and quality is not null")
    found = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality", "predicted").toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.8


def test_quality_scores_odd_rows(odd_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for given in (labels, labels.where("false")):
        found = quality.score_quality(odd_docs, quality.fit_quality(odd_docs, given)).collect()
        assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)


def test_flat_trees_learn_a_rule():
    rows = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 3] > 0)).astype(float)
    model = quality.grow(rows[:3000], labels[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cap at three times the size, share the rest again."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = dict(zip(names, itertools.cycle(weights)))
    capped, total = {}, sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in capped]
        left = total - sum(capped.values())
        target = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        above = {n: 3 * sizes[n] for n in open_ if target[n] > 3 * sizes[n]}
        if not above:
            return capped | target
        capped |= above


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_its_targets(spark, seed):
    chosen = random.Random(seed)
    rows = [(i, chosen.choice([None, "a", "b", "c", "d", "é"][seed:] + ["hot"] * 5), chosen.choice([0, 1, 5, 300, 2000])) for i in range(400)]
    rows.append((400, "tiny", 3))
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    expected, mixed = plain_targets(sizes), source_mix.mix_sources(docs).collect()
    taken = {}
    for r in mixed:
        taken.setdefault(r.doc_id, [0, r.target])[0] += r.words
    assert taken.keys() == {r[0] for r in rows}
    for source, target in expected.items():
        own = [r for r in rows if r[1] == source]
        assert sum(taken[d][0] for d, _, _ in own) == pytest.approx(target, abs=1)
        assert all(taken[d][1] == pytest.approx(target) for d, _, _ in own)
    assert all(taken[d][0] <= 3 * size for d, _, size in rows)
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    # every stretch of the mix has the shares of the whole
    slots = sorted({(r.slot, [x for x in rows if x[0] == r.doc_id][0][1]) for r in mixed if r.slot is not None}, key=str)
    half = [s for n, s in slots if n < len(slots) / 2]
    assert abs(half.count("hot") / len(half) - expected["hot"] / sum(expected.values())) < 0.05


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, source string, size long")
    assert sorted((r.doc_id, r.words) for r in source_mix.mix_sources(docs).collect()) == [(1, 0), (2, 0)]
    assert source_mix.mix_sources(docs.where("false")).count() == 0


def test_word_count(odd_docs):
    for row in odd_docs.select("text", word_count(F.col("text")).alias("n")).collect():
        assert row.n == len((row.text or "").encode().split())


def test_running_total_with_null_groups_and_ties(spark):
    rows = [(g, i % 7, i) for i, g in enumerate([None, "a", "b", "a"] * 30)]
    df = spark.createDataFrame(rows, "g string, k int, v long")
    found = running_total(df, ["g"], F.floor(F.col("k") / 3), ["k", "v"], "v", "before").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.before == sum(v for g, k, v in rows if g == r.g and (k, v) < (r.k, r.v))


def test_boundaries_need_the_least_padding():
    chosen = random.Random(2)
    for _ in range(60):
        lengths = sorted(chosen.sample(range(1, 60), chosen.randint(1, 9)))
        counts, buckets = [chosen.randint(1, 20) for _ in lengths], chosen.randint(1, 4)
        padding = lambda bounds: sum(c * (min(b for b in bounds if b >= x) - x) for x, c in zip(lengths, counts))
        best = min(padding((*inner, lengths[-1])) for inner in itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1))
        bounds = packing.best_boundaries(lengths, counts, buckets)
        assert len(bounds) <= buckets and padding(bounds) == best


def test_batches_keep_every_token_and_their_budget(spark):
    chosen = random.Random(6)
    rows = [(i, chosen.choice([None, 0, 1, 40, 41, 90, 500, 5000])) for i in range(600)] + [(7, 40), (7, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, length long")
    found = packing.pack_by_length(docs, max_length=512, buckets=4, batch_tokens=2048).toPandas()
    assert found.length.sum() == sum(n or 0 for _, n in rows) and set(found.doc_id) == {d for d, _ in rows}
    assert (found.length <= found.bucket_length).all() and found.bucket_length.nunique() <= 4
    sizes = found.groupby(["bucket_length", "batch"]).place.agg(["count", "max"])
    assert (sizes["count"] == sizes["max"] + 1).all() and (sizes["count"] * sizes.index.get_level_values(0) <= 2048).all()
    full = sizes["count"].groupby(level=0).apply(lambda s: (s.sort_index(level=1).iloc[:-1] == s.max()).all())
    assert full.all()
    assert packing.pack_by_length(docs.where("false")).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary file in TOKENIZER_DIR")
def test_documents_are_packed_and_cut_in_tokens(spark, tmp_path):
    texts = ["two words", "漢字" * 5000, prose(1, 4000), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    counter = token_counts.TokenCounter(open(VOCABULARY, encoding="utf-8").read())
    sizes = {d: counter.count(text or "") for d, text in enumerate(texts)}
    found = queries.packed_documents(spark, str(tmp_path)).toPandas()
    assert found.groupby("doc_id").length.sum().to_dict() == sizes
    assert found.length.max() == 4096 < sizes[1] and (found.start == found.piece * 4096).all()


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary file in TOKENIZER_DIR")
def test_known_words_are_not_taken_apart_again():
    counter = token_counts.TokenCounter(open(VOCABULARY, encoding="utf-8").read())
    text = "It's a lamp, isn't it?  " * 3 + prose(5, 40)
    count, counter.split = counter.count(text), None
    assert counter.count(text) == counter.count(text + " ") == count > 0


def test_names_with_a_listed_word_do_not_drop_the_article():
    text = "A long paragraph that tells the whole story of the lamp."
    kept = lambda html: [x[1] for x in page_text.text_blocks(html)]
    assert kept(f'<div class="layout has-sidebar"><p>{text}</div><div class="site-footer">Foot</div>') == [text]
    assert kept(f'<article><p>{text}<section id="social-impact">More</section><div class="share-buttons">Share</div></article>') == [text, "More"]
    assert kept(f'<div class="sidebar"><main><p>{text}</main></div><div class="ad">{text * 2}</div><p>{text * 2}') == [text, text * 2]
    assert kept(f'<form id="page"><p>{text}</form><div class="comments">Nice</div>') == [text]
    assert kept(f'<div class="widget"><article><p>{text}</article></div><aside><article>Teaser</article></aside>') == [text]


def test_title_lead_and_paragraphs_stay_beside_the_longest_part():
    long, lead = prose(1, 80), prose(2, 12)
    read = lambda html: page_text.text_along(list(page_text.text_blocks(html)), None).split("\n\n")
    assert read(f"<article><h1>Title</h1><p>{lead}</p><div class=body><p>{long}</div></article>") == ["Title", lead, long]
    assert read(f"<main><article><p>{lead}<ul><li>{long}<li>{long}</ul></article><p>{lead}</main>") == [lead, long, long]
    links = f"<div class=more><a href=/>{lead}</a></div>"
    assert read(f"<div class=text><h1>Title</h1><p>{lead}</p><div class=body><p>{long}</div></div>{links}") == ["Title", lead, long]


@pytest.mark.parametrize("around", ['<section class="comments">{}</section>', '<div class="cookie-notice">{}</div>', "<aside>{}</aside>", "<form>{}</form>",
                                    '<section id="comments"><article>{}</article></section>'])
def test_what_surrounds_a_short_article_stays_out(around):
    # a page made up for the test, whose surroundings are longer than its story
    rest = around.format("".join(f"<p>{prose(i, 40)}</p>" for i in range(5)))
    page = f"<html><body><article><h1>Title</h1><p>{prose(9, 30)}</p></article>{rest}</body></html>"
    assert [text for _, text, _ in page_text.text_blocks(page)] == ["Title", prose(9, 30)]
