"""Operators that read texts: against the public tokenizer, hand-built cases and held-out accuracy."""

import os
import random

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualis.llm import decontamination, html_text, jobs, language_id, pii, token_counts, url_filter
from qualis.llm.url_filter import Rule
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in token_counts.count_tokens(docs, TOKENIZER).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 1024)
    counter = token_counts.PieceCounter(tokenizer.to_str(), max_known=50)
    pieces = ["a", "Ab", "é", "ß", " ", "  ", "\n", "\t", "\r\n", "'s", "'S", "1", "²", "٣", "中", "՘", "\ua7ce", "😀", "<|endoftext|>",
              "\u3000", "\xa0", "-", "...", "\x00", "\u200b", "_", " '"]
    drawn = random.Random(3)
    for _ in range(2000):
        text = "".join(drawn.choices(pieces, k=drawn.randint(0, 9)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_leaks_are_found_through_edits(spark):
    # Made-up passages for the test: a copy, an edited copy, a common phrase, odd rows.
    item = [f"w{i}" for i in range(40)]
    edited = item[:10] + ["new"] + item[11:20] + ["more", "words"] + item[20:31] + item[32:]
    filler = [f"f{i}" for i in range(500)]
    docs = [(1, " ".join(filler + item + filler)), (2, " ".join(filler[:50] + edited)), (3, " ".join(filler)), (4, None), (5, ""),
            (6, " ".join(item[:8] + filler)), (1, " ".join(filler + item + filler))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, "too short"), (9, None), (None, "a b c d e f")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert got.keys() == {(1, 7), (2, 7)} and got[1, 7] == 1.0 and 0.8 < got[2, 7] < 1.0
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated_documents(docs.limit(0), benchmark).count() == 0


def test_widely_copied_items_are_found_beside_a_rare_whole_copy(spark):
    # Made-up passages for the test: one whole copy, many edited ones, and many of the first half only.
    item = [f"w{i}" for i in range(40)]
    edited = [f"new{i}" if i % 8 == 7 else word for i, word in enumerate(item)]
    texts = [item] + [[f"a{i}"] + edited for i in range(12)] + [item[:22] + [f"b{i}"] for i in range(200)] + [item[:12]] * 30
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.score for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert got.keys() == set(range(213)) and got[0] == 1.0 and got[1] >= 0.7 and got[212] == 0.55


def test_short_items_and_common_stems(spark):
    # Made-up items for the test: thousands with the same beginning, and some shorter than an n-gram.
    stem = "which of the following statements about"
    items = [(i, f"{stem} topic{i} is true for group{i} in year{i} when seen from side{i}") for i in range(3000)]
    benchmark = spark.createDataFrame(items + [(5000, "Ångström unit scale"), (5001, "yes"), (5002, ""), (5003, "...")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"x y {items[7][1]} z"), (2, f"{stem} nothing else"), (3, "the ångström unit scale is old"), (4, "oh yes"),
                                  (5, "unit ångström scale"), (6, "yes")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    words = {i: text.lower().split() for i, text in items}
    near = {(1, i) for i in words if decontamination.alignment_score(words[i], f"x y {items[7][1]} z".split()) >= 0.5}
    near |= {(2, i) for i in words if decontamination.alignment_score(words[i], f"{stem} nothing else".split()) >= 0.5}
    assert got.keys() == near | {(3, 5000), (4, 5001), (6, 5001)} and got[1, 7] == 1.0
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [2, 4, 5, 6]


def test_items_in_several_blocks_give_the_same_leaks(spark, monkeypatch):
    items = [[f"w{i}-{k}" for k in range(10)] for i in range(20)]
    docs = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_SEEDS", 150)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated_documents(
        docs, docs.withColumnRenamed("doc_id", "item_id")).collect()) == [(i, i) for i in range(20)]


def test_alignment_score_matches_a_plain_table():
    drawn = random.Random(1)
    for _ in range(200):
        a, b = ([drawn.choice("abcd") for _ in range(drawn.randint(1, 9))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert decontamination.alignment_score(a, b) == table.max() / len(a)


@pytest.mark.parametrize("html,text", [
    ("", ""), ("plain", "plain"), ("<p>a &amp; b<p>c", "a & b\nc"),
    ('<nav><a href="/">Home</a></nav><article><h1>Title</h1><p><b>Bold\n text<br><p>Short.</p></article><footer>x</footer>',
     "Title\nBold text\nShort."),
    ('<div class="menu"><a href=x>m</a></div><div id=c><h2>T</h2><p>Hello  <b>wor</b>ld.</p><ul><li>one<li>two</ul>'
     '<section class="comments"><p>A reader wrote this long remark.</p></section></div><form>f</form>', "T\nHello world.\none\ntwo"),
    ("<nav><a href=x>only a menu</a></nav>", ""),
    ('<div class="layout has-sidebar"><div class="site-sidebar">Side</div><p>A story.</p></div>', "A story."),
    ('<main><div class="page sidebar"><article class="post no-comments"><p>A story.</p></article></div></main>', "A story."),
    ('<div class="page sidebar"><p>A long story without an article element.</p></div>',
     "A long story without an article element."),
    ('<article><p>A whole long story.</p></article><div class="related-posts"><article><p>Teaser</p></article></div>'
     '<div id="comments"><article class="comment-body"><p>A reader wrote this long remark.</p></article></div>', "A whole long story."),
    ("<body>" + "<article><p>One part of the story.<p>Another part of it.<p>And one more part.</article>" * 2 + "<p>End.</p></body>",
     "\n".join(["One part of the story.", "Another part of it.", "And one more part."] * 2)),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    ('<body><form id="aspnetForm"><div><p>A story in a page-wide form.</p></div></form></body>', "A story in a page-wide form."),
    ('<body><p>Write to us.</p><form><label>Your name and your whole address</label></form></body>', "Write to us."),
    ('<article><h2 id="related-work">Related work</h2><p class="share-price">It rose.</p><p class="ad">Buy!</p></article>',
     "Related work\nIt rose."),
    ("<body><ul><li><a href=x>Home</a></ul><div><h1>Head</h1><span>By A. Writer</span><div><p>" + "A long text. " * 9 + "<p>"
     + "And more of it. " * 9 + "</div><p>Last line.</p></div><p>Imprint</p></body>",
     "Head\nBy A. Writer\n" + ("A long text. " * 9).strip() + "\n" + ("And more of it. " * 9).strip() + "\nLast line."),
    ("<p>" + "<i><b>x" * 20000 + "</u>" * 20000 + "</p>", "x" * 20000)])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_pseudonyms_keep_form_and_links(spark):
    # Made-up personal data for the test.
    values = ["4111111111111111", "4111-1111-1111-1111", "+1 (487) 555-7209", "10.254.4.120", "2024-02-29", "31/12/1999", "a.b@c.example"]
    kept = ["4111111111111112", "999.1.1.1", "2023-02-29", "1.5", "12345", ""]
    docs = spark.createDataFrame([(i, f"x {v}, and {v}.") for i, v in enumerate(values + kept)] + [(99, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.pseudonymise(docs, "key").collect()}
    for i, v in enumerate(values):
        first, second = got[i].text[2:-1].split(", and ")
        assert first == second != v and got[i].n_replaced == 2
        assert "@" in v or [c.isdigit() for c in first] == [c.isdigit() for c in v] or "." in v
    assert all(got[len(values) + i].text == f"x {v}, and {v}." for i, v in enumerate(kept))
    assert got[99].text is None and got[99].n_replaced == 0
    days = pii.DAY_HALVES[0] * pii.DAY_HALVES[1]
    moved = spark.range(days).select(pii.permute(F.col("id"), pii.DAY_HALVES, "date", "key").alias("p"))
    assert tuple(moved.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first()) == (days, 0, days - 1)


def test_mail_addresses_in_any_script_are_replaced(spark):
    # Made-up addresses for the test.
    docs = spark.createDataFrame([(1, "an jörg@müller.example und info@例え.example."), (2, "jörg@müller.example")], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.pseudonymise(docs, "k").collect()}
    assert got[1].n_replaced == 2 and got[2].text in got[1].text and got[1].text.endswith("@example.invalid.")
    assert "jörg" not in got[1].text and "müller" not in got[1].text


def test_pseudonyms_of_phones_and_cards_in_any_grouping(spark):
    # Made-up phone numbers and a test card number.
    phones = {"+44 20 7946 0958": 2, "+33 1 23 45 67 89": 2, "+34 612 345 678": 2, "+49 30 901820": 2, "+49 (0)30 901820": 3,
              "+351 21 123 4567": 3, "+1 487 555 7209": 1, "+442079460958": 2, "+49 30/901820": 2}
    values = [*phones, "3782 822463 10005", "3782-822463-10005"]
    kept = ["+25 000 000", "3782 822463 10006", "+12 345"]
    docs = spark.createDataFrame([(i, f"x {v}, and {v}.") for i, v in enumerate(values + kept)], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.pseudonymise(docs, "key").collect()}
    new = {}
    for i, v in enumerate(values):
        first, second = got[i].text[2:-1].split(", and ")
        assert first == second != v and got[i].n_replaced == 2
        new[v] = "".join(c for c in first if c.isdigit())
        assert [c.isdigit() for c in first] == [c.isdigit() for c in v]
        assert new[v][:phones.get(v, 0)] == "".join(c for c in v if c.isdigit())[:phones.get(v, 0)]
    assert new["+44 20 7946 0958"] == new["+442079460958"] and new["+49 30 901820"] == new["+49 30/901820"]
    assert new["+49 (0)30 901820"][3:] == new["+49 30 901820"][2:]
    assert all(got[len(values) + i].n_replaced == 0 for i in range(len(kept)))


def test_languages_of_held_out_documents(spark):
    for scale in ("sf0.01", "odd"):
        truth = {r.doc_id: r for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
        rows = jobs.document_languages(spark, data_dir(scale)).collect()
        known = [r for r in rows if r.held_out and truth[r.doc_id].lang and any(c.isalpha() for c in truth[r.doc_id].text or "")]
        assert np.mean([r.lang_pred == truth[r.doc_id].lang for r in known]) > 0.98
        assert all(r.lang_pred == "und" and r.score == 0 for r in rows if not any(c.isalpha() for c in truth[r.doc_id].text or ""))
    docs = spark.createDataFrame([(1, "a b", None), (2, "½ ② Ⅷ 7", None), (3, None, None)], "doc_id long, text string, lang string")
    assert language_id.train(docs) is None
    assert [r.doc_id for r in language_id.keep_determined(docs, None).collect()] == [1]
    # Made up: one id repeats with other texts, and hundreds of rows carry a language of their own.
    rows = [(1, f"one {i}", "en") for i in range(300)] + [(i, "zwei Wörter", "de") for i in range(2, 9)] + [(i, "x", f"l{i}") for i in range(400, 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language_id.training_sample(docs, docs_per_language=5, languages=2)
    assert sorted((r.lang, r.doc_id) for r in sample.collect())[-1] == ("en", 1) and sample.count() == 6
    model = language_id.train(docs, languages=2)
    assert language_id.keep_determined(spark.createDataFrame([(1, "½ ② Ⅷ")], "doc_id long, text string"), model).isEmpty()


def test_url_rules_and_trust(spark):
    link = '<a href="https://Good.net/x">'
    pages = spark.createDataFrame(
        [(1, "http://A.org/x?q=/no", link), (2, "https://good.net/fr/", ""), (3, "http://shady.net", '<a href="//spam.biz/">'),
         (4, "http://spam.biz/p#/q", None), (5, None, None), (6, "no scheme", ""), (7, "x://notorg/", ""), (8, "http://a.org/bad/1", "")],
        "page_id long, url string, html string")
    rules = [Rule("allow", "org", "/"), Rule("block", "a.org", "/bad/"), Rule("block", "biz", "/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {1: ("a.org", "/x", "org/", "allow"), 2: ("good.net", "/fr/", None, "allow"), 3: ("shady.net", "", None, "block"),
                   4: ("spam.biz", "/p", "biz/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("notorg", "/", None, "allow"), 8: ("a.org", "/bad/1", "a.org/bad/", "block")}


def test_trust_reaches_hosts_far_from_every_seed(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(35)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h0", 1, 0)], "host string, trust long, distrust long")
    trust = {r.host: r.trust for r in url_filter.host_trust(seeds, links).collect()}
    assert trust["h35"] == pytest.approx(0.15 * 0.85 ** 35)


def test_every_stage_takes_odd_and_empty_tables(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").withColumn("size", F.lit("extra"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, data_dir("odd"))
        assert out.columns == docs.columns + ["shard"] * (name == "sharding") and out.count() > 0
        assert stage(spark, docs.limit(0), data_dir("odd")).count() == 0
