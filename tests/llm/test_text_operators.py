"""Tokenizing, packing, personal data, languages, quality and page text."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from ledgerline.llm import (byte_bpe, html_text, jobs, language_id, packing, personal_data,
                            quality_classifier, quality_rules)
from ledgerline.llm.text_measures import measure
from ledgerline.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, score double, host int, m int"
LONG = "Some words, and 12 more!\n" * 20_000
ODD_TEXTS = [None, "", " ", "\n\n", "a", "¿é́  x y", "\0\x1c", "don't   stop  ", LONG,
             "x" * 5000, "日本語 テキスト 12", "don't   stop  "]


def table(spark, texts, lang=None, source=None):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(at, text, lang, source, 1.0, 2, 3) for at, text in enumerate(texts)], SCHEMA)


def test_byte_bpe_round_trip(spark):
    path = jobs.vocabulary("byte_bpe_50k.tiktoken")
    whole = byte_bpe._encoding(path)
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, ODD_TEXTS), path), path)
    for row in encoded.collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.token_ids == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.token_digests(table(spark, []), path).collect() == []


def test_long_texts_are_cut_without_a_trace():
    whole = byte_bpe._encoding(jobs.vocabulary("byte_bpe_50k.tiktoken"))
    for text in (LONG[:3000], "it's  12 \n\n x's" * 90, "x" * 900):
        pieces = list(byte_bpe.parts(text, 50))
        assert "".join(pieces) == text and (len(pieces) > 9 or " " not in text)
        assert sum(map(whole.encode_ordinary, pieces), []) == whole.encode_ordinary(text)


def test_a_hundred_thousand_addresses_in_one_text(spark):
    """The addresses are made up for the test."""
    text = "".join(f"é{at} x{at}@ab.example\n" for at in range(100_000))
    started = time.monotonic()
    row = personal_data.personal_data_report(table(spark, [text, "a@b.example"])).orderBy("doc_id").first()
    assert time.monotonic() - started < 60
    spans = [tuple(map(int, span.split(":")[1:])) for span in row.spans.split(",")]
    assert row.n_email == len(spans) == 100_000
    assert spans == [match.span() for match in re.finditer(r"x\d+@ab\.example", text)]


def test_word_ids_of_every_letter():
    from tokenizers import Tokenizer

    path = jobs.vocabulary("word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), packing.WordIds(path)
    for letter in map(chr, [*range(1, 0x3000), *range(0xAC00, 0xAD00)]):
        for word in (letter, f"x{letter}.", f"{letter}!?", f"{letter}\u0301,"):
            ids = tokenizer.encode(word, add_special_tokens=False).ids
            assert np.frombuffer(words.encode(word), "<u4").tolist() == ids, ascii(word)


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = jobs.vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "It's 'sO we'LL!'s 12a <|endoftext|>x ''s O'Re ~`^ \x7f ÀÉß ñ\u0303 ªº ĳŒ İx ſ ŉ", *(LONG[:n * 97] for n in range(150))]
    rows = packing.pack_documents(table(spark, texts), path, windows=8).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for at, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        pieces = sorted(documents[at], key=lambda row: row.start)
        assert np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist() == ids
        assert [row.start for row in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {row.doc_tokens for row in pieces} == {len(ids)}
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(table(spark, []), path).collect() == []


@pytest.mark.parametrize("lengths", [[], [5], [2048], [7] * 9, list(range(1, 400)), [1500] * 30])
def test_windows_are_near_equal_and_fit(lengths):
    windows = packing.fill(lengths, 2048)
    assert sorted(i for window in windows for i in window) == list(range(len(lengths)))
    sums = [sum(lengths[i] for i in window) for window in windows]
    assert all(0 < total <= 2048 for total in sums)
    assert not sums or max(sums) - min(sums) <= max(lengths)


def luhn_number(stem):
    return next(stem + str(d) for d in range(10) if sum(
        int(c) * 2 - 9 * (int(c) > 4) if at % 2 else int(c)
        for at, c in enumerate(reversed(stem + str(d)))) % 10 == 0)


# Addresses and numbers below are made up for the tests.
CARD = luhn_number("411111111111222")
PERSONAL = [
    None, "", "nothing here", f"a.b+c@d-e.example.org, card {CARD} and {CARD[:4]} {CARD[4:]}",
    "a@b.c@d.e a@b x@y.z._w@v.u", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255 1.2.3",
    "+1 (555) 010-9999, +12 and +4930 1234567 x", f"é{CARD}é 1{CARD} {CARD}-1 " + "9" * 4000,
    "pay to GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33",
    "social security 123-45-6789", "item 123-45-6789", "call 555-010-9999", "part 555-010-9999",
    "x" * 30_000 + "@" + "y." * 9000, "a@b.c\n" * 300,
]


def plain_spans(text):
    """The base kinds by their plain patterns, matched from left to right."""
    digits = lambda match: re.sub("[^0-9]", "", match)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19
                 and luhn_number(digits(m)[:-1]) == digits(m)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text or "") if valid(m[0])}


def test_personal_data(spark):
    found = {row.doc_id: {(s.kind, s.start, s.end) for s in row.spans}
             for row in personal_data.find_personal_data(table(spark, PERSONAL)).collect()}
    for at, text in enumerate(PERSONAL):
        base = {span for span in found[at] if span[0] in personal_data.BASE_KINDS}
        assert base == plain_spans(text), text[:80]
    extra = {at: {span[0] for span in found[at]} - set(personal_data.BASE_KINDS) for at in found}
    assert extra == {**{at: set() for at in found}, 8: {"iban"}, 9: {"social_security"},
                     11: {"local_phone"}}
    assert personal_data.personal_data_report(table(spark, [])).collect() == []


def test_spans_that_start_together_follow_the_kinds(spark):
    # An address made up for the test: its local part is a network address too.
    row = personal_data.personal_data_report(table(spark, ["x 1.2.3.4@host.example"])).first()
    assert row.spans == "email:2:22,ip:2:9"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_redaction_leaves_the_rest(spark):
    redacted = {row.doc_id: row.text for row in
                personal_data.redact(table(spark, PERSONAL)).collect()}
    assert redacted[0] is None and redacted[2] == PERSONAL[2] and redacted[10] == PERSONAL[10]
    assert redacted[3] == "<EMAIL>, card <CARD> and <CARD>"
    assert redacted[5] == "<IP>.<IP> 300.1.1.1 <IP> 1.2.3"
    assert redacted[14] == "<EMAIL>\n" * 300


def test_languages_of_held_out_documents(spark, sf_dir):
    truth = dict(duckdb.read_parquet(table_path(sf_dir, "documents")).select("doc_id, lang").fetchall())
    rows = [row for row in jobs.document_languages(spark, sf_dir).collect() if row.held_out]
    right = sum(row.lang_pred == truth[row.doc_id] for row in rows)
    assert right >= 0.95 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)


def test_languages_of_odd_rows(spark):
    model = language_id.train(table(spark, ODD_TEXTS, "xx"))
    found = {row.doc_id: (row.lang_pred, row.score) for row in
             language_id.identify(table(spark, ODD_TEXTS), model).collect()}
    for at, text in enumerate(ODD_TEXTS):
        assert found[at] == (("xx", 1.0) if re.search(r"[^\W\d_]", text or "") else ("und", 0.0))
    unlabelled = language_id.predicted_languages(table(spark, ODD_TEXTS)).collect()
    assert {(row.lang_pred, row.score) for row in unlabelled} == {("und", 0.0)}
    assert language_id.predicted_languages(table(spark, [])).collect() == []


def test_measures_match_a_plain_count():
    word = re.compile("[^\x20\x09-\x0D]+")
    for text in [text or "" for text in ODD_TEXTS] + ["a b c a b c d", "x x x x", "l\nl\n \n\nl m"]:
        words, found = word.findall(text), measure(text)
        runs = list(zip(words, words[1:], words[2:]))
        counts = Counter(runs)
        covered = {at + k for at, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert found[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                             len(lines) - len(set(lines)), len(covered))


def test_a_hosts_record_decides_on_signs_of_trouble(spark):
    good = " ".join(f"word{at}" for at in range(80))
    doubtful = good.replace(" ", " # ")
    trusted = table(spark, [good] * 500 + [doubtful], source="trusted")
    others = table(spark, [good, doubtful, doubtful, None, "", "few words"], source="doubtful")
    unnamed = table(spark, [good, doubtful, LONG])
    judged = quality_rules.judge_documents(trusted.union(others).union(unnamed)).collect()
    kept = defaultdict(Counter)
    for row in judged:
        kept[row.host][row.kept] += 1
    assert kept == {"trusted": {True: 501}, "doubtful": {True: 1, False: 5}, None: {True: 1, False: 2}}
    assert quality_rules.quality_report(table(spark, [])).collect() == []


def test_quality_scores_separate_labelled_documents(spark, sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.01")
    labels = dict(duckdb.read_parquet(table_path(folder, "labels")).select("doc_id, quality").fetchall())
    scores = {row.doc_id: row for row in jobs.quality_scores(spark, folder).collect()}
    bad = [scores[i].score for i, quality in labels.items() if not quality]
    good = [scores[i] for i, quality in labels.items() if quality]
    assert np.mean([a < b.score for a in bad for b in good]) > 0.9
    assert np.mean([row.kept for row in good]) > 0.97


def test_quality_scores_of_odd_rows(spark):
    found = {row.doc_id: row for row in quality_classifier.score_quality(
        table(spark, ODD_TEXTS)).collect()}
    assert len(found) == len(ODD_TEXTS) and not found[0].kept and not found[1].kept
    assert quality_classifier.score_quality(table(spark, [])).collect() == []


MENU = "<div class=x1><span>Home</span> <span>All our offers</span></div>"
PAGES = [
    f"<html><head><title>t</title></head><body>{MENU}<p>First{at}  text &amp; more<p>Second{at}"
    f"<div id=comments><p>I agree</p></div><script>var a='</p>';</script></body>" for at in range(6)]
ARTICLE = ("<body><header>Site</header><div>Outside</div><article><header><h1>Title</h1></header>"
           "<p>One<br>two <b>three</p><ul><li>a<li>b</ul><aside>Ad</aside><p>Licence</p></article>")


def test_page_text(spark):
    pages = [(at, "http://a.example/x", html, 1) for at, html in enumerate(PAGES)]
    pages += [(10 + at, "http://b.example/x", ARTICLE, 1) for at in range(8)]
    pages += [(20, None, None, 1), (21, "", "", 1), (22, "x", "plain &lt; text", 1),
              (23, "http://c.example", PAGES[0], 1), (24, "x", "<p>cut <a hre", 1),
              (25, "x", "<div>" * 5000 + "deep", 1)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host int")
    found = {row.page_id: row.text for row in html_text.page_texts(frame).collect()}
    for at in range(6):
        assert found[at] == f"First{at} text & more\nSecond{at}"
        assert found[10 + at] == "Title\nOne two three\na\nb\nLicence"
    assert found[20] == found[21] == "" and found[22] == "plain < text"
    assert found[23] == "Home All our offers\nFirst0 text & more\nSecond0"
    assert found[24].startswith("cut") and found[25] == "deep"
    assert html_text.page_texts(frame.limit(0)).collect() == []


@pytest.mark.parametrize("page", [
    '<body class="home has-sidebar"><p>{}</p></body>', '<html class="no-js nav-open"><body><p>{}</p></html>',
    '<div class="content with-sidebar"><p>{}</p></div>', '<form action=x><input name=q><p>{}</p></form>',
    '<div class=widget><main><p>{}</p></main></div>', '<p class=ad>Buy</p><article><p class="share-price">{}</p>',
    '<div class=toolbar>Print</div><div class="widget-body"><p>{}</p></div><div id=comments>{0}{0}{0}</div>',
    '<nav><p>Menu</nav><section><form>Search</form>{}</section><div class="left-sidebar">Links</div>',
])
def test_marks_never_hide_the_article(page):
    text = "The share price rose by a tenth on the day after the notice."
    assert html_text.main_text(page.replace("{}", "{0}").format(text), set()) == text


def test_site_template_within_articles(spark):
    """An unmarked notice recurs inside the main element; a licence line and a copied article stay."""
    words = ["storm", "harvest", "railway", "concert", "election", "museum", "river"]
    pages = [f"<main><div class=x>We moved to new offices</div><h1>{word}</h1><div><p>About the {word} of {at} "
             f"and what came after it in the town.</p></div><p>Licensed under CC BY</p></main>"
             for at, word in enumerate(words)]
    copied = ["<div><p>One page</p><div>with a part</div></div>"] * 9
    rows = [(at, "http://a.example/", page) for at, page in enumerate(pages)]
    rows += [(100 + at, "http://b.example/", page) for at, page in enumerate(copied)]
    rows += [(200 + at, f"http://c{at}.example/", page) for at, page in enumerate(pages)]
    found = {row.page_id: row.text for row in html_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    for at, word in enumerate(words):
        article = f"{word}\nAbout the {word} of {at} and what came after it in the town.\nLicensed under CC BY"
        assert found[at] == article
        assert found[200 + at] == f"We moved to new offices\n{article}"
    assert {found[100 + at] for at in range(9)} == {"One page\nwith a part"}


def test_deep_nesting_takes_linear_time():
    started = time.process_time()
    deep = "<p><b>" + "<b>" * 60_000 + "x<p>y" + "<div><i>" * 20_000 + "<li></i>" * 20_000
    assert html_text.main_text(deep, {1}).startswith("x\ny")
    assert time.process_time() - started < 20


def test_digests_use_whole_texts(spark):
    row = byte_bpe.token_digests(table(spark, [LONG]), jobs.vocabulary("byte_bpe_50k.tiktoken")).first()
    assert row.decoded_sha256 == hashlib.sha256(LONG.encode()).hexdigest()
