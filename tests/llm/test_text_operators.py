"""Text operators on small made-up rows: personal data, languages, pages, token counts and token files."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from laptrace.llm import id_coder, jobs, language, page_text, personal_data, piece_counts, token_store

SCHEMA = "doc_id bigint, text string, lang string, source string, spans string"


def docs(spark, texts, langs=None):
    """Rows with an extra column whose name an operator also uses."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, None, "own") for i, (t, g) in enumerate(zip(texts, langs))], SCHEMA)


# --- personal data (all names and numbers below are made up for the test)

PERSONAL = [
    None,
    "",
    "write to jo.doe+x@mail.example.com or @none or a@b, then ann@x.y.z@q.r",
    "hosts 10.0.0.1 and 300.1.1.1, 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "call +1 (555) 010-0199 or +49 30",
    "é+1234567890 a@b.c" * 40,
    "7" * 3000,
]


def brute_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdigit()]
        luhn = sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_strict_spans_equal_plain_regular_expressions(spark):
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, PERSONAL)).collect()}
    assert len(rows) == len(PERSONAL)
    for i, text in enumerate(PERSONAL):
        want = brute_spans(text or "")
        assert rows[i].base_spans == ",".join(want)
        assert rows[i].n_email == sum(s.startswith("email") for s in want)
        assert set(want) <= set(filter(None, rows[i].spans.split(",")))


def test_classifier_learns_which_voters_to_trust():
    """Voters draw their votes at known reliabilities; agreement of the others makes up for a missing format."""
    rng, counts = np.random.default_rng(0), np.zeros(len(personal_data.PATTERNS), np.int64)
    for kind in range(len(personal_data.KINDS)):
        for _ in range(3000):
            truth = 1 if rng.random() < 0.5 else -1
            ballot = np.where(rng.random(4) < 0.2, 0, np.where(rng.random(4) < [0.9, 0.9, 0.8, 0.8], truth, -truth))
            counts[personal_data.PATTERNS.index((kind, *ballot.tolist()))] += 1
    score = dict(zip(personal_data.PATTERNS, personal_data.train_classifier(counts)))
    assert score[(3, -1, 1, 1, 1)] > personal_data.ACCEPT > 0.5 > score[(0, -1, 0, 1, 0)] > score[(3, -1, -1, 0, -1)]


@pytest.mark.parametrize("strict", [100, 1000, 100_000, 10_000_000])
@pytest.mark.parametrize("one_in", [10, 100])
@pytest.mark.parametrize("others", [0, 5])
def test_loose_phones_are_found_at_every_corpus_size(strict, one_in, others):
    """The phone numbers are made up for the test."""
    loose = strict // one_in
    texts = {"so +1 (555) 010-0199": strict, "phone (555) 010-0199": loose, "order 555 010 0199": others * loose, "so 555 010 0199": others * loose}
    counts, pattern = np.zeros(len(personal_data.PATTERNS), np.int64), {}
    for text, n in texts.items():
        found = personal_data.base_spans(text)
        (kind, start, end), = found or personal_data.loose_spans(text, found)
        pattern[text] = personal_data.PATTERNS.index((kind, *personal_data.votes(text, kind, start, end, bool(found))))
        counts[pattern[text]] += n
    score = personal_data.train_classifier(counts)
    accepted = [text for text, n in texts.items() if n and score[pattern[text]] >= personal_data.ACCEPT]
    assert accepted == ["so +1 (555) 010-0199", "phone (555) 010-0199"]


# --- languages

WORDS = {"xx": "la mivo taru sel benda komi".split(), "yy": "qur shtek wolg ptri zzek hrum".split()}


def made_up_text(rng, lang, n=40):
    return " ".join(rng.choice(WORDS[lang], n))


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    langs = ["xx", "yy"] * 30
    model = language.train_filter(docs(spark, [made_up_text(rng, g) for g in langs], langs))
    texts = [made_up_text(rng, g, 12) for g in langs] + [None, "", "12 !?", "é"]
    got = {r.doc_id: r for r in language.with_language(docs(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(60)] == langs
    assert [got[i].lang_pred for i in (60, 61, 62)] == ["und"] * 3 and got[63].lang_pred in ("xx", "yy")
    assert all(0 <= r.lang_score <= 1 for r in got.values()) and got[0].spans == "own"


def test_nothing_to_learn_from_gives_unknown(spark):
    model = language.train_filter(docs(spark, ["some text"]))
    assert [r.lang_pred for r in language.with_language(docs(spark, ["some text"]), model).collect()] == ["und"]


@pytest.mark.parametrize("label", [None, "xx"])
def test_only_texts_without_letters_go(spark, label):
    table = docs(spark, ["some text", None, "", "12 !?", "é", "12\nмир"], [label] * 6)
    kept = language.keep_known(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def test_long_texts_in_no_learned_language_go(spark):
    """Made-up texts: two languages, one without labels, and encoded data."""
    rng = np.random.default_rng(2)
    texts = [made_up_text(rng, g) for g in ["xx", "yy"] * 20] + ["жыфщ эъюк чцшм " * 9, "Zm9vYmFyQUJD/x9" * 9, "жыфщ", "mivo жыфщ " * 9]
    kept = language.keep_known(docs(spark, texts, ["xx", "yy"] * 20 + [None] * 4))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 42, 43]


def test_held_out_accuracy_on_the_tables(spark, sf_dir):
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf_dir).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) > 0


# --- pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body>
<header><a href=/>Home</a> Site name</header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page work for you today</div>
<article><h1>Fish &amp;  chips</h1><p>First <b>para</b>graph
 with a <a href=x>link</a>.<p>Second&nbsp;one.<div class="ad">Buy now</div><p>Last.</p></article>
<section id="comments"><p>I liked this very much, thank you for writing all of it down here.</p></section>
<form><label>Mail</label><input></form><footer>&copy; 2000 Somebody</footer></body></html>"""


def test_main_text_leaves_page_furniture(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just a line of text & more, with no tag around it at all"), (5, "u", PAGE[:700])], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in page_text.extract_pages(pages).collect()}
    assert got[1].text == "Fish & chips\nFirst paragraph with a link.\nSecond one.\nLast."
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == "" and got[4].text.startswith("just a line")
    assert got[5].text.startswith("Fish & chips")


STORY = "<h1>A title</h1><p>The first paragraph of a made-up story, long enough to be read.</p><p>The end.</p>"


@pytest.mark.parametrize("page", [
    f"<body><form id=page><nav><a>Home</a></nav><article>{STORY}</article></form></body>",
    f"<article class='post comments-open'><header class=entry-header>{STORY}</header></article>",
    f"<body><a href=#c>Skip</a><form id=page><div id=c>{STORY}</div></form></body>",
    f"<div class='content has-sidebar'>{STORY}</div>",
    f"<div class=widget><article>{STORY}</article></div>",
    f"<aside><main>{STORY}</main></aside>",
    f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style><article>{STORY}</article>",
    f"<article>{STORY}</article><section id=comments><article>Somebody else wrote this long answer to it.</article></section>",
    f"<article>{STORY}</article><form><p>Write your own answer to this story into the field below.</p></form>",
])
def test_article_survives_what_stands_around_it(page):
    text = page_text.main_text(page, page_text.default_tree())
    assert text.startswith("A title\nThe first paragraph") and text.endswith("read.\nThe end.")


@pytest.mark.parametrize("anchor", ["<a name=top>", "<a id=x>", "<p><a href=/up>Up</p>", "<p><a href=/up>Up<p>", "<a href=/a>One<a name=b>"])
def test_an_anchor_left_open_links_nothing_else(anchor):
    """Made-up page; HTML without end tags is common."""
    blocks = page_text.page_blocks(f"{anchor}<p>Plain words follow here.</p><p>And here.</p>")
    assert [b.link_density for b in blocks[-2:]] == [0, 0]
    inside = page_text.page_blocks("<a href=/x><div>All of this</div><div>is a link</div></a><p>not this")
    assert [b.link_density for b in inside] == [1, 1, 0]


def test_text_after_an_open_head():
    assert [b.text for b in page_text.page_blocks("<head><title>T</title>\n Bare <b>text</b>")] == ["Bare text"]


def test_plain_paragraphs_stay_whole():
    lines = ["Fish", "A first line.", "It is short.", "This paragraph has a few more words than those around it.", "Why?", "The end."]
    page = "<div><a>Home</a> <a>News</a></div>" + "".join(f"<p>{x}</p>" for x in lines) + "<div><a>About us</a></div>"
    assert page_text.main_text(page, page_text.default_tree()) == "\n".join(lines)


def test_unmarked_text_without_links_always_stays():
    tree, sides = page_text.default_tree(), [(n, d) for n in (0, 1, 4, 13, 80) for d in (0.0, 0.5, 1.0)]
    rows = [np.array([n, 0.0, *before, *after, 0]) for n in (1, 2, 5, 13, 14, 90) for before in sides for after in sides]
    assert all(page_text.is_main_text(tree, row) for row in rows)


def test_tree_fits_its_labelled_blocks():
    table = np.array([line.split() for line in page_text.LABELLED_BLOCKS.splitlines()], float)
    tree = page_text.default_tree()
    assert [page_text.is_main_text(tree, row) for row in table[:, :-1]] == [bool(x) for x in table[:, -1]]


# --- token counts

def test_counts_equal_a_unigram_tokenizer(spark):
    names = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab", "abab", "é", "bb", "▁b"]
    pieces = piece_counts.pieces_from(names)
    unigram = Tokenizer(models.Unigram([("<unk>", 0.0)] + [(n, pieces.scores[n]) for n in names], 0, False))
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abé"), rng.integers(1, 12))) for _ in range(300)]
    assert piece_counts.count_pieces(words, pieces).tolist() == [len(unigram.encode("▁" + w).ids) for w in words]
    rows = piece_counts.with_piece_counts(docs(spark, [None, "", " ab  ab\n", "ab"]), pieces).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_tokens) for r in rows] == [(0, 0), (0, 0), (2, 2), (1, 1)]
    assert piece_counts.count_pieces(["ax"], pieces).tolist() == [2]


# --- token files

@pytest.mark.parametrize("n", [0, 1, id_coder.BLOCK - 1, id_coder.BLOCK, id_coder.BLOCK + 1, 5 * id_coder.BLOCK + 7])
@pytest.mark.parametrize("kind", ["zipf", "same", "uniform", "loop"])
def test_coder_round_trip(n, kind):
    rng = np.random.default_rng(n)
    ids = {"zipf": np.minimum(rng.zipf(1.3, n), 65535), "same": np.full(n, 65535), "uniform": rng.integers(0, 65536, n), "loop": np.arange(n) % 50}[kind]
    blob = id_coder.encode(ids)
    assert id_coder.decode(blob).tolist() == ids.tolist()
    if kind == "loop" and n > id_coder.BLOCK:
        assert len(blob) < n


def test_coder_rejects_damage_and_large_ids():
    blob = bytearray(id_coder.encode(np.arange(3000) % 77))
    blob[40] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode(bytes(blob))
    with pytest.raises(ValueError):
        id_coder.encode(np.array([70000]))


def test_token_files_give_back_every_document(spark, tmp_path):
    text = ["don't stop", None, "", "a b\x1cc d  é é\n\n12 34", "word " * 5000, "a b"]
    table = docs(spark, text).union(docs(spark, text[:1]))  # one id twice
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    token_store.write_token_files(table, str(tmp_path / "ids"), tokenizer.to_str())
    rows = token_store.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start = 0
    for row, (i, t) in zip(rows, [(0, text[0])] + list(enumerate(text)), strict=True):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_store.write_token_files(table.limit(0), str(tmp_path / "none"), tokenizer.to_str())
    assert token_store.read_token_files(spark, str(tmp_path / "none")).count() == 0
