import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.rows import documents, odd_texts, words
from touchline.llm.html_text import extract_main_text, main_text
from touchline.llm.personal_data import TRUST, _word_links, find_personal_data, mask_personal_data
from touchline.llm.pieces import decode_pieces, encode_pieces
from touchline.llm.queries import PIECE_TOKENIZER, tokenizer_file

# Made-up personal data; the card number is a well-known test number.
PRIVATE = [
    "Write to jo.do+x@mail.example.org, or a@b@c.example now.",
    "Host 10.0.0.255.1.2.3.4 and 300.1.1.1 and 010.1.1.1.",
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112.",
    "Call +44 (20) 7946-0018 or +12 3.",
    None,
    "",
]
FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and checks(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
}


def digits(text):
    return re.sub("[^0-9]", "", text)


def checks(number):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def test_known_formats_equal_plain_patterns(spark):
    texts = PRIVATE + odd_texts()
    found = {r.doc_id: r.base for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, (p, good) in FORMATS.items() for m in re.finditer(p, (text or "")[:60_000]) if good(m[0])]
        assert found[i] == ",".join(spans)


def test_context_finds_unseen_identifiers_and_masks_them(spark):
    # Made-up addresses and account names.
    texts = [f"please contact user{i}@mail.example today" for i in range(30)] + ["please contact jo99871 today", "version number 1.2.345678 is out"]
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, texts)).collect()}
    assert masked[3] == "please contact <EMAIL> today"
    assert masked[30] == "please contact <OTHER> today"
    assert masked[31] == texts[31]
    docs = documents(spark, texts)
    assert mask_personal_data(docs).columns == docs.columns
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_context_finds_grouped_numbers_and_names_without_digits(spark):
    # Made-up addresses, numbers and account names.
    texts = [f"please contact user{i}@mail.example today" for i in range(60)]
    texts += [f"or look at host{i}@mail.example now" for i in range(20)] + [f"or look at {w} now" for w in words(8, 20).split()]
    private = ["030 123 4567", "(017) 555-7713", "1234 5678 9012 3456", "DE00 1234 5678 9012", "jo_smith", "030 12-34 (56)"]
    texts += [f"please contact {p} today" for p in private]
    found = [r.text for r in mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found[-len(private) :] == ["please contact <OTHER> today"] * len(private)
    assert found[80:100] == texts[80:100]


def test_words_that_refuse_a_pattern_are_enough():
    # Made-up words in three patterns that hold eight believed values each.
    texts = [f"ask for {w} now" for w in words(400, 50).split()] + ["mail to jo now", "mail to al now", "mail to Jo now"]
    texts += [f"sent by {w} now" for w in ("ann", "bo", "cy")]
    trusted = {p: (1.0, 8) for p in ("ask for <>", "mail to <>", "sent by <>")}
    batches = [pa.RecordBatch.from_pydict({"text": texts[i : i + 7]}) for i in range(0, len(texts), 7)]
    links = [tuple(r.values()) for batch in _word_links(iter(batches), trusted) for r in batch.to_pylist()]
    held = {p: {w for q, w in links if q == p} for p in trusted}
    assert held["mail to <>"] == {"jo", "al"} and len(links) == 8
    assert {p for p in trusted if 8 / (8 + len(held[p])) >= TRUST} == {"mail to <>"}


def test_context_masks_each_text_at_its_own_positions(spark):
    # Made-up addresses and account names, in rows that share an id or have none.
    texts = [f"please contact user{i}@mail.example today" for i in range(30)] + ["please contact jo99871 today", "nothing private in this line"]
    for doc_id in ("7", "null"):
        docs = documents(spark, texts).selectExpr(f"cast({doc_id} as long) as doc_id", "text")
        found = {r.text for r in mask_personal_data(docs).collect()}
        assert found == {"please contact <EMAIL> today", "please contact <OTHER> today", texts[31]}


def test_pieces_equal_the_library_and_spans_cover_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_TOKENIZER))
    texts = odd_texts() + ["  two  spaces ", "ﬁne ½ ™ 　wide", "tab\there\r\n", "▁mark <s> </s>", "\x00nul", "é"]
    docs = documents(spark, texts)
    encoded = encode_pieces(docs, tokenizer_file(PIECE_TOKENIZER)).collect()
    decoded = {r.doc_id: r.text for r in decode_pieces(encode_pieces(docs, tokenizer_file(PIECE_TOKENIZER)), tokenizer_file(PIECE_TOKENIZER)).collect()}
    assert len(encoded) == len(texts)
    for row in encoded:
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert row.ids == ids
        assert decoded[row.doc_id] == library.decode(ids)
        starts, ends = np.array(row.starts), np.array(row.ends)
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and ends[-1] <= len(text.encode())
    [row] = [r for r in encoded if r.doc_id == texts.index("two words")]
    assert [b"two words"[a:b] for a, b in zip(row.starts, row.ends)] == [b"", b"two", b" words", b""]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="nav menu"><a href=/>Home</a> <a href=/x>More</a></div>
<div id=main><h1>Head&amp;line</h1><p>A long   first paragraph of the story, with <b>bold</b> words and enough text.
<p>A second paragraph &ndash; also long enough to count as text of the article.<br>Next.</div>
<div class="comments"><p>Nice story, thanks for sharing it with all of us here!</div><footer>All rights reserved</footer>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    lines = [
        "Head&line",
        "A long first paragraph of the story, with bold words and enough text.",
        "A second paragraph – also long enough to count as text of the article. Next.",
    ]
    assert main_text(PAGE) == "\n".join(lines)
    pages = spark.createDataFrame([(1, None, PAGE), (2, "u", None), (3, "u", ""), (4, "u", "just text")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "\n".join(lines), 2: "", 3: "", 4: "just text"}


@pytest.mark.parametrize("headline", ["h1", "h2"])
def test_a_form_around_the_page_keeps_the_text(headline):
    fields = "<label>Your name</label><input name=n><select><option>One</select><button>Send</button>"
    page = PAGE.replace("h1>", f"{headline}>")
    inside = page.replace("<body>", f"<body><form id=form1 method=post>{fields}").replace("<footer>", "</form><footer>")
    assert main_text(inside) == main_text(page) != ""
    beside = page.replace("<footer>", f"<form><p>Ask us anything about this.</p>{fields}</form><footer>")
    assert main_text(beside) == main_text(page)


@pytest.mark.parametrize("depth", [20_000])
def test_deeply_nested_pages_are_read(depth):
    assert main_text("<div>" * depth + "deep") == "deep"


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "page-widget", "ad-hoc", "layout-nav-left", "sidebar"])
def test_a_box_around_the_page_keeps_the_text_whatever_its_name(name):
    page = PAGE.replace("h1>", "h2>")
    boxed = page.replace("<body>", f'<body><div class="{name}">').replace("<footer>", "</div><footer>")
    assert main_text(boxed) == main_text(page) != ""


def test_names_inside_the_text_are_read_whole():
    page = PAGE.replace("<p>A second", '<p class="ad-hoc">A second').replace("<br>Next.", '</p><p class="ad">Buy now!</p><div class="site-footer">Us</div>')
    assert main_text(page).splitlines()[2] == "A second paragraph – also long enough to count as text of the article."


# Made-up pages without an article element: markup, and the lines that a reader would mark.
DENSE = "The council met on Monday and agreed on a plan for the old harbour, after years of debate."
UNMARKED = [
    (f"<table><tr><td><a href=1>One</a><br><a href=2>Two</a><br><a href=3>Three</a></td><td><p>{DENSE}<p>{DENSE} Twice.</td></tr></table>", [DENSE, f"{DENSE} Twice."]),
    (f"<div><ul><li><a href=1>Latest</a><li><a href=2>Popular</a></ul></div><div><div><h2>Plan</h2><p>{DENSE}</p><p>Short.</p><p>{DENSE}</p></div></div><div><a href=3>Imprint</a></div>", ["Plan", DENSE, "Short.", DENSE]),
    (f"<div><a href=1>Home</a> <a href=2>Away</a></div><section><p><b>{DENSE}</b><p>{DENSE} <i>So</i> it goes.</section>", [DENSE, f"{DENSE} So it goes."]),
]


@pytest.mark.parametrize("page, lines", UNMARKED)
def test_density_finds_the_text_of_pages_without_an_article(page, lines):
    assert main_text(f"<html><body>{page}</body></html>").splitlines() == lines


@pytest.mark.parametrize("page", ["<div>" * 20_000 + "</span>" * 130_000 + "deep", "<p><table><td>" + "<div>" * 50_000 + "deep"])
def test_broken_pages_take_time_in_proportion_to_their_length(page):
    start = time.process_time()
    assert main_text(page) == "deep"
    assert time.process_time() - start < 30


# Made-up keys and tokens.
KEYS = ["04dbebab91ab85687d33eeaaf9ac699e1188f962", "sk_4fK29dLq81Zx7Pm3Tb6Y", "AKx3m9Pq2Lw8Zt5Rk1Vn7Bs=="]


def test_secrets_are_masked_and_lead_to_shorter_ones(spark):
    texts = [f'set token = "{k}" first' for k in KEYS] + ['set token = "a81f3c" first', "covid19-vaccination-2021-weekly-update and supercalifragilistic words"]
    docs = documents(spark, texts)
    masked = [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ['set token = "<SECRET>" first'] * 3 + ['set token = "<OTHER>" first', texts[-1]]
    found = {r.doc_id: r.found for r in find_personal_data(docs).collect()}
    assert found[0] == "secret:13:53" and found[4] == ""


def test_numbers_before_a_long_list_and_far_words_count(spark):
    # Made-up addresses and numbers.
    texts = [f"please contact user{i}@mail.example today" for i in range(30)]
    texts += ["please contact 030 123 4567 " + "1234 " * 40, "please contact" + " " * 500 + "jo99871 today"]
    found = [r.text for r in mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found[30].startswith("please contact <OTHER> 1234") and "030" not in found[30]
    assert found[31].endswith("<OTHER> today")
