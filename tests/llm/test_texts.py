"""Page texts and personal data against plain versions."""

import re

import pytest

from tests.llm.rows import LONG, documents
from tidemark.llm import html_text, personal_data

# A made-up page with the usual parts around its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, please agree to all of them now.</div>
<article><h1>Head &amp; line</h1><p>First <b>long</b> paragraph of the article, with
 several   words in it&#8230;</p><p>Yes.<p>An open paragraph<br>with a break and more words.
<script>var x = "</p>";</script><form><input><button>Send</button></form></article>
<section class="comments"><p>A reader's long comment that has nothing to do with the text.</p>
</section><aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == (
        "Head & line\nFirst long paragraph of the article, with several words in it…\nYes.\n"
        "An open paragraph with a break and more words.")


BODY = "<p>" + "Many words of the long body. " * 20


@pytest.mark.parametrize("page", [
    f"<article><h1>Title</h1><p>Intro</p><div>{BODY * 9}</div><p>End</article>",
    f"<article><h1>Title</h1><p>Intro</p>{'<p>Short' * 9}<section>{BODY * 9}</section></article>",
    f"<div><h1>Title</h1><p>Intro</p><blockquote>{BODY * 9}</blockquote><p>End</p></div>",
    f"<h1>Title</h1><p>Intro</p><ul>{BODY.replace('<p>', '<li>') * 9}</ul><p>End</p>"])
def test_lines_beside_a_long_block_stay(page):
    lines = html_text.main_text(page).split("\n")
    assert lines[:2] == ["Title", "Intro"] and len(lines) == page.count("<p>") + page.count("<li>") + 1


@pytest.mark.parametrize("wrapper", [
    'div class="content with-sidebar"', 'div class="no-sidebar"', 'div id="comment-free"',
    'div class="modal"', 'div role="banner"', "form", 'section class="header"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_named_like_menus_keep_the_text(wrapper, inner):
    beside = '<div class="share">Share this</div><ul class="comments"><li>A comment</ul>'
    page = (f'<body><{wrapper}><{inner}><h1 class="page-header">Title</h1>{BODY * 3}</{inner}>'
            f"{beside}</{wrapper.split()[0]}>{beside}")
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "Title" and len(lines) == 4


MENU = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(12))
TEXT = f"<h1>Title</h1><p>Intro</p>{BODY * 4}"


@pytest.mark.parametrize("page", [
    f"<div><ul>{MENU}</ul>{TEXT}<div><ul>{MENU}</ul></div></div>",  # no name tells that these are menus
    f"<article><ul>{MENU}</ul>{TEXT}</article><div><ul>{MENU}</ul></div>",
    f"<div><article>{TEXT}</article><div>{BODY * 6}</div></div>",
    *(f'<article>{TEXT}<div class="{name}">{BODY}</div></article>'
      for name in ("ad-slot", "sidebar-left", "cookiebar", "site-footer")),
    *(f'<div>{TEXT}<div class="{name}">{BODY}</div></div>' for name in ("ad-slot", "site-footer"))])
def test_parts_beside_the_text_go(page):
    lines = html_text.main_text(page).split("\n")
    assert lines[:2] == ["Title", "Intro"] and len(lines) == 6 and "Part" not in "".join(lines)


def test_links_inside_the_text_stay():
    page = f"<div>{TEXT}<p><a href=x>A linked line</a></p>{BODY * 2}</div>"
    assert "A linked line" in html_text.main_text(page).split("\n")


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>" * 2000 + "deep" + "</div>" * 50),
            (5, f"<p>{LONG}"), (6, "<nav><p>menu"), (7, "a < b &lt; c <"), (8, "<!-- x --><br>")]
    pages = documents(spark, rows).withColumnRenamed("source", "main_text")  # a clashing name
    got = {r.doc_id: r.main_text for r in html_text.extract(pages, "text").collect()}
    assert [got[i] for i in (1, 2, 3, 4, 6, 8)] == ["", "", "plain words", "deep", "", ""]
    assert got[5] == LONG
    assert got[7].startswith("a < b < c")


# All made up: no real person, account or machine.
PRIVATE = [
    "Mail a.b@c.example, a@b.c-d@e.f or x@y.",
    "ip 10.0.0.1 and 300.1.1.1, 1.2.3.4.5.6.7.8 or 007.08.0255.1",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 1 2 3",
    "tel +49 (30) 123-4567. or +1 2",
    "iban DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00",
    "é漢 a@b.cd 😀 c@d.ef", "", "9" * 60_000, "a" * 60_000 + "@", "+1" + " 2" * 30_000]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _checked(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(spark):
    rows = [*enumerate(PRIVATE), (99, None)]
    got = {r.doc_id: r.found for r in personal_data.find(documents(spark, rows)).collect()}
    for i, text in rows:
        want = [] if not text or len(text) > 50_000 else sorted(
            (m.start(), m.end(), kind) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text) if _checked(kind, m[0]))
        assert sorted((s.start, s.end, s.kind) for s in got[i] if s.kind != "iban") == want
    assert [s.value for s in got[4] if s.kind == "iban"] == ["DE89 3704 0044 0532 0130 00"]


def test_words_before_a_span_move_its_score(spark):
    rows = [(1, "my card 4111111111111111"), (2, "x 4111111111111111"), (3, "isbn 4111111111111111")]
    got = {r.doc_id: r.found[0].score for r in personal_data.find(documents(spark, rows)).collect()}
    assert got[1] > got[2] > got[3]
