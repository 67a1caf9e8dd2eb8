"""Test main text extraction on synthetic HTML pages with various layouts."""

from __future__ import annotations

import html
import re

from telemere.llm import plans
from telemere.llm.html_text import extract_main_text
from tests.llm.corpora import generate_text

ONE, TWO, NOISE = (" ".join(generate_text(60, seed).split()) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/a?x>1'>Some section</a>" * 12 + "</ul>"
BODY_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.</p><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nYes.\n{TWO}\nEnd."

EXPECTED_TEXT_BY_HTML = {
    f"<header>{NOISE}</header><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article><aside>{NOISE}</aside><p>{NOISE}": ARTICLE_TEXT,
    f"<div>{MENU_HTML}</div><div>We use biscuits.</div><div>{BODY_HTML}</div><div>All rights reserved.</div>": ARTICLE_TEXT,
    f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>Buy now</table><div>Imprint</div>": ARTICLE_TEXT,
    f"<body class=sidebar><div class='has-sidebar'>{BODY_HTML}</div><div id=readerComments><p>{NOISE * 4}</div>": ARTICLE_TEXT,
    f"<main><article>{BODY_HTML}</article><section class=comments><article>{NOISE}</article></section></main>": ARTICLE_TEXT,
    f"<form><div>{NOISE}</div><article>{BODY_HTML}<form>Write<textarea><p>x</textarea></form></article></form>": ARTICLE_TEXT,
    f"<head><title>{NOISE}</title><STYLE>p{{}}</STYLE><script>'</p>{NOISE}'</script><!--<p>{NOISE}-->{BODY_HTML}": ARTICLE_TEXT,
    f"<article><header><h1>Title</h1></header><p>{ONE}<div class=ad>{NOISE}</div><p hidden>x<p>End.": (
        f"Title\n{ONE}\nEnd."
    ),
    f"<a name=top><div id=header>{NOISE}</div><div class='post comments-open'><div class=post-header>{BODY_HTML}": ARTICLE_TEXT,
    f"<div><div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div>": f"{ONE}\nYes.\n{TWO}",
    "<p> a &amp;lt; <b>b</b>c\n\t&#233;&nbsp;&euro; <a href=x>link</a> 1 < 2<br>next</i></div>": (
        "a &lt; bc é € link 1 < 2\nnext"
    ),
    f"<div class=ad>{NOISE}</div><article><p>Hi</article><footer>{NOISE}</footer>": "Hi",
    "<article>" + f"<p>{ONE}</p>" * 3000: "\n".join([ONE] * 3000),
    "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";" + "<a b='" * 20_000: "deep �",
    "no markup at all": "no markup at all",
    f"<nav>{MENU_HTML}</nav>{MENU_HTML}<script>never closed": "",
    "": "",
    None: "",
}


def test_extracts_article_text_from_all_layouts(spark):
    pages_df = spark.createDataFrame(
        [(page,) for page in EXPECTED_TEXT_BY_HTML], "html string"
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == list(
        EXPECTED_TEXT_BY_HTML.values()
    )


def test_restricts_extraction_to_element_only_if_it_contains_main_content(spark):
    teaser = "<article class=card><h2>Read next</h2><p>A short teaser.</p></article>"
    layouts = [
        f"<main>{BODY_HTML}</main>{teaser}",
        f"{teaser}<main>{BODY_HTML}</main>",
        f"<div>{BODY_HTML}</div>{teaser}",
        f"{teaser}<div>{BODY_HTML}</div>",
        f"<main>{teaser}<div>{BODY_HTML}</div>{teaser * 100}</main>",
        f"<main>Welcome.</main><div>{BODY_HTML}</div>",
        f"<main>{teaser * 100}</main><div>{BODY_HTML}</div>",
        f"{teaser}<article>{BODY_HTML}</article>",
    ]
    pages_df = spark.createDataFrame([(page,) for page in layouts], "html string")
    assert [row.text for row in extract_main_text(pages_df).collect()] == [
        ARTICLE_TEXT
    ] * len(layouts)


def test_keeps_text_dense_article_alongside_longer_text(spark):
    layouts = [
        f"<article>{BODY_HTML}</article><{tag}>{f'<p>{NOISE}' * 4}</{tag}>"
        for tag in ("div", "main")
    ]
    pages_df = spark.createDataFrame([(page,) for page in layouts], "html string")
    assert {row.text for row in extract_main_text(pages_df).collect()} == {
        "\n".join([ARTICLE_TEXT, *[NOISE] * 4])
    }


def test_page_texts_match_article_element_text(spark, site):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in plans.read_table(spark, site, "pages").collect()
    }
    actual_rows = plans.page_texts(spark, site).collect()
    assert {row.page_id: row.text for row in actual_rows} == expected
    assert all(row.n_chars == len(row.text) for row in actual_rows)
