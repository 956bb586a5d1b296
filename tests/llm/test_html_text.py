"""All HTML pages in this module are synthetic."""

import html
import random
import re

import pytest

from fulfil.llm.html_text import composite_density, extract_main_text, main_text
from fulfil.llm.queries import page_main_text
from tests.builders import read_input_rows
from tests.llm.corpus import collect_by_id, generate_text

LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BOILERPLATE_TEXT = (
    "Readers and advertisers say this at some length, and none of it is the article. "
    * 6
)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{links}</header><div role=dialog>{chatter}</div>
        <main><article><header><h1>{title}</h1></header>{first}<aside>{chatter}</aside>
        <div class=ad>Buy</div>{rest}<footer>Share</footer></article>
        <section id=comments><article><p>{chatter}<p>{chatter}</article></section></main>
        <form><label>Mail<input></label></form><footer>Imprint</footer>""",
    "named divs": """<div id=topNav>{links}</div><div class="cookie-notice"><p>{chatter}</div>
        <div class="layout has-sidebar"><div class=post><header><h1>{title}</h1></header>
        <div>{first}{rest}</div></div>
        <div class=sidebar><p>{chatter}</p>{links}</div></div>
        <div class=comments><p>{chatter}</div>""",
    "nameless divs": """<div>{links}</div><div>We use cookies. <a href=/ok>Agree</a></div>
        <div><div><h1>{title}</h1>{first}<div>{links}</div>{rest}</div>
        <div><h3>More</h3>{links}</div></div>
        <div>(c) 2024 <a href=/a>Terms</a> <a href=/b>Privacy</a></div>""",
    "unnamed comments": """<main><article><h1>{title}</h1>{first}{rest}</article>
        <section><p>{chatter}<p>{chatter}<p>{chatter}</section></main>""",
    "headed comments": """<div><h1>{title}</h1>{first}{rest}
        <div><h2>3 Comments</h2><p>{chatter}<p>{chatter}<p>{chatter}</div></div>""",
    "site name as h1": """<div><div><h1>Site</h1>{links}</div>
        <div><h2>{title}</h2>{first}{rest}</div><div>All about us.</div></div>""",
    "title before": """<nav>{links}</nav><h1>{title}</h1><article>{first}{rest}</article>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{first}{rest}<td>{links}</table>""",
    "sections": """<div>{links}</div><div><h1>{title}</h1><section>{first}</section>
        <section>{rest}</section></div><div>{links}</div>""",
    "form around all": """<form><nav>{links}</nav>
        <main><h1>{title}</h1>{first}{rest}</main></form>""",
    "bare": """<title>Tab</title><nav>{links}</nav><h1>{title}</h1>{first}{rest}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "lengths", [(40, 3, 90, 25), (2, 300), (12, 9), (5,) * 60], ids=len
)
def test_extracts_article_without_boilerplate(layout, lengths):
    rng = random.Random(0)
    title, *paragraphs = (generate_text(rng, n_words) for n_words in (4, *lengths))
    first, *rest = (f"<p>{text}</p>" for text in paragraphs)
    parts = {"title": title, "first": first, "rest": "".join(rest)}
    page = LAYOUTS[layout].format(links=LINKS, chatter=BOILERPLATE_TEXT, **parts)
    assert main_text(page) == "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &#x1F600;\n\t<b>b</b><i>c</i><br>d<p> <p>e",
            "a &amp; 😀 bc d\n\ne",
        ),
        (
            '<p>a<script>x="</p>"</script><!-- <p>no -->b<style>p{}</style><span hidden>c',
            "ab",
        ),
        (
            "<article>a<ul><li>b<li>c <a href=x>d</a></ul>e</article>",
            "a\n\nb\n\nc d\n\ne",
        ),
        ("</div></b>just text <![if x]>", "just text"),
        ("<nav>only furniture</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;" + "<a " * 30_000, "\ufffdA"),
        ("a <" + "<!-- b>" * 30_000, "a <"),
    ],
    ids=[
        "inline",
        "unseen",
        "loose text",
        "broken",
        "no content",
        "deep",
        "tags",
        "comments",
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


def test_links_and_tags_lower_text_density():
    baseline_density = composite_density(400, 4, 0, 0, 0.2)
    assert (
        baseline_density
        > composite_density(400, 16, 0, 0, 0.2)
        > composite_density(400, 16, 300, 8, 0.2)
    )


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, sample_dir):
    actual = collect_by_id(page_main_text(spark, sample_dir))
    for page in read_input_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected_text = "\n\n".join(filter(None, block_texts))
        assert actual[page["page_id"]][1:] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
        assert (
            main_text(re.sub("(</?)(?:article|nav)>", r"\1div>", page["html"]))
            == expected_text
        )


def test_handles_nulls_duplicates_long_pages_and_empty_input(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [
        (None, None, None),
        (1, "u", "<p>𐀀"),
        (1, "u", "<p>𐀀"),
        (2, "v", "<p>word" * 30_000),
    ]
    pages_df = spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], schema
    ).coalesce(1)
    assert extract_main_text(pages_df).drop("text").collect() == [
        (None, None, 0),
        (1, "u", 1),
        (1, "u", 1),
        (2, "v", 6 * 30_000 - 2),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
