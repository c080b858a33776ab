"""Tests for main-text extraction from synthetic pages, some deliberately malformed."""

from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from cairnway.llm.html_blocks import extract_blocks
from cairnway.llm.site_templates import extract_main_text
from cairnway.llm.tables import TABLES
from tests.llm.support import generate_text
from tests.support import rows, table

MARKUP_FRAGMENTS = "< > </ <p> </p> <a href> <script> </div> <![ <!-- <? &# & ; x9999999 <svg/> ' =".split()


def extract_page_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = table(
        spark, TABLES["pages"], [(i, *page) for i, page in enumerate(pages)]
    )
    return [
        text for _, text in rows(extract_main_text(pages_df).select("page_id", "text"))
    ]


def test_detects_unmarked_template_by_frequency_per_host(spark, strategy):
    rng = Random(1)
    slogan = "All the news from here"
    teasers = [generate_text(rng, 9) for _ in range(10)]
    quote = generate_text(rng, 20)
    stories = [generate_text(rng, 30) for _ in range(40)]
    articles = [[story, quote] if i < 6 else [story] for i, story in enumerate(stories)]

    def build_page(index: int) -> str:
        story = "".join(f"<p>{paragraph}" for paragraph in articles[index])
        teaser = f"<div class=x{index}><span>{teasers[index % 10]}</span></div>"
        return f"<div id=n{index}>{slogan}</div><div class=y>{story}</div>{teaser}"

    pages = [(f"http://News.example/{i}", build_page(i)) for i in range(40)]
    pages += [("http://copies.example/", build_page(7))] * 20 + [
        (None, build_page(i)) for i in range(30, 40)
    ]
    full_texts = [
        f"{slogan}\n{stories[i]}\n{teasers[i % 10]}"
        for i in [7] * 20 + [*range(30, 40)]
    ]
    assert extract_page_texts(spark, pages) == [*map("\n".join, articles), *full_texts]


def test_removes_low_frequency_ads_on_large_host(spark, strategy):
    def build_story(index: int) -> list[str]:
        return [f"Story {index}", *["A quotation"] * (index < 9)]

    def build_page(index: int) -> str:
        paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in build_story(index))
        return f"<div>{paragraphs}</div><div><span>Offer {index % 120}</span></div>"

    # Each ad and the quotation appear on 9 of 1,080 pages, but only the ads' DOM position
    # consists entirely of repeated text.
    pages = [(f"http://large.example/{i}", build_page(i)) for i in range(1080)]
    actual = extract_page_texts(
        spark, [*pages, ("http://other.example/", build_page(50))]
    )
    assert actual == [
        *("\n".join(build_story(i)) for i in range(1080)),
        "Story 50\nOffer 50",
    ]


def test_removes_article_blocks_only_when_repeated_on_nearly_all_pages(spark):
    def build_page(index: int) -> str:
        frequent_block = "<p>Often</p>" * (index % 2)
        return f"<article><p>Story {index}</p>{frequent_block}<p>Always</p></article>"

    actual = extract_page_texts(
        spark, [("http://a.example/", build_page(i)) for i in range(20)]
    )
    assert actual == [f"Story {i}" + "\nOften" * (i % 2) for i in range(20)]


def test_removes_boilerplate_from_single_page_using_markup(spark):
    cases = {
        """<html><head><title>T</title><style>p{}</style><script>x="</p>"</script><body>
           <header>Site</header><nav><ul><li>Home<li>About</ul></nav><div class="cookieNotice">OK?
           </div><main><article><header><h1>A &amp; B</h1></header><p>One  <b>bo</b>ld&#33;
           \t two<br><p>&lt;3&nbsp;<!-- no --><a href=x>link</a><div class="ad">Buy</div>
           <form>Name <button>Go</button></form><p hidden>no<section id="comments"><article>First!
           </article></section></article></main><aside>More</aside><footer>&copy;""": (
            "A & B\nOne bold! two\n<3 link"
        ),
        "<div><a href=a>Home</a> | <a href=b>Shop</a></div><h1>Title</h1>Text<p>More": (
            "Title\nText\nMore"
        ),
        '<div class="sidebar-layout"><article>In</article><div class="sidebar">no</div>': "In",
        '<div class="page has-sidebar"><p>In<div class="sidebar">no</div>': "In",
        "<table><tr><td>a<td>b<tr><td>c</table></span></div>d<p class='cut": "a\nb\nc\nd",
        "<div>" * 20_000 + "deep &amp" + "</i>" * 20_000: "deep &",
        "<p>line" * 20_000: "\n".join(["line"] * 20_000),
        '<p>In<div id="comments"><article>A much longer comment</article></div>': "In",
        "plain 😀": "plain 😀",
        "<nav>only a menu</nav>": "",
        "": "",
        None: "",
    }
    pages = [(f"http://{i}.example/", html) for i, html in enumerate(cases)]
    assert extract_page_texts(spark, pages) == list(cases.values())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_arbitrary_input_yields_normalised_non_empty_blocks(html):
    for block in extract_blocks(html):
        assert (
            block["text"] == " ".join(block["text"].split()) != ""
            and "subtree" in block
        )
