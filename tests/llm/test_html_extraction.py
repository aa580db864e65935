"""Test main text extraction on synthetic and sample HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import reports
from claimloom.llm.html_extraction import (
    extract_main_text,
    select_content_paths_by_host,
)
from claimloom.llm.page_tree import Page
from tests.llm.support import make_dataframe, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"
STORY_HTML = "<p>The first paragraph of the story.</p><p>And the second one.</p>"
STORY_TEXT = "The first paragraph of the story.\nAnd the second one."

CASES = {
    "plain text": ("just  text < 3", "just text < 3"),
    "only boilerplate": (
        "<nav>Home</nav><footer>Imprint</footer><title>Title</title>",
        "",
    ),
    "references": ("<p>a&amp;b&nbsp;&lt;i&gt; &#233;&#x41;\n\t c</p>", "a&b <i> éA c"),
    "inline tags": (
        "<p>un<b>believ</b>able <a href='a>b'>link</a></p>",
        "unbelievable link",
    ),
    "open tags": (
        "<ARTICLE><p><b>one<br>two<p class=ad>buy<p>three</b></i>",
        "one\ntwo\nthree",
    ),
    "scripts": (
        "<p>a<script>x='</p><p>'</script><!-- <p>no -->b<style>p{}</style>",
        "ab",
    ),
    "lists and tables": (
        "<article><ul><li>a<li class=share>no<li>b</ul><table><tr><td>c<td>d</table>e</article>",
        "a\nb\nc\nd\ne",
    ),
    "furniture in an article": (
        "<header><h1>Site</h1></header><article class='post tag-social'><header><h1>Head</h1>"
        f"</header><div class='adSlot'>Buy</div>{STORY_HTML}<aside>More</aside><form>Name</form>"
        "<p hidden>no</p><article>A reader says</article><footer>Tags</footer></article>",
        f"Head\n{STORY_TEXT}",
    ),
    "long comments": (
        f"<div id=main>{STORY_HTML}</div><div id=comments><article>{STORY_HTML * 9}</article></div>",
        STORY_TEXT,
    ),
    "a form around everything": (
        f"<form><div class=menu>Home</div><div class=x><h1>Head</h1>{STORY_HTML}</div></form>",
        f"Head\n{STORY_TEXT}",
    ),
    "a story in two parts": (
        f"<div class=wrap><h1>Head</h1><div class=part>{STORY_HTML}</div><div class=promo>Buy</div>"
        f"<div class=part>{STORY_HTML}</div></div><div>Imprint</div>",
        f"Head\n{STORY_TEXT}\n{STORY_TEXT}",
    ),
    "an unnamed menu": (
        f"<div class=a><ul>{'<li><a>Link</a></li>' * 3}</ul>{STORY_HTML}<p>{'<a>link</a> ' * 3}</div>",
        f"{STORY_TEXT}\nlink link link",
    ),
    "paragraphs as boxes": (
        f"<div class=a><div>{'Long. ' * 30}</div><div>Short.</div></div><div class=b>Imprint</div>",
        "Long. " * 29 + "Long.\nShort.",
    ),
    "chapters": (
        f"<div class=a><section>{STORY_HTML}</section><section><p>End.</section></div><p>Imprint",
        f"{STORY_TEXT}\nEnd.",
    ),
    "a table as layout": (
        f"<table><tr><td><a>Home</a><td>{STORY_HTML}<td>Offers</tr><tr><td>Imprint</table>",
        STORY_TEXT,
    ),
    "code": ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
    "deep nesting": ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    "very long": ("<p>word &#" + "1" * 5000 + "; " + "<a" * 200_000, "word �"),
}


def extract_single_page_text(page_html):
    page = Page(page_html)
    return page.text_at(page.best_path()) if page.best_path() else ""


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_from_single_page(case):
    page_html, expected = CASES[case]
    assert extract_single_page_text(page_html) == expected


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p div article h1 li body nav b &amp; ' = x <!--".split()
        )
    )
)
def test_malformed_html_produces_normalised_lines(fragments):
    text = extract_single_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_host_content_paths_override_page_best_path(spark):
    def make_blog_html(page_id, article, comments):
        return f"<div class='c{page_id} k'>{article}</div><div class=r>{comments}</div>"

    long_comments = "<p>A reader goes on and on.</p>" * 20
    url = "http://blog.example/a"
    pages = [
        (page_id, url, make_blog_html(page_id, STORY_HTML, "Nice"))
        for page_id in range(5)
    ]
    pages += [
        (
            5,
            "HTTPS://me@Blog.Example:80/?b",
            make_blog_html(5, STORY_HTML, long_comments),
        )
    ]
    pages += [
        (6, url, make_blog_html(6, "", long_comments)),
        *[(7, url, f"<main>{STORY_HTML}</main>")] * 3,
    ]
    pages += [
        (8, None, make_blog_html(8, STORY_HTML, long_comments)),
        (9, url, None),
        (None, url, STORY_HTML),
    ]
    pages_df = make_dataframe(spark, pages, PAGES_SCHEMA)

    paths = select_content_paths_by_host(pages_df)
    assert paths.collect() == [
        ("blog.example", ["body/div.c#.k", "body/main", "body/div.r"])
    ]
    rows = extract_main_text(pages_df, paths).collect()
    assert len(rows) == len(pages)
    non_article_texts = {
        row.page_id: row.text for row in rows if row.text != STORY_TEXT
    }
    assert non_article_texts == {
        6: "",
        8: "\n".join(["A reader goes on and on."] * 20),
        9: "",
    }


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(reports.page_texts(spark, sample_dir).collect()) == sorted(expected)
