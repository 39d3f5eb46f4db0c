"""Tests for wrapper inference and main-text extraction on synthetic pages, some deliberately malformed."""

import html
import random
import re
from collections import Counter

import pytest

from playtally.llm import extraction, queries
from playtally.llm.article import extract_article_text
from playtally.llm.markup import parse
from playtally.llm.wrappers import MAX_TERMS, Term
from tests.llm.corpus import (
    extra_columns_preserved,
    table,
    with_conflicting_columns,
    words,
)

COOKIE_NOTICE = "We use small files to remember you, and by staying here you agree to all of them and to our terms."
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>"
    "{body}<aside>{advert}</aside></article><section id=comments>{comments}</section></main><footer>{footer}</footer>",
    "named": "<div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=cookie-bar><p>{notice}</div>"
    "<div class=post><h1>{title}</h1>{body}<div class=ad>{advert}</div></div>"
    "<div class=sidebar><p>{advert}</div></div>",
    "opaque": "<div class=q>{menu}</div><div class=r><p>{notice}</div><div class=s><div class=t><h1>{title}</h1>"
    "<div class=u>{body}<div class=v>{notice}</div><div class=w>{menu}</div></div></div>"
    "<div class=x><h3>Readers say</h3>{comments}</div><div class=y>{advert}</div></div><div class=z>{footer}</div>",
    "unnamed": "<div>{menu}</div>{banner}<div><p>{notice}</p></div><div><h1>{title}</h1>{body}</div>"
    "<div>{comments}</div><div>{footer}</div>",
    "misnamed": "<div class=content-sidebar-wrap><div class=k><h1>{title}</h1>{body}"
    "<div class=m><h3>Readers say</h3>{comments}</div></div><div class=n>{menu}</div></div><div class=o>{footer}</div>",
    "table": "<form><table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{footer}"
    "</table></form>",
}


def infer_page_wrapper(pages: list[str]) -> Term:
    wrapper, *others = (Term.of(parse(page), hash(page)) for page in pages)
    for other in others:
        wrapper.absorb(other)
    return wrapper


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(words(rng, rng.randint(min_words, max_words)))

    title = make_text(2, 8)
    paragraphs = [make_text(5, 90) for _ in range(rng.randint(1, 7))]
    templates = ["<p>{}</p>"] * 4 + ["<p><b>{}", "<h2>{}</h2>", "<ul><li>{}</ul>"]
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(
            rng.choice(templates).format(paragraph) for paragraph in paragraphs
        ),
        menu=f"<ul>{''.join(f'<li><a href=/>{make_text(1, 3)}</a>' for _ in range(rng.randint(3, 9)))}</ul>",
        comments="".join(
            f"<div><div>{make_text(1, 2)}</div><p>{make_text(5, 60)}</p></div>"
            for _ in range(rng.randint(0, 9))
        ),
        banner=rng.choice(["", f"<div><a href=/>{make_text(3, 9)}</a></div>"]),
        advert=make_text(5, 20),
        footer=make_text(5, 20),
        notice=COOKIE_NOTICE,
    )
    return page, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    "pages, expression",
    [
        (["<h1>a</h1><p>b", "<h1>a</h1><p>c"], "<h1>LITERAL</><p>SLOT</>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>LITERAL</>)?<p>SLOT</>"),
        (["<li>a", "<li>b<li>c<li>d"], "(<li>SLOT</>)+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(<dt>SLOT</><dd>SLOT</>)+"),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "<div>LITERAL</><div>SLOT</>",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "((<div>SLOT</>)?)+"),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(pages, expression):
    assert (
        str(infer_page_wrapper(pages))
        == str(Term.from_json(infer_page_wrapper(pages).to_json()))
        == f"<page>{expression}</>"
    )


def test_inferred_wrapper_matches_every_input_page():
    rng = random.Random(0)
    for _ in range(1500):
        pages = [
            "".join(
                f"<{tag}></{tag}>"
                for tag in rng.choices(["p", "h2", "ul", "div"], k=rng.randint(0, 5))
            )
        ]
        pages += [
            "".join(f"<{tag}></{tag}>" for tag in rng.choices(["p", "h2", "div"], k=4))
            for _ in range(2)
        ]
        pattern = str(infer_page_wrapper(pages))
        assert all(
            re.fullmatch(pattern, f"<page>{re.sub('</[^>]*>', '</>', page)}</>")
            for page in pages
        ), pages


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_merged_across_partitions_extracts_articles(layout):
    rng = random.Random(layout)
    pages, articles = zip(*(generate_page(rng, layout) for _ in range(60)))
    wrapper = infer_page_wrapper(pages[:25])
    wrapper.absorb(infer_page_wrapper(pages[25:]))
    assert [extract_article_text(parse(page), wrapper) for page in pages] == list(
        articles
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<p>a&amp;lt; &#x1F3AE;&nbsp;\n b<br>c<i>d</i></p><p>e", "a&lt; 🎮 b cd e"),
        (
            "<title>t</title><script>x='</p>'</SCRIPT><style>p{}</style><!-- <p>c --><p title='>'>kept",
            "kept",
        ),
        (
            "<article><p>see <a href=/>this</a> <span class=ad>buy</span> now<p hidden>no</article>",
            "see this now",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<nav>only a menu</nav><footer>and this", ""),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article><table><tr><th>a<th>b<tr><td>c<td><a href=/>d</a></table></article>",
            "a b c d",
        ),
        (
            "<div><section id=a><p>a much longer part</section><section id=b><p>end</section>",
            "a much longer part end",
        ),
        (
            "<div><div>a much longer paragraph</div><div>end</div></div>",
            "a much longer paragraph end",
        ),
    ],
    ids=range(10),
)
def test_single_page_extraction_handles_malformed_markup(page, text):
    assert extract_article_text(parse(page), infer_page_wrapper([page])) == text


def test_wrapper_size_is_bounded_with_unique_css_classes_per_page():
    pages = [
        f"<nav>menu</nav><div class={name}><p>text of {name}"
        for name in words(random.Random(1), 700)
    ]
    wrapper = Term.from_json(infer_page_wrapper(pages).to_json())
    assert str(wrapper).count("</>") <= MAX_TERMS
    assert all(
        page.endswith(">" + extract_article_text(parse(page), wrapper))
        for page in pages
    )


def test_handles_edge_case_rows_for_large_and_small_hosts(spark, monkeypatch):
    monkeypatch.setattr(extraction, "_MOST_LARGE_HOSTS", 4)
    monkeypatch.setattr(extraction, "_FAN_IN", 3)
    rng = random.Random(2)
    rows = [
        (f"https://User@BIG.example:80/{i}", *generate_page(rng, "opaque"))
        for i in range(30)
    ]
    rows += [
        (None, "<p>no address", "no address"),
        ("a.example", None, ""),
        ("://", "", ""),
    ]
    rows += [
        (
            "http://copies.example",
            "<article><p>always the same</article>",
            "always the same",
        )
    ] * 4
    rows += [
        (
            "http://near.example",
            f"<div class=ad>{i}</div><div><p>one story</div>",
            "one story",
        )
        for i in range(4)
    ]
    rows += [
        (
            "http://long.example",
            "<article>" + "<p>on and on" * 20_000,
            " ".join(["on and on"] * 20_000),
        )
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "url string, html string, wanted string")
    )
    actual = extraction.extract_main_text(pages_df).collect()
    assert Counter((row.url, row.html, row.text) for row in actual) == Counter(
        rows
    ) and extra_columns_preserved(actual)
    assert extraction.extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = {
        row.page_id: extract_expected_text(row.html)
        for row in queries.read_table(spark, sample_dir, "pages").collect()
    }
    actual = {
        row.page_id: row[2:]
        for row in queries.extract_page_texts(spark, sample_dir).collect()
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}
