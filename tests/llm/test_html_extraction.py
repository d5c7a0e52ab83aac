"""Test text extraction on pages built around known articles. Sites, texts and malformed markup are synthetic."""

import html
import random
import re

import pytest

from millrace.llm import queries
from millrace.llm.html_extraction import extract_main_text
from millrace.llm.page_outline import Outline
from tests.support import run_duckdb_query, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = "All of this site is subject to the same very long terms. " * 30

TEMPLATES = {
    # This site's boilerplate can only be distinguished from its articles by comparing pages.
    "plain.example": f"""<div><p>{LEGAL_BOILERPLATE}</p></div><div><h1>{{title}}</h1>{{first}}<div>Buy issue {{no}}</div>
        {{rest}}</div><div><p>{{noise}}</p></div><div><p>{LEGAL_BOILERPLATE}</p></div>Printed on day {{no}}""",
    "tables.example": f"""<table><tr><td><a href=/>Home</a> <a href=/n>{{noise}}</a>
        <td><h1>{{title}}</h1>{{first}}{{rest}}<td>{LEGAL_BOILERPLATE}<td><p>{{noise}}</table>""",
    "opaque.example": """<div class=k1>Welcome</div><div class=k2><h1>{title}</h1><div class=k3>{first}</div>
        <div class=k4>{advert}</div><div class=k3>{rest}</div><div class=k4>Sign up today</div></div>
        <div class=k5><div class=k6><b>Ann</b><p>{noise}</div><div class=k6><b>Bo</b><p>{noise} too</div></div>""",
    "marked.example": """<header><h1>The Site</h1></header><div class="page with-sidebar"><article>
        <header><h1>{title}</h1>by {noise}</header>{first}<p class=ad>{noise}<form>{noise}</form>{rest}
        <section id=comments><article>{noise}</article></section></article><aside>{noise}</aside></div>""",
    "wrapped.example": """<form><div id=menu>{noise}</div><div><h1><a href=/>{title}</a></h1>{first}{rest}</div>
        <div class=cookie-notice>{noise}</div></form>""",
}


def make_page(host: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    rng = random.Random(f"{host}{page_number}")

    def make_sentence(n_words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n_words))

    title = make_sentence(8)
    paragraphs = [make_sentence(40) for _ in range(rng.randrange(2, 7))]
    paragraphs.append("A closing line that every article has.")
    first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
    rest.append(f"<table><tr><td>Score<td>{page_number}</table>")
    fields = {
        "first": first,
        "rest": "".join(rest),
        "noise": make_sentence(8),
        "advert": ["Tea", "Jam", "Ink"][page_number % 3],
    }
    return TEMPLATES[host].format(title=title, no=page_number, **fields), "\n\n".join(
        [title, *paragraphs, "Score", str(page_number)]
    )


def test_learns_templates_per_site_despite_duplicate_pages(table, at_scale):
    pages = [
        (f"https://{host}/{i}", *make_page(host, i))
        for host in TEMPLATES
        for i in [*range(12), *[0] * 30]
    ]
    pages += [
        (f"http://only.{host}", *make_page(host, 0))
        for host in ("marked.example", "wrapped.example")
    ]
    extracted = extract_main_text(
        table(PAGE_SCHEMA, [(i, url, page) for i, (url, page, _) in enumerate(pages)])
    )
    assert collect_sorted_rows(extracted) == [
        (i, url, article) for i, (url, _, article) in enumerate(pages)
    ]


def test_extracts_article_despite_boilerplate_like_markup(table):
    article = "<h1>Title</h1><p>The whole story.</p>"
    aside = "<div class='box sidebar'>Elsewhere</div>"
    pages = [
        f"<main><article class='post tag-social has-comments'>{article}</article><p>Top</p>{aside}</main>",
        f"<main><div class=content-sidebar-wrap><article>{article}</article>{aside}</div></main>",
        f"<main><form><article>{article}<div class=category-menu>All topics</div></article></form></main>",
    ]
    extracted = extract_main_text(
        table(
            PAGE_SCHEMA, [(i, f"//{i}.example", page) for i, page in enumerate(pages)]
        )
    )
    assert collect_sorted_rows(extracted.select("text")) == [
        ("Title\n\nThe whole story.",)
    ] * len(pages)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&#33; &eacute;&nbsp;\n c</p>", ["a &lt; b! é c"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};&#{'0' * 5000};", ["A\ufffd\ufffd"]),
        (
            "<P>un<b>bro</b>ken<br>line<br> <br>next<p>last",
            ["unbroken line", "next", "last"],
        ),
        (
            '<script>"</p><p>no"</script><!-- <p>no --><style>no</style>yes<title>no',
            ["yes"],
        ),
        ('1 < 2 <a title="a > b" href=it\'s>and</a> 3 > 2', ["1 < 2 and 3 > 2"]),
        ("</div><ul><li>a<li>b<ul><li>c</ul></ul>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            '<p hidden>no<p>yes<span style="display: none">no</span><button>no</button><svg/>!',
            ["yes!"],
        ),
        ("<div>" * 5000 + "deep" + "<b" * 5000, ["deep"]),
    ],
    ids=[
        "references",
        "long references",
        "breaks",
        "raw text",
        "angles",
        "lists",
        "unseen",
        "deep",
    ],
)
def test_parses_text_blocks(page, blocks):
    assert [text for _, text in Outline("host", page).blocks] == blocks


def test_handles_edge_case_rows(table):
    lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "x.example", "<nav>menu</nav><article></article><div class=ad>buy</div>"),
    ]
    rows += [(None, "::", "bare text")] * 2 + [
        (4, "//long.example", "".join(f"<p><b>{line}" for line in lines))
    ]
    extracted = extract_main_text(
        table(PAGE_SCHEMA, rows, clashing="text row layout no")
    )
    assert extracted.columns == ["page_id", "url", "row", "layout", "no", "text"]
    expected = [(None, "bare text")] * 2 + [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n\n".join(lines)),
    ]
    assert collect_sorted_rows(extracted.select("page_id", "text")) == expected
    assert extract_main_text(table(PAGE_SCHEMA, [])).count() == 0


def test_query_returns_each_article_element(spark, medium_data):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        run_duckdb_query(medium_data, "SELECT page_id, url, html FROM pages")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, medium_data)) == expected
