"""Test main-text extraction from HTML. All sites, notices and comments are synthetic."""

import random

import pytest

from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.llm.plainly import prose
from tickloom.llm.wrappers import extract_main_text, extract_host_texts

PAGES_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "We use cookies to make this site work, and by reading on you agree to all of our many terms. "
    * 3
)

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><div class='ad'>{advert}</div><main><article><header>"
        "<h1>{title}</h1></header>{body}<footer>{advert}</footer></article><section id='comments'>{comments}</section>"
        "</main><aside>{advert}</aside><footer>{notice}</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id='topMenu'>{menu}</div><div class='post post-{n}'><h1>{title}</h1>"
        "<div class='post-body'>{body}<div class='share-box'>{advert}</div></div></div>"
        "<div class='reader_comments'>{comments}</div></div><div class='cookie-notice'>{notice}</div>"
    ),
    "obscure": (
        "<div class='xa'>{menu}</div><div class='xb'>{notice}</div><div class='xc'><div class='xd'>"
        "<h1>{title}</h1>{body}<p>Thanks for reading!</p></div>"
        "<div class='xe'>{advert}</div><div class='xf'>{comments}</div></div>"
    ),
    "bare": (
        "<div>{menu}</div>{sometimes}<div><div><h1>{title}</h1>{body}</div><div>{advert}</div></div><div>{notice}</div>"
    ),
    "table": (
        "<form><table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}"
        "<tr><td>Page {n}</table></form>"
    ),
}


def make_line(seed, word_count):
    return " ".join(prose(seed, word_count).split())


def make_page(layout, n):
    """Return a synthetic page's HTML and its expected main text."""
    title = make_line(("title", n), 5)
    paragraphs = [make_line((n, k), (2, 40, 70)[(n + k) % 3]) for k in range(n % 5 + 1)]
    comments = (
        f"<div><div>reader{n}{k}</div><p>{make_line(('comment', n, k), 35)}</p></div>"
        for k in range(n % 7)
    )
    html = LAYOUTS[layout].format(
        n=n,
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>",
        menu="<ul>"
        + "".join(
            f"<li><a href='/{k}'>{make_line((n, 'menu', k), 2)}</a>" for k in range(5)
        )
        + "</ul>",
        advert=make_line(("advert", n), 9),
        comments="".join(comments),
        notice=COOKIE_NOTICE,
        sometimes=f"<div>{make_line(('banner', n), 6)}</div>" * (n % 2),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{html}",
        "\n".join([title, *paragraphs]),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    html_pages, articles = zip(*(make_page(layout, n) for n in range(20)))
    assert extract_host_texts(html_pages) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extracts_article_from_single_page_or_exact_duplicates(layout):
    html, article = make_page(layout, 3)
    assert extract_host_texts([html]) == [article]
    assert extract_host_texts([html] * 5) == [article] * 5


def test_article_revisions_are_not_treated_as_boilerplate():
    articles = [
        ["Same title", make_line("same", 80), f"Updated {n} times."] for n in range(6)
    ]
    html_pages = [
        "<div><h1>Site</h1></div><article><h1>{}</h1><p>{}<p>{}".format(*article)
        for article in articles
    ]
    assert extract_host_texts(html_pages) == [
        "\n".join(article) for article in articles
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x263A; \n\t<b>c</b><i>d<p>1 < 2",
            "a &lt; b ☺ cd\n1 < 2",
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes<br>too',
            "yes\ntoo",
        ),
        (
            "<p>seen</p><p hidden>no</p><div style='display: none'><p>no</div></span></div>after",
            "seen\nafter",
        ),
        (
            "<p>See <a href=/x>this</a> and more of it.<p><a href=/y>Only a link</a>",
            "See this and more of it.\nOnly a link",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut off<a href='", "cut off"),
        ("<div>" * 3_000 + "deep", "deep"),
        ("<" * 50_000, "<" * 50_000),
        (f"&#{'9' * 5_000}; &#{'0' * 5_000}65; &#0; &#233;", "\ufffd A \ufffd é"),
    ],
    ids=range(9),
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extract_host_texts([html]) == [text]


def test_learns_templates_per_host_and_splits_large_hosts(spark, at_scale):
    pages = [
        (layout, n, *make_page(layout, n))
        for layout, count in (("obscure", 120), ("bare", 15))
        for n in range(count)
    ]
    rows = [
        (i, f"https://{layout}.example.com/{n}", html)
        for i, (layout, n, html, _) in enumerate(pages)
    ]
    result = (
        extract_main_text(
            spark.createDataFrame(rows, PAGES_SCHEMA), group_bytes=100_000
        )
        .orderBy("page_id")
        .collect()
    )
    assert list(map(tuple, result)) == [
        (*row[:2], article, len(article)) for row, (*_, article) in zip(rows, pages)
    ]


def extract_page_texts(spark, hosts, **options):
    """Return each page's main text in input order, given one list of HTML pages per host."""
    pages = [
        (f"https://site{host}.example.com/", html)
        for host, html_pages in enumerate(hosts)
        for html in html_pages
    ]
    pages_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(pages)], PAGES_SCHEMA
    ).repartition(3)
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@pytest.mark.parametrize("group_bytes", [1, 2**30])
def test_template_detection_uses_all_host_pages_regardless_of_group_size(
    spark, group_bytes
):
    hosts = [[make_page(layout, n) for n in range(20)] for layout in LAYOUTS]
    texts = extract_page_texts(
        spark, [[html for html, _ in host] for host in hosts], group_bytes=group_bytes
    )
    assert texts == [article for host in hosts for _, article in host]


def make_random_markup(layout_rng, page_rng, depth=3):
    """Generate random HTML: `layout_rng` picks the structure; `page_rng` varies text and omits or repeats elements."""
    if not depth or layout_rng.random() < 0.2:
        text = make_line(
            page_rng.randrange(layout_rng.choice([1, 1, 2, 99])),
            layout_rng.choice([2, 9, 30]),
        )
        return layout_rng.choice(
            ["<p>{}</p>", "<p>{}</p>", "<h1>{}</h1>", "<a>{}</a><br>", "{}<br>"]
        ).format(text)
    tag = layout_rng.choice(
        [
            "div",
            "div",
            "div class=xa",
            "div class=side",
            "section",
            "header",
            "main",
            "blockquote",
        ]
    )
    inner_html = "".join(
        make_random_markup(layout_rng, page_rng, depth - 1)
        for _ in range(layout_rng.randint(1, 3))
    )
    return f"<{tag}>{inner_html}</{tag.split()[0]}>" * page_rng.choice(
        [0, 1, 1, 1, 1, 1, 1, 3]
    )


def test_distributed_extraction_matches_in_memory_on_irregular_layouts_duplicates_and_revisions(
    spark,
):
    hosts = [
        [
            f"<article><h1>Title</h1><p>{make_line('same', 80)}<p>Updated {n} times."
            for n in range(6)
        ]
    ]
    for host in range(60):
        rng_pairs = [
            (random.Random(host), random.Random(f"{host} {n % 9}"))
            for n in range(host % 12 + 1)
        ]
        hosts.append(
            [
                make_random_markup(*pair) + make_random_markup(*pair)
                for pair in rng_pairs
            ]
        )
    assert extract_page_texts(spark, hosts, group_bytes=1) == [
        text for host in hosts for text in extract_host_texts(host)
    ]


def test_extraction_handles_nulls_duplicate_rows_long_pages_and_conflicting_columns(
    spark,
):
    rows = [
        (None, "//a.example.com", "<p>😀"),
        (1, None, None),
        (2, "not a url", ""),
        (3, None, "<p>same"),
        (3, None, "<p>same"),
    ]
    rows.append(
        (
            4,
            "http://b.example.com",
            "".join(f"<p>{text}</p>" for text in LONG_TEXT.split("\n")),
        )
    )
    result = (
        extract_main_text(
            with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in ("😀", "", "", "same", "same", LONG_TEXT)
    ]


def test_extraction_handles_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
