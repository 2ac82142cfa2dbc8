"""Test article extraction on synthetic sites, and that wrappers match all their source pages."""

import re
from functools import reduce
from random import Random

import pytest
from pyspark.sql.functions import lit

from hearthledger.llm.html_extraction import extract_main_text, infer_wrappers
from hearthledger.llm.html_tokens import END, TextBlock, StartTag, tokenize
from hearthledger.llm.main_text import find_main_blocks
from hearthledger.llm.wrappers import (
    TEXT,
    from_json,
    generalise,
    infer_page_wrapper,
    to_json,
    prune_wrapper,
)
from tests.llm.corpus import TextGenerator
from tests.support import create_df, collect_sorted_rows

BOILERPLATE_TEXT = "All rights are reserved by the owners of this site. " * 12

# The first site uses semantic markup. The others need cross-page comparison to detect boilerplate.
SITE_TEMPLATES = {
    "named": """<!doctype html><html><head><title>{title}</title><style>p{{}}</style></head><body>
        <div class="page has-sidebar"><header><h1>Gazette</h1></header><nav>{menu}</nav>
        <div id="cookieNotice">{aside}</div><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad-slot">{aside}</div><form><label>Mail</label><input></form></article>
        <section class="comments">{comments}</section></main><aside>{aside}</aside></div>
        <script>if (a < b) write("</p><p>no</p>")</script><footer>{small_print}</footer>""",
    "coded": """<div class="k1">{menu}</div><div class="x"><div class="y"><h1>{title}</h1>{body}
        <div class="z">Tell a friend</div></div><div class="w">{comments}</div></div>
        <div class="v">{aside}</div><div class="u"><p>{small_print}</p></div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1>{body}<div>Tell a friend</div></div>
        <div>{small_print}</div>""",
    "blog": """<div id="top"><h1><a href="/">Blog</a></h1></div><div id="a1"><h1>{title}</h1></div>
        <div id="b"><div class="entry-content">{body}</div><div><h3>{count} so far</h3>{comments}
        {comments}{comments}</div></div><div id="c">{menu}{aside}</div><p>{small_print}""",
    "tabled": """<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD>{aside}
        <TR><TD>{small_print}</TABLE>""",
}


def generate_site_page(generator, site):
    title = generator.text(4)
    lines = [
        generator.text(generator.random.randint(5, 60))
        for _ in range(generator.random.randint(1, 7))
    ]
    line_templates = (
        "<p>{}</p>",
        "<p>{}",
        "<p><b>{}</p>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
    )
    links = (
        f"<li><a href='/{word}'>{word}</a>" for word in generator.words(len(lines) + 2)
    )
    comment_template = '<div class="r"><div class="s">{}</div><p>{}</p></div>'
    comments = (
        comment_template.format(generator.text(1), generator.text(25))
        for _ in lines[1:]
    )
    page = SITE_TEMPLATES[site].format(
        title=title,
        body="".join(
            generator.random.choice(line_templates).format(line) for line in lines
        ),
        menu=f"<ul>{''.join(links)}</ul>",
        aside=generator.text(8),
        comments="".join(comments),
        count=len(lines),
        small_print=BOILERPLATE_TEXT,
    )
    return page, "\n".join([title, *lines])


def create_pages_df(spark, rows, num_partitions=3):
    pages_df = create_df(
        spark, "page_id long, url string, html string", rows
    ).repartition(num_partitions)
    return pages_df.withColumns(
        dict.fromkeys(("text", "host", "wrapper", "lane"), lit("extra"))
    )


def induce_page_wrapper(*pages):
    return reduce(
        generalise,
        (from_json(to_json(infer_page_wrapper(tokenize(page)))) for page in pages),
    )


def extract_page_text(page):
    tokens = tokenize(page)
    lines = [token.text for token in tokens if isinstance(token, TextBlock)]
    return "\n".join(
        lines[index] for index in find_main_blocks(infer_page_wrapper(tokens))
    )


def test_extracts_exact_article_text_from_each_site(spark):
    generator = TextGenerator(40)
    sites = [*SITE_TEMPLATES] * 12 + ["coded"] * 150
    samples = [generate_site_page(generator, site) for site in sites]
    rows = [
        (n, f"https://{site}.test/{n}", samples[n][0]) for n, site in enumerate(sites)
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == [(n, text) for n, (_, text) in enumerate(samples)]


def test_wrappers_are_independent_of_partitioning_and_reusable_across_crawls(
    spark, monkeypatch
):
    monkeypatch.setattr("hearthledger.llm.html_extraction._LANE_WRAPPERS", 4)
    generator = TextGenerator(41)
    rows = [
        (n, "http://Bare.test/", generate_site_page(generator, "bare")[0])
        for n in range(40)
    ]
    wrappers_df = infer_wrappers(create_pages_df(spark, rows))
    ((host, wrapper),) = collect_sorted_rows(wrappers_df)
    assert (host, from_json(wrapper).pages) == ("bare.test", 40)
    assert collect_sorted_rows(
        infer_wrappers(create_pages_df(spark, rows[::-1], 1))
    ) == [(host, wrapper)]

    page, text = generate_site_page(generator, "bare")
    new_pages_df = create_pages_df(
        spark, [(1, "http://bare.test/new", page), (2, "http://other.test/", page)]
    )
    with_wrapper, without_wrapper = collect_sorted_rows(
        extract_main_text(new_pages_df, wrappers_df), "page_id", "text"
    )
    assert with_wrapper[1] == text != without_wrapper[1]


def test_preserves_edge_case_rows_and_duplicate_articles(spark):
    page_template = "<nav>{}</nav><div><p>The same story</p></div>"
    rows = [(n, "http://a.test/", page_template.format(n)) for n in range(6)]
    rows += [(None, None, "<p>a"), (7, "no host", "b"), (7, "no host", "b")]
    rows += [
        (8, "http://b.test", None),
        (9, "http://b.test", ""),
        (10, "http://b.test", "<p> "),
    ]
    texts = ["The same story"] * 6 + ["a", "b", "b", "", "", ""]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    result_df = extract_main_text(create_pages_df(spark, rows))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        create_df(spark, "id long, url string, text string", expected)
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>x", "<h1>b</h1><p>x"], "(h1(#slot) p(#constant))"),
        (["<h1>a</h1><p>x", "<p>y"], "(h1(#constant)? p(#slot))"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "(ul(li(#slot)+))"),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "(div(#constant) div(#slot))",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(div(#slot)+)"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "((dt(#slot) dd(#slot))+)"),
        (["<h1>a</h1>", "<h1>a</h1><p>b<p>c"], "(h1(#constant) p(#constant)*)"),
    ],
)
def test_mismatches_generalise_to_slots_and_optional_or_repeated_terms(pages, expected):
    assert (
        str(induce_page_wrapper(*pages))
        == str(induce_page_wrapper(*pages[::-1]))
        == expected
    )


def generate_random_markup(random, depth):
    if not depth or random.random() < 0.3:
        return random.choice(["a<br>", "b<br>"])
    tag = random.choice(["div", "section class=a", "ul", "blockquote"])
    inner_html = "".join(
        generate_random_markup(random, depth - 1)
        for _ in range(random.choice([1, 2, 4, 7]))
    )
    return f"<{tag}>{inner_html}</{tag.split()[0]}>"


def find_match_ends(term, tokens, starts):
    """Return all end positions of ``term`` when matched like a regex from any of ``starts``."""

    def match_once(positions):
        if term.symbol == TEXT:
            return {pos + 1 for pos in positions if isinstance(tokens[pos], TextBlock)}
        is_element = not term.symbol.tag.startswith("#")
        positions = (
            {pos + 1 for pos in positions if tokens[pos] == term.symbol}
            if is_element
            else positions
        )
        for child in term.body:
            positions = find_match_ends(child, tokens, positions)
        return (
            {pos + 1 for pos in positions if tokens[pos] is END}
            if is_element
            else positions
        )

    ends = frontier = match_once(starts) if starts else set()
    while term.repeated and frontier:
        frontier = match_once(frontier) - ends
        ends = ends | frontier
    return ends | starts if term.optional else ends


@pytest.mark.parametrize("seed", range(25))
def test_wrapper_matches_every_page_and_assigns_every_block(seed):
    random = Random(seed)
    widths = random.choices([0, 1, 3, 6, 40], [1, 4, 4, 4, 1], k=5)
    pages = [
        "".join(generate_random_markup(random, 2) for _ in range(width))
        for width in widths
    ]
    wrapper = generalise(
        induce_page_wrapper(*pages[:2]), induce_page_wrapper(*pages[2:])
    )
    for tokens in map(tokenize, pages):
        assert len(tokens) in find_match_ends(wrapper, [*tokens, StartTag("stop")], {0})
        assigned_blocks = [
            n
            for term in generalise(wrapper, infer_page_wrapper(tokens)).walk()
            for n in term.blocks
        ]
        assert sorted(assigned_blocks) == list(
            range(sum(isinstance(token, TextBlock) for token in tokens))
        )


def test_pruning_bounds_wrapper_size_when_pages_share_no_classes():
    class_names = (
        re.sub("[^a-z]", "", "".join(TextGenerator(seed).words(3)))
        for seed in range(900)
    )
    wrapper = prune_wrapper(
        induce_page_wrapper(
            *(f"<p>a</p><div class={name}>b</div>" for name in class_names)
        )
    )
    assert len(list(wrapper.walk())) <= 1000 and "p(#constant)" in str(wrapper)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain  text\n, a < b", "plain text , a < b"),
        (
            "<p>caf&eacute; &#x1F600;&#48;&nbsp; &amp;lt; &am &lt;p&gt;",
            "café 😀0 &lt; &am <p>",
        ),
        (
            "<p>un<b>bro</b>ken<br/>x</P><!-- <p>no --><p title='a>b'>y",
            "unbroken\nx\ny",
        ),
        (
            "<p>a<span class=ad>b<span>c</span>d</span>e<button>f</p><p hidden>g</p><p>h",
            "ae\nh",
        ),
        ("<pre>x <span class=comment># y</span></pre>", "x # y"),
        (
            "<article><p>a<p><a href=/b>b</a><table><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        (
            "<h1>a</h1>" + "<div class=s><div>b</div><p>cde</div>" * 2,
            "a\nb\ncde\nb\ncde",
        ),
        ("<form><h1>a</h1><p>b</p></form><form>c</form>", "a\nb"),
        ("<p>a</p></div></p><svg/><p>b<script>c", "a\nb"),
        ("<p>a&#" + "9" * 5000 + ";<a href='cut", "a�"),
        ("<div>" * 5000 + "deep<nav>no</nav>" + "</div>" * 5000, "deep"),
        ("x" + "<a b=" * 50_000, "x"),
    ],
    ids=range(12),
)
def test_extracts_text_from_valid_and_malformed_html(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "classes", ["post tag-social", "category-ads", "has-comments no_sidebar"]
)
def test_descriptive_classes_do_not_mark_article_as_boilerplate(classes):
    page = f'<article class="{classes}"><h2>Title</h2><p>Story</article><div class="post-ad">Buy'
    assert extract_page_text(page) == "Title\nStory"


@pytest.mark.parametrize("name", ["article-body", "text"])
def test_extracts_full_article_when_split_by_ad(name):
    first = "The long first part of the story"
    second = "Its end"
    parts = [f'<div class="{name}"><p>{text}</p></div>' for text in (first, second)]
    page = (
        "<h1>Title</h1>"
        + '<div class="ad">Buy</div>'.join(parts)
        + "<div class=z>Other</div>"
    )
    assert extract_page_text(page) == f"Title\n{first}\n{second}"


@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>Title</h1><p>Story</p><div><article><p>My reply</article></div></article>",
        "<article><article><h1>Title</h1><p>Story</p></article></article>",
        "<article><h1>Title</h1><article><p>Story</p></article></article>",
    ],
    ids=["reply", "whole", "body"],
)
def test_nested_article_is_treated_as_comment_only_if_parent_has_body_text(page):
    assert extract_page_text(page) == "Title\nStory"


@pytest.mark.parametrize("style", ["DISPLAY : None", "color:red; visibility:hidden"])
def test_excludes_elements_hidden_by_inline_style(style):
    assert (
        extract_page_text(
            f'<p>a</p><p style="{style}">b</p><p style="overflow:hidden">c'
        )
        == "a\nc"
    )


def test_very_long_article_is_not_truncated():
    random = Random(42)
    lines = [f"line {number}" for number in range(30_000)]
    tags = random.choices(["p", "h2", "div", "pre"], k=len(lines))
    body = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines))
    assert extract_page_text(f"<article>{body}</article>") == "\n".join(lines)
