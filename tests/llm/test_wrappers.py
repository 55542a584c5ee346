"""Main text from pages. All pages are made up for the tests."""

import html
import random
import re
import time
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jamhouse.llm.dom import parse
from jamhouse.llm.tree_matching import Aligner, Shape
from jamhouse.llm.wrappers import extract_articles
from tests.llm.one_process import HOST, extract_main_texts
from tests.llm.texts import prose, with_clashing_columns
from tests.support import values


def extract_block_texts(page: str) -> list[str]:
    return [block.text for _, block in parse(page).all_blocks()]


def article(seed: int) -> list[str]:
    """Generate an article as a title followed by its paragraphs."""
    return [
        prose(seed, 5),
        *(prose(100 * seed + 1 + i, 40) for i in range(2 + seed % 4)),
    ]


def to_html(parts: list[str]) -> str:
    return f"<h1>{parts[0]}</h1>" + "".join(f"<p>{part}</p>" for part in parts[1:])


def unlabelled_page(seed: int) -> str:
    """Build a page with no markup hints identifying the article, and terms of use longer than any article."""
    title, *paragraphs = article(seed)
    notice = "<div class=k><p>We are closed on Monday.</p></div>" * (seed % 2)
    comments = "".join(
        f"<div class=r><h4>No {i}</h4><p>{prose(5_000 + 9 * seed + i, 50)}</div>"
        for i in range(6)
    )
    return f"""<title>Site</title>{notice}
        <div class=a><div><a href=/>Home</a> <a href=/{seed}>{prose(-seed, 2)}</a></div></div>
        <div class=b>
          <div class=c><h1>{title}</h1>
            <div class=d>{"".join(f"<p>{text}" for text in paragraphs)}<p>Tell your friends about us.</div>
            <div class=e><h3>What readers say</h3>{comments}</div>
          </div>
          <div class=f><p>{prose(7_000 + seed, 12)}</p></div>
        </div>
        <div class=g><p>{prose(999, 400)}</p></div>"""


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> &amp;\n &lt;c&gt;&#233;&nbsp;</p><p> </p>", ["ab & <c>é"]),
        ("<p><b>one<br>two<p>three</p>", ["one two", "three"]),
        ("<div>one<br>two<br/> <br/>three<hr>four", ["one two", "three", "four"]),
        (
            '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>no --><P>yes',
            ["yes"],
        ),
        (
            '<div title="a > b">1 < 2<ul><li>x<li>y</ul>after</div></div></span>',
            ["1 < 2", "x", "y", "after"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>', ["c"]),
        (
            '<p>a<span style="DISPLAY:none">b<span>c</span><br><i>d</i></span> e<b class=hidden-xs>f',
            ["a ef"],
        ),
        ("<p>a <span hidden>never closed<p>b", ["a", "b"]),
        (
            '<p>a<script src=/js/>code()</script><svg width="1"/>b<svg />c<svg>d</svg>',
            ["abc"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ('<p>cut<a href="off', ["cut"]),
        ("<p>a &#" + "9" * 5000 + ";", ["a \N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_html_into_text_blocks(page, expected):
    assert extract_block_texts(page) == expected


@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <article> <h1> <li> <td> <nav> <a href=x> <!-- < " x'.split()
        )
    )
)
def test_malformed_html_yields_one_text_per_page(parts):
    assert (
        len(
            extract_main_texts(
                [" ".join(parts), " ".join(reversed(parts)), " ".join(parts[::2])]
            )
        )
        == 3
    )


def test_pathological_pages_are_fully_parsed_in_linear_time():
    start_time = time.process_time()
    for filler in (
        "<div>",
        "<a ",
        "<!--x-->",
        "<video>",
        "</li>",
        "<span hidden>x</b>",
    ):
        assert extract_main_texts(["<p>start</p>" + filler * 20_000]) == ["start"]
    long_pages = [
        "".join(
            f"<h2>{page_id} {i}</h2><p>text {page_id} {i}"
            for i in range(3_000 + page_id)
        )
        for page_id in range(2)
    ]
    assert [text.count("\n\n") for text in extract_main_texts(long_pages)] == [
        5_999,
        6_001,
    ]
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("depth", [90, 150, 5_000])
def test_unclosed_elements_do_not_leak_boilerplate_into_article(depth):
    boilerplate = """<nav><ul><li>menu</ul></nav><div class=ad><p>buy</div><div hidden><p>unseen</div>
        <ul><li><a href=/>another story</a></ul><footer>end</footer>"""
    paragraphs = [f"paragraph {i}" for i in range(depth)]
    nested = "".join(f"<div><p>{text}" for text in paragraphs)
    page = f"<article><h1>Title</h1>{nested}{boilerplate}<p>last</article><p>outside</p>{boilerplate}"
    assert extract_main_texts([page])[0].split("\n\n") == ["Title", *paragraphs, "last"]


def test_tree_matching_agrees_with_recursive_reference():
    def make_random_tree(rng: random.Random, depth: int) -> str:
        tags = rng.choices(
            ["div", "section", "ul"], k=rng.randint(0, 4) if depth else 0
        )
        return "".join(
            f"<{tag}>{make_random_tree(rng, depth - 1)}</{tag}>" for tag in tags
        )

    def match_trees(a: Shape, b: Shape) -> int:
        return 1 + match_forests(a.children, b.children) if a.label == b.label else 0

    @cache
    def match_forests(a: tuple, b: tuple) -> int:
        return (
            a
            and b
            and max(
                match_forests(a[1:], b),
                match_forests(a, b[1:]),
                match_forests(a[1:], b[1:]) + match_trees(a[0], b[0]),
            )
            or 0
        )

    aligner, rng = Aligner(), random.Random(1)
    for _ in range(200):
        left, right = (aligner.shape(parse(make_random_tree(rng, 3))) for _ in range(2))
        assert aligner.match(left, right)[0] == match_trees(left, right)


@pytest.mark.parametrize("shift", [0, 40, 150])
def test_alignment_of_long_shifted_siblings_matches_full_dp_table(shift):
    rng, aligner = random.Random(shift), Aligner()

    def make_siblings(class_names: list[str]) -> Shape:
        contents = rng.choices(["", "<p>", "<h2><p>", "<p><h2><p>"], k=len(class_names))
        return aligner.shape(
            parse(
                "".join(
                    f"<div class={name}>{content}</div>"
                    for name, content in zip(class_names, contents)
                )
            )
        )

    shared_classes = rng.choices("abcdefgh", k=120)
    tree_a = make_siblings(["w", "x"] * shift + shared_classes)
    tree_b = make_siblings(shared_classes + ["y", "z"] * shift)
    for left, right in ((tree_a, tree_b), (tree_b, tree_a)):
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for col, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[col],
                        prev_row[col + 1],
                        prev_row[col] + aligner.match(left_child, right_child)[0],
                    )
                )

        size, pairs = aligner.match(left, right)
        assert size == 1 + row[-1]
        assert size == 1 + sum(
            aligner.match(left.children[i], right.children[j])[0]
            for i, j in pairs.items()
        )
        assert [pairs[i] for i in sorted(pairs)] == sorted(set(pairs.values()))


def test_induces_template_without_markup_hints():
    seeds = range(1, 9)
    assert extract_main_texts(list(map(unlabelled_page, seeds))) == [
        "\n\n".join(article(seed)) for seed in seeds
    ]
    assert prose(999, 400) in extract_main_texts([unlabelled_page(1)])[0]


def test_excludes_comments_longer_than_article():
    def make_page(seed: int) -> str:
        comments = "".join(f"<p>{prose(5_000 + 9 * seed + i, 50)}" for i in range(8))
        return f"<div>{to_html(article(seed))}</div><div><h3>Your views</h3>{comments}</div>"

    for seeds in ([2], range(1, 6)):
        assert extract_main_texts(list(map(make_page, seeds))) == [
            "\n\n".join(article(seed)) for seed in seeds
        ]


def test_prefers_titled_body_over_long_sidebar():
    page = f"<div>{to_html(article(4))}</div><div class=sidebar><p>{prose(1, 400)}<p>{prose(2, 400)}</div>"
    assert extract_main_texts([page]) == ["\n\n".join(article(4))]


def test_supports_multiple_layouts_per_host():
    def make_table_page(seed: int) -> str:
        return f"<table><tr><td>{prose(998, 300)}<td>{to_html(article(seed))}</table>"

    pages = [
        (make_table_page if seed % 3 == 0 else unlabelled_page)(seed)
        for seed in range(1, 10)
    ]
    assert extract_main_texts(pages) == [
        "\n\n".join(article(seed)) for seed in range(1, 10)
    ]


def test_removes_boilerplate_from_single_page():
    page = f"""<form><div class="page has-sidebar"><header><h1>Site</h1></header><nav>menu</nav>
        <div id=cookieNotice>{prose(1, 90)}</div><div class=ad>buy</div>
        <article><header><h1>Title</h1></header><p>One <a href=x>link</a>.</p><aside>more</aside>
          <section><h2>Part</h2><ul><li>item</ul><blockquote>quote</blockquote></section>
          <ul><li><a href=y>another story</a></ul><footer>tags</footer></article>
        <section class=comments><article>{prose(2, 200)}</article></section><footer>end</footer></div></form>"""
    assert extract_main_texts([page]) == ["Title\n\nOne link.\n\nPart\n\nitem\n\nquote"]


@pytest.mark.parametrize("container", ["article", "div"])
def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate(container):
    def is_extracted_intact(*articles: list[str]) -> bool:
        pages = [
            f"<div class=ad>{i}</div><{container}>{to_html(parts)}"
            for i, parts in enumerate(articles)
        ]
        return extract_main_texts(pages) == ["\n\n".join(parts) for parts in articles]

    assert is_extracted_intact(*[article(1)] * 6)
    assert is_extracted_intact(*([*article(1), f"update {i}"] for i in range(6)))
    assert is_extracted_intact(
        *([*article(seed), "a famous saying"] for seed in (1, 2, 3)), article(4)
    )


def test_handles_edge_case_rows_and_skewed_host(strained):
    skewed_rows = [
        (i, f"https://Hot.example:80/{i}", unlabelled_page(i)) for i in range(1, 101)
    ]
    standalone_page = "<p>alone</p>"
    edge_case_rows = [
        (None, None, standalone_page),
        (200, "no host", standalone_page),
        (201, "http://a.example", None),
        (202, "http://a.example", ""),
    ]
    pages_df = strained.createDataFrame(
        [*skewed_rows, skewed_rows[0], *edge_case_rows],
        "page_id long, url string, html string",
    )
    actual = extract_articles(with_clashing_columns(pages_df)).collect()

    expected = [(i, "\n\n".join(article(i))) for i in (1, *range(1, 101))]
    expected += [(None, "alone"), (200, "alone"), (201, ""), (202, "")]
    assert sorted(((row.page_id, row.text) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert all(row.n_chars == len(row.text) for row in actual)
    expected_aligned = {(i, 101) for i in range(1, 101)} | {
        (None, 1),
        (200, 1),
        (201, 2),
        (202, 2),
    }
    assert {(row.page_id, row.n_aligned) for row in actual} == expected_aligned
    assert extract_articles(pages_df.limit(0)).collect() == []


def make_single_host_pages(spark, pages: list[str]):
    rows = [(i, f"https://{HOST}/{i}", page) for i, page in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_rare_layout_on_large_host_induces_template_from_all_its_pages(strained):
    def make_page(seed: int) -> str:
        rare_page = (
            f"<table><tr><td>{prose(998, 1_200)}<td>{to_html(article(seed))}</table>"
        )
        return unlabelled_page(seed) if seed % 50 else rare_page

    seeds = range(1, 1_001)
    result_df = extract_articles(
        make_single_host_pages(strained, list(map(make_page, seeds)))
    )
    expected = [
        (seed - 1, "\n\n".join(article(seed)), 980 if seed % 50 else 20)
        for seed in seeds
    ]
    assert values(result_df, "page_id", "text", "n_aligned") == expected


def test_prefers_rare_body_container_over_site_wide_teaser():
    seeds = range(1, 501)
    pages = [
        unlabelled_page(seed).replace("class=d", "class=d" if seed % 50 else "class=w")
        for seed in seeds
    ]
    assert extract_main_texts(pages) == ["\n\n".join(article(seed)) for seed in seeds]


def test_outlier_page_does_not_break_template():
    seeds = range(1, 41)
    pages = list(map(unlabelled_page, seeds))
    pages[0] = pages[0].replace(prose(999, 400), "These terms have moved.")
    assert extract_main_texts(pages)[1:] == [
        "\n\n".join(article(seed)) for seed in seeds[1:]
    ]


def test_distributed_extraction_matches_single_process(spark):
    def make_page(seed: int) -> str:
        tags = random.Random(seed).choices(["p", "h2", "div", "ul", "section"], k=4)
        parts = (
            f"<{tag} class={'abc'[seed % 3]}>{prose(i * seed % 7, 9)}</{tag}>"
            for i, tag in enumerate(tags)
        )
        return "".join(parts) * (seed % 10 > 0)

    pages = [make_page(seed % 50) for seed in range(60)]
    result_df = extract_articles(make_single_host_pages(spark, pages))
    assert values(result_df, "page_id", "text") == list(
        enumerate(extract_main_texts(pages))
    )


# Templates whose visible text is all article content. Each {} is filled with different text on each page.
ARTICLE_TEMPLATES = [
    "<article><h1>{}</h1><p>{}<p>{}<section><h2>Methods</h2><p>{}</section><section><h2>Results</h2><p>{}</section>",
    "<div><h1>{}</h1><section><h2>Methods</h2><p>{}</section><section><h2>Results</h2><p>{}<p>{}</section></div>",
    "<article><h1>{}</h1><p>{}<div><h2>Verdict</h2><p>{}<p>{}</div></article>",
    """<article><h1>{}</h1><p>{}<section id="related-work"><p>{}</section><div id="binary-search"><p>{}</div>
        <h2 id="social-impact">Impact</h2><p>{}<section id="discussion"><h2>Discussion</h2><p>{}</section></article>""",
    '<h1>{}</h1><div class="content-sidebar-wrap"><p>{}<p>{}<p>{}</div>',
    '<h1>{}</h1><div class="widget"><p>{}<p>{}<p>{}</div>',
    '<div><h1>Daily report</h1><div class="body"><p>{}<p>{}</div></div>',
    "<form><h2>{}</h2><p>{}<p>{}</form>",
    '<h1>{}</h1><div class="part-one"><p>{}<p>{}<p>{}</div>ADVERT<div class="part-two"><p>{}</div>',
    '<div class="part-one"><h1>{}</h1><p>{}<p>{}</div>ADVERT<div class="rest"><p>{}<p>{}</div>',
    """<article><h1>{}</h1><h2 class="sub">Ingredients</h2><ul><li>salt<li>{}</ul><h2>Steps</h2><p>{}
        <table><tr><th>Energy<th>Fat<tr><td>{}<td>{}</table></article>""",
    "<div><h1>{}</h1><p>{}<h2>Ingredients</h2><p>{}<p>Heat the oven.<p>{}</div>",
]


def render_template(template: str, seed: int) -> tuple[str, str]:
    """Return the rendered page and its expected article text, obtained by stripping all tags from the body."""
    body = template.format(
        *(prose(100 * seed + i, 8 + 20 * (i > 0)) for i in range(20))
    )
    body += "</article>" * (body.count("<article>") - body.count("</article>"))
    texts = filter(None, map(str.strip, re.split("<[^>]*>|ADVERT", body)))
    advert = f"<div class=ad>{prose(-seed, 9)}</div>"
    page = f"<nav><a href=/>Home</a></nav>{body.replace('ADVERT', advert)}<footer>All rights reserved</footer>"
    return page, "\n\n".join(texts)


def test_preserves_article_text_for_any_host_size(spark):
    cases = [
        (
            f"https://site-{template_id}-of-{num_pages}.example/{seed}",
            *render_template(template, seed + 1),
        )
        for template_id, template in enumerate(ARTICLE_TEMPLATES)
        for num_pages in (1, 2, 3, 4, 31, 33, 40)
        for seed in range(num_pages)
    ]
    pages_df = spark.createDataFrame(
        [(0, url, page) for url, page, _ in cases],
        "page_id long, url string, html string",
    )
    assert values(extract_articles(pages_df), "url", "text") == sorted(
        (url, text) for url, _, text in cases
    )


def test_removes_repeated_boilerplate_with_markup_hints_disabled():
    def make_page(seed: int) -> str:
        header = f"<div class=cookie><p>{prose(997, 200)}</div><nav><ul><li>Home<li>News</ul></nav>"
        newsletter = (
            "<div class=newsletter><h3>Stay in touch</h3><p>Sign up today.</div>"
        )
        return f"{header}<div>{to_html(article(seed))}{newsletter}</div><footer>{prose(998, 300)}</footer>"

    seeds = range(1, 6)
    assert extract_main_texts(list(map(make_page, seeds)), use_markup=False) == [
        "\n\n".join(article(seed)) for seed in seeds
    ]
    assert (
        "Sign up" in extract_main_texts([make_page(1)], use_markup=False)[0]
        and "Sign up" not in extract_main_texts([make_page(1)])[0]
    )


@pytest.mark.parametrize("depth", [50, 150])
def test_deep_nesting_does_not_affect_extraction(depth):
    seeds = range(1, 6)
    pages = ["<div>" * depth + unlabelled_page(seed) for seed in seeds]
    assert extract_main_texts(pages) == ["\n\n".join(article(seed)) for seed in seeds]


def test_generated_class_names_do_not_create_separate_layouts(spark):
    seeds = range(1, 201)
    pages = [
        f"<div class={prose(seed, 6).replace(' ', '')}>{unlabelled_page(seed)}"
        for seed in seeds
    ]
    expected = [(seed - 1, "\n\n".join(article(seed)), len(seeds)) for seed in seeds]
    assert (
        values(
            extract_articles(make_single_host_pages(spark, pages)),
            "page_id",
            "text",
            "n_aligned",
        )
        == expected
    )


def test_comparisons_scale_linearly_with_dissimilar_pages(monkeypatch):
    def make_random_tree(rng: random.Random, depth: int) -> str:
        tags = rng.choices(
            ["div", "section", "ul", "dl", "figure", "table"], k=3 * (depth > 0)
        )
        return "".join(
            f"<{tag}>{make_random_tree(rng, depth - 1)}</{tag}>" for tag in tags
        )

    comparisons = []
    original_resembles = Aligner.resembles
    monkeypatch.setattr(
        Aligner,
        "resembles",
        lambda *shapes: comparisons.append(shapes) or original_resembles(*shapes),
    )
    extract_main_texts(
        [make_random_tree(random.Random(seed), 3) for seed in range(100)]
    )
    baseline_count = len(comparisons)
    extract_main_texts(
        [make_random_tree(random.Random(seed), 3) for seed in range(200)]
    )
    assert len(comparisons) - baseline_count < 2.4 * baseline_count


def test_sample_corpus_extraction_matches_article_elements(corpus):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>",
            page.partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<br>", " "),
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in values(corpus.pages, "page_id", "html")
    ]
    assert values(extract_articles(corpus.pages), "page_id", "text") == expected
