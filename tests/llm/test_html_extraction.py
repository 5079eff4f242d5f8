"""Test article extraction across a range of page layouts. All test pages are synthetic."""

import html
import math
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartsift.llm.dom import parse_page
from chartsift.llm.html_extraction import (
    extract_main_text,
    extract_page,
    measure_densities,
)
from tests.helpers import get_query_plan
from tests.llm import corpus

SEMANTIC_LAYOUTS = {
    "landmarks": """<header><h1>{line}</h1></header><nav>{menu}</nav><main><article>{article}
        <aside>{prose}</aside><footer>{line}</footer></article><section id=comments>{comments}</section></main>
        <aside>{prose}{menu}</aside><footer>{prose}</footer>""",
    "classes": """<div class="page has-sidebar"><div id="header">{line}</div><div class='cookieNotice'>{prose}</div>
        <div class="post tag-ads">{article}<div class="ad-slot">{line}</div><div>{menu}</div></div>
        <div class="comments-area">{comments}</div><div class=sidebar>{prose}</div></div>""",
    "all in a form": """<form><div role=navigation>{menu}</div><div>{article}<p hidden>{line}</p>
        <div style="display: none">{prose}</div><button>{line}</button></div><div id=footer>{line}</div></form>""",
    "titled comments": "<div><div class=c1>{article}</div><div class=c2><h3>12 Comments</h3>{comments}</div></div>",
    "nameless comments": "<article>{article}<div><a href=/buy>{line}</a></div></article><div>{comments}</div>",
    "loose comments": "<div>{menu}</div><div>{article}<h2>3 Comments</h2><h4>{line}</h4>{prose}{line}{comments}</div>",
    "microdata": """<div><div itemprop=articleBody>{article}<div aria-label=Advertisement>{prose}</div>
        <div itemprop=comment>{prose}</div></div></div><div class=x>{menu}</div>""",
    "unclosed menu": "<nav>{menu}<article>{article}</article>",
}
PLAIN_LAYOUTS = {
    "divisions": """<div class=a>{menu}</div><div class=b>{line}</div><div class=c><div class=d>{article}</div>
        <div class=e><p>{line}</p>{menu}</div></div><div class=f>{line}</div>""",
    "bare divisions": "<h1>{line}</h1><div>{menu}</div><div>{line}</div><div>{article}{menu}</div><div>{line}</div>",
    "table": "<table><tr><td colspan=3>{line}<tr><td>{menu}<td>{article}<td>{line}{menu}<tr><td>{line}</table>",
}


def article(rng):
    """Generate HTML and text blocks for an article with long and very short paragraphs, links, a list and a quote."""
    templates = [
        "<p>{}</p>",
        "<p>{}",
        "<P><b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    blocks = [
        corpus.prose(rng, num_words)
        for num_words in (5, 90, *rng.choices([1, 8, 60, 150], k=rng.randint(0, 8)), 40)
    ]
    first, second, rest = blocks[1].split(" ", 2)
    html_blocks = [
        f"<h1>{blocks[0]}</h1>",
        f"<p>{first} <a href='/x?a>b'>{second}</a>\n\t{rest}</p>",
    ]
    html_blocks += [rng.choice(templates).format(block) for block in blocks[2:-1]] + [
        f"<p>{blocks[-1]}</p>"
    ]
    return "\n".join(html_blocks).replace("é", "&eacute;"), blocks


def make_synthetic_page(rng, layout):
    markup, blocks = article(rng)
    parts = {
        "article": markup,
        "line": corpus.prose(rng, 8),
        "prose": f"<p>{corpus.prose(rng, 120)}</p>",
        "menu": "<ul>"
        + "".join(f"<li><a href=/{n}>{corpus.prose(rng, 3)}</a>" for n in range(9))
        + "</ul>",
        "comments": "".join(
            f"<article><p>{corpus.prose(rng, 150)}</p></article>" for _ in range(12)
        ),
    }
    head = "<!DOCTYPE html><html><head><title>a <b></title><script>x = '</p><p>y'</SCRIPT ><style>p{}</style></head>"
    return f"{head}<body><!-- <p>no</p> -->{layout.format(**parts)}", "\n".join(blocks)


@pytest.mark.parametrize("name", SEMANTIC_LAYOUTS | PLAIN_LAYOUTS)
def test_extracts_full_article_without_boilerplate(name):
    for seed in range(100):
        page, text = make_synthetic_page(
            random.Random(seed), (SEMANTIC_LAYOUTS | PLAIN_LAYOUTS)[name]
        )
        assert extract_page(page)[0] == text


@pytest.mark.parametrize("name", PLAIN_LAYOUTS)
def test_extracts_article_using_only_text_density(name):
    for seed in range(100):
        page, text = make_synthetic_page(random.Random(seed), PLAIN_LAYOUTS[name])
        assert extract_page(page, trust_markup=False)[0] == text


def test_densities_sums_and_threshold_match_recursive_reference():
    page, _ = make_synthetic_page(random.Random(3), PLAIN_LAYOUTS["divisions"])
    nodes = parse_page(page)

    def get_subtree_counts(node):
        chars = len(" ".join(node.text.split()))
        in_link = any(ancestor.tag == "a" for ancestor in node.path())
        node_counts = (
            chars,
            sum(bool(child.tag) for child in node.children),
            chars * in_link,
            node.tag == "a",
        )
        return [
            sum(values)
            for values in zip(node_counts, *map(get_subtree_counts, node.children))
        ]

    def compute_density(node):
        (chars, tags, link_chars, links), (total_chars, _, total_link_chars, _) = (
            get_subtree_counts(node),
            get_subtree_counts(nodes[0]),
        )
        noise = (
            chars / (chars - link_chars or 1) * (link_chars or 1)
            + total_link_chars / total_chars * chars
        )
        base = math.log(noise + math.e)
        ratio = chars / (link_chars or 1) * (tags or 1) / (links or 1)
        return chars and chars / (tags or 1) * math.log(max(ratio, 1), base)

    sums = [sum(map(compute_density, node.children)) for node in nodes]
    actual = measure_densities(nodes, [False] * len(nodes))
    assert actual.own == pytest.approx(
        list(map(compute_density, nodes))
    ) and actual.sums == pytest.approx(sums)
    threshold = min(map(compute_density, nodes[sums.index(max(sums))].path()))
    assert extract_page(page, trust_markup=False)[2:] == pytest.approx(
        (max(sums), threshold)
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><p>{}</p><section><p>{}</p></section><section><p>{}</p><p>{}</p></section></div>",
        "<div><h1>{}</h1><div class=t><p>{}<p>{}</div><div class=x>buy it</div><div class=t><p>{}<p>{}</div></div>",
        "<main><h1>{}</h1><article><header><p>{}</header><div><p>{}</div><table><td>{}<td>{}</table></article></main>",
        "<div><div class=intro><h1>{}</h1><p>{}</p></div><div class=text><p>{}<p>{}<p>{}</div></div>",
        "<main><header><h1>{}</h1></header><p>{}<p>{}<p>{}<p><a href=/more>{}</a></main>",
        "<div>{}<br>{}<br><br>{}<hr><font>{}<div>{}</div></font></div>",
    ],
)
def test_merges_article_split_across_elements(layout):
    rng = random.Random(4)
    blocks = [corpus.prose(rng, num_words) for num_words in (4, 20, 400, 90, 2)]
    menu = "".join(f"<a href=/{n}>item {n}</a> " for n in range(20))
    assert extract_page(f"<div>{menu}</div>{layout.format(*blocks)}<div>the end</div>")[
        0
    ] == "\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        ("x", "x"),
        (
            "\ufeff<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy 1 < 2 &x;</p>",
            "<b> &amp; é😀 © 1 < 2 &x;",
        ),
        ("<p>wo<b>r</b>d <i>and</i><!-- c -->s</p></div></p>next", "word ands\nnext"),
        (
            "<pre><code>a  = 1 <span class=comment># one</span>\nb</code></pre>",
            "a = 1 # one b",
        ),
        ("<p>kept</p><script>never closed", "kept"),
        ("<p>kept</p><a href='cut", "kept"),
        ("<p>a&#" + "1" * 5000 + ";b &#" + "0" * 5000 + "65;", "a\ufffdb A"),
        (
            "<header><h1>Site</h1></header><form><p>Please log in</p></form><footer>All rights</footer>",
            "",
        ),
        ("<ul><li><a href=/a>one</a><li><a href=/b>two</a></ul>", ""),
        (
            "<main><h1>T</h1><p>one</p><h2>Responses</h2><p>two</p></main>",
            "T\none\nResponses\ntwo",
        ),
        (
            "<main><p>one</p><h3>Comments</h3><p>nice</p><h2>Sources</h2><p>two</p></main>",
            "one\nSources\ntwo",
        ),
    ],
    ids=range(12),
)
def test_handles_small_and_malformed_pages(page, text):
    assert extract_page(page)[0] == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<p>|</p>|<a|<td>|</table>|<li>|<nav>|<h1>|<![|<!--|'|=|&#|href| ".split(
                "|"
            )
        )
    )
)
def test_arbitrary_markup_yields_normalized_lines(fragments):
    text, num_blocks, *_ = extract_page("".join(fragments))
    assert [
        " ".join(line.split()) for line in text.splitlines() if line
    ] == text.splitlines()
    assert num_blocks == len(text.splitlines())


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x",
        "</i>x",
        '<a b="',
        "<!--",
        "<ul><li><a href=x>x",
        "<",
        "<main>x",
    ],
)
def test_pathological_pages_take_linear_time(piece):
    start_time = time.process_time()
    extract_page(piece * 30_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_long_pages_and_conflicting_columns(spark):
    blocks = [corpus.prose(random.Random(n), 100) + " <&>" for n in range(5000)]
    long_page = "".join(f"<p>{html.escape(block)}" for block in blocks)
    expected = {
        page: " ".join((page or "").split()) for page in corpus.EDGE_CASE_TEXTS
    } | {long_page: "\n".join(blocks)}
    rows = corpus.with_duplicate_and_null_ids(corpus.numbered(expected))
    actual = corpus.collect_and_check_passthrough(
        extract_main_text(corpus.table(spark, rows, ("page_id", "html")))
    )
    assert len(actual) == len(rows) and all(
        row["main_text"] == expected[row["html"]] for row in actual
    )
    assert (
        extract_main_text(corpus.table(spark, [], ("page_id", "html"))).collect() == []
    )


def test_detects_encoding_of_binary_html(spark):
    pages = {
        '<meta http-equiv=Content-Type content="text/html; charset=ISO-8859-1"><p>l’œuf'.encode(
            "cp1252"
        ): "l’œuf",
        "<meta charset='shift_jis'><p>日本語".encode("shift_jis"): "日本語",
        "<meta charset=latin1><p>déjà UTF-8".encode(): "déjà UTF-8",
        "<p>größer".encode("utf-16"): "größer",
        b"<meta charset=hex><p>a\xffb": "a\ufffdb",
    }
    actual = extract_main_text(
        spark.createDataFrame(zip(pages), "html binary")
    ).collect()
    assert {bytes(row.html): row.main_text for row in actual} == pages


def test_parses_each_page_once_without_shuffle(spark, sample_dir):
    plan = get_query_plan(
        extract_main_text(spark.read.parquet(f"{sample_dir}/pages.parquet")).where(
            "n_blocks > 1"
        )
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
