"""Test extraction of short and long articles from pages without descriptive markup. All pages are synthetic."""

import random

import pytest

from chartsift.llm.dom import page_title
from chartsift.llm.html_extraction import extract_page
from tests.llm import corpus

LAYOUTS = {
    "site header": "<div><h1><a href=/>Site</a></h1><p>{line}</p>{menu}</div><div class=x><h2>{title}</h2>{body}</div>",
    "notice": "<div class=q><p>{note}</p></div><div>{menu}</div><div class=x><h1>{title}</h1>{body}</div>",
    "thread": "<div class=x><h1>{title}</h1>{body}</div><div class=y>{thread}</div>",
    "sidebar": "<div class=x><h1>{title}</h1>{body}</div><div class=y><h3>{line}</h3><p>{note}</p>{menu}</div>",
    "teasers": "<article><h2>{title}</h2>{body}</article><div>{teasers}</div>",
    "no container": "<div>{menu}</div><h1>{title}</h1>{body}<div>&copy; {line} <a href=/legal>Legal</a></div>",
}


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_unlabelled_boilerplate_regardless_of_article_length(layout):
    rng = random.Random(layout)
    for _ in range(50):
        title = corpus.prose(rng, 6)
        body = [
            corpus.prose(rng, n_words)
            for n_words in rng.choices([6, 15, 40, 90], k=rng.randint(1, 4))
        ]
        page = LAYOUTS[layout].format(
            title=title,
            body=to_html_paragraphs(body),
            line=corpus.prose(rng, 8),
            note=corpus.prose(rng, 40),
            menu="<ul>"
            + "".join(f"<li><a href=/{n}>{corpus.prose(rng, 3)}</a>" for n in range(5))
            + "</ul>",
            thread="".join(
                f"<div><a href=/u>user</a><p>{corpus.prose(rng, 80)}</p></div>"
                for _ in range(6)
            ),
            teasers=f"<article><h3><a href=/t>Next</a></h3><p>{corpus.prose(rng, 40)}</p></article>"
            * 3,
        )
        assert extract_page(f"<title>{title.upper()} | Site</title>{page}")[0].split(
            "\n"
        ) == [title, *body]


@pytest.mark.parametrize(
    "page",
    [
        "<title>Site</title><div class=a>{body}</div><div class=b><h2>Site</h2><p>{lead}</p></div>",
        "<title>Site</title><div class=a><h1>Site</h1><p>{lead}</p></div><div class=b>{body}</div>",
        "<title>News</title><div><div class=a><h1>News</h1><p>{lead}</p></div><div class=b>{body}</div></div>",
        "<title>Best three</title><div><h1>Best three</h1><p>{lead}</p>{items}</div>",
        "<div>&copy; Agency{body}</div>",
    ],
)
def test_preserves_article_that_resembles_boilerplate(page):
    rng = random.Random(1)
    body = [corpus.prose(rng, 60) for _ in range(3)]
    items = "".join(
        f"<div class=item><h3><a href=/i>Item</a></h3><p>{text}</p></div>"
        for text in body
    )
    extracted_text = extract_page(
        page.format(
            lead=corpus.prose(rng, 20), body=to_html_paragraphs(body), items=items
        )
    )[0]
    assert set(body) <= set(extracted_text.split("\n"))


def test_page_title_decodes_entities_and_is_empty_when_missing():
    assert page_title("<TITLE lang=fr>Caf&eacute;</TITLE>") == "Café"
    assert page_title("") == page_title("<title" * 100_000) == ""
