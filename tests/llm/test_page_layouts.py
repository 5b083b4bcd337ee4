"""Main text of pages in many layouts, written by hand for the tests, and marginals against all labels of small trees."""

from __future__ import annotations

from itertools import product

import pytest

from earshot.llm import main_text, page_samples

MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul>"
ONE, TWO, THREE = "The mill closed in spring.", "Its owner left the town a year later!", "Nobody has bought the building since."
WANTED = f"The old mill\n{ONE}\n{TWO}\n{THREE}"

LAYOUTS = {
    "divisions": f"<h1>The old mill</h1><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div>",
    "mixed blocks": f"<h1>The old mill</h1><div>{ONE}</div><p>{TWO}</p><div>{THREE}</div>",
    "menu above": f"<div>{MENU}</div><h1>The old mill</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>",
    "bare menu": f"{MENU}<h1>The old mill</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>",
    "table": f"<table><tr><td>{MENU}</td><td><h1>The old mill</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></td></tr></table>",
    "unnamed columns": f"<div><div>{MENU}</div><div><h1>The old mill</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div></div>",
    "comments in article": f"<article><h1>The old mill</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
                           "<div><h3>Comments</h3><p>I worked there for years.</p><p>So did I.</p></div></article>",
    "comments below": f"<h1>The old mill</h1><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div>"
                      "<div><h2>3 comments</h2><div>I worked there for years.</div></div>",
    "named parts": f"<div class=top-menu>{MENU}</div><div id=content><h1>The old mill</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div>"
                   "<div class=footer><p>All rights reserved.</p></div>",
    "main element": f"<header>{MENU}</header><main><h1>The old mill</h1><p>{ONE}</p><div><p>{TWO}</p></div><p>{THREE}</p></main>"
                    "<footer>All rights reserved.</footer>",
    "related links": f"<article><h1>The old mill</h1><p>{ONE}</p><div>{TWO}</div><p>{THREE}</p><div><h3>Related</h3>{MENU}</div></article>",
    "linked words": f"<h1>The old mill</h1><p>{ONE.replace('mill', '<a href=/m>mill</a>')}</p><p>{TWO}</p><div>{THREE}</div><nav>{MENU}</nav>",
}


@pytest.fixture(scope="module")
def model():
    return main_text.train_page_model(page_samples.labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_stays_and_the_rest_goes(model, layout):
    assert model.text(f"<html><head><title>x</title></head><body>{LAYOUTS[layout]}</body></html>") == WANTED


def test_very_long_and_deep_pages(model):
    lines = model.text("<article>" + f"<p>{ONE}</p>" * 20_000 + "</article>").split("\n")
    assert lines == [ONE] * 20_000
    assert model.text("<div>" * 5 + ONE) == ONE
    assert model.text("<article>" + "<div>" * 20 + ONE) == ONE
    # So many plain blocks say nothing about the text inside, but the page is still read.
    assert model.text("<article>" + "<div>" * 5_000 + ONE) in (ONE, "")


def test_marginals_equal_the_sum_over_all_labels(model):
    for source in ("<div><p>One.</p><ul><li>Two</ul></div><footer>Three</footer>", "<article><h1>A</h1><div class=share>B</div></article>"):
        page = main_text.parse_page(source)
        contents = main_text._contents(page)
        fits = [model._potentials(main_text._features(page, contents, node)) for node in range(len(page.tags))]
        sums = [[0.0] * 3 for _ in page.tags]
        for labels in product(range(3), repeat=len(page.tags) - 1):
            labels, weight = (main_text.MIXED, *labels), 1.0
            for node in range(1, len(labels)):
                weight *= fits[node][labels[page.parents[node]]][labels[node]]
            for node, label in enumerate(labels):
                sums[node][label] += weight
        for got, want in zip(model.marginals(page), sums):
            assert got == pytest.approx([value / sum(want) for value in want])
