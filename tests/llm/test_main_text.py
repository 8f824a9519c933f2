"""Main text: message passing against all assignments, and extraction from pages made here."""

from __future__ import annotations

import itertools
import random

import numpy as np

from ledgerline.llm import main_text


def test_marginals_equal_all_assignments():
    draw = np.random.default_rng(1)
    for _ in range(20):
        n = int(draw.integers(1, 9))
        parent = np.array([-1] + [int(draw.integers(0, i)) for i in range(1, n)])
        own, link = draw.normal(size=(n, 2)), draw.normal(size=(n, 2, 2))
        weight = np.zeros((n, 2))
        for states in itertools.product((0, 1), repeat=n):
            p = np.exp(sum(own[i, s] + (link[i, states[parent[i]], s] if i else 0) for i, s in enumerate(states)))
            weight[np.arange(n), states] += p
        expected = weight[:, 1] / weight.sum(1)
        assert np.allclose(main_text.marginals(parent, own, link), expected)


def page(draw: random.Random, article: str = "article") -> tuple[str, str]:
    words = lambda n: " ".join(draw.choices("river stone old town market bridge winter harbour light people".split(), k=n))
    blocks = [words(5)] + [words(draw.randint(20, 60)) + " &amp; more." for _ in range(draw.randint(2, 5))]
    inside = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b.replace('old', '<b>old</b>')}\n </p>" for b in blocks[1:])
    links = "".join(f'<li><a href="/{i}">{words(2)}</a></li>' for i in range(6))
    html = (f"<html><head><title>t</title><style>p {{}}</style></head><body><nav><ul>{links}</ul></nav>"
            f'<{article}>{inside}<div class="comments"><p>{words(9)}</p></div></{article.split()[0]}>'
            f"<aside>{words(6)}</aside><script>if (a < b) {{}}</script><footer><p>{words(8)}</p></footer></body></html>")
    return html, "\n".join(b.replace("&amp;", "&") for b in blocks)


def test_extraction(spark):
    draw = random.Random(3)
    known = [page(draw) for _ in range(150)]
    schema = "page_id int, url string, html string, text string"
    table = lambda pages: spark.createDataFrame([(i, "u", h, "extra") for i, h in enumerate(pages)], schema)
    model = main_text.train(table([h for h, _ in known]))
    fresh = [page(draw) for _ in range(30)] + [page(draw, 'div class="content"') for _ in range(30)]
    odd = [(None, ""), ("", ""), ("<", ""), ("<nav><a href=x>home</a></nav>", ""), ("<article><p>" + "<div>" * 3000, "")]
    found = main_text.extract(table([h for h, _ in fresh + odd]), model).orderBy("page_id").collect()
    assert [r["text"] for r in found[60:64]] == [""] * 4
    right = [r["text"] == t for r, (_, t) in zip(found, fresh)]
    assert all(right[:30])
    assert sum(right[30:]) >= 27
    assert main_text.extract(table(["x"]).limit(0), model).count() == 0


def test_icons_and_formulas_keep_the_text_around_them():
    def text(page: str) -> list[str]:
        return [t for t in main_text.parse(page).text if t]

    assert text('<p>one <svg class="a>b" /> two</p><p>three <svg><text>x</text></svg> four</p>') == ["one two", "three four"]
    assert text('<p>one <svg title="/>"><text>x</text></svg> two</p>') == ["one two"]
    assert text("<p>If <math><mi>a</mi><mo>=</mo><mn>2</mn></math> then <math/> stop.</p><p>Next</p>") == ["If a=2 then stop.", "Next"]


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, "u", "<p>text</p>")], "page_id int, url string, html string")
    assert main_text.extract(pages, main_text.train(pages)).count() == 2


def test_elements_with_hidden_names_as_prefix_keep_the_page():
    page = "<article><video-js>clip</video-js><p>one</p><button-group>b</button-group><p>two</p><video src=x>no</video></article>"
    assert [t for t in main_text.parse(page).text if t] == ["clip", "one", "b", "two"]


def test_few_pages_are_enough(spark):
    draw = random.Random(11)
    pages = [page(draw) for _ in range(12)]
    table = spark.createDataFrame([(i, "u", h) for i, (h, _) in enumerate(pages)], "page_id int, url string, html string")
    found = main_text.extract(table, main_text.train(table)).orderBy("page_id").collect()
    assert [r.text for r in found] == [t for _, t in pages]
    # One page alone tells enough to leave its menu, side bar and footer out.
    alone = table.where("page_id = 0")
    assert main_text.extract(alone, main_text.train(alone)).first().text.startswith(pages[0][1])
