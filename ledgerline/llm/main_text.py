"""Main text of web pages by a graphical model over the page's element tree.

Every block element and every piece of text is a node that belongs to the main
text or not. Potentials link a node to its parent and to what can be seen of
it: tag, names in class and id, amount of text, share of links. Sum-product
message passing, up and then down the tree, gives each node's probability given
the whole page; pieces of text above one half are kept, in page order.

The potentials are smoothed counts over all pages of a training table. Pages
are labelled by their own landmarks: text in ``article`` or ``main`` belongs to
the main text, save for boilerplate within. Half of the pages are counted with
their landmarks hidden, and each page is also counted with named boilerplate put
into its article, so the model doesn't lean on one sign.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that are part of the surrounding text, and those without an end tag.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var wbr "
    # Formulas.
    "math maction annotation annotation-xml menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
# Elements whose content is never text of the page.
HIDDEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object|canvas|audio|video"
LANDMARKS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
# The model's size: its most frequent signs and states.
MOST_SIGNS = 50_000
# Words in class, id or role that name boilerplate, and those that name the main text.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form gdpr header legal login menu modal nav navbar navigation newsletter "
    "notice notification pagination paywall popup promo promotion recommended related reply replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
MAIN_NAMES = set("article body content entry main post story text".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Of the hidden elements, only svg may end at its own tag.
    r"|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|<({HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# End tags may be left out: these close an open element of the same set.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


@dataclass
class Tree:
    """Nodes in page order, parents first; ``text`` is None for elements."""

    parent: list[int]
    tag: list[str]
    names: list[str]
    text: list[str | None]
    links: list[float]


def parse(page: str) -> Tree:
    """Block elements and the pieces of text between their borders."""
    tree = Tree([-1], ["page"], [""], [None], [0.0])
    stack, open_tags = [0], Counter()
    pieces: list[str] = []
    in_link, linked = False, 0

    def border() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            for column, value in zip((tree.parent, tree.tag, tree.names, tree.text, tree.links),
                                     (stack[-1], "#text", "", text, min(1.0, linked / len(text)))):
                column.append(value)
        pieces.clear()
        linked = 0

    def close() -> None:
        open_tags[tree.tag[stack.pop()]] -= 1

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not token[2] if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
            continue
        border()
        if token[2]:
            if open_tags[tag]:
                while tree.tag[stack[-1]] != tag:
                    close()
                close()
            continue
        if tree.tag[stack[-1]] == "p":
            close()
        if any(tag in s and tree.tag[stack[-1]] in s for s in SIBLINGS):
            close()
        if tag in EMPTY:
            continue
        names = " ".join("".join(x) for x in NAMES.findall(token[4] or ""))
        for column, value in zip((tree.parent, tree.tag, tree.names, tree.text, tree.links), (stack[-1], tag, names.lower(), None, 0.0)):
            column.append(value)
        stack.append(len(tree.tag) - 1)
        open_tags[tag] += 1
    pieces.append(page[at:])
    border()
    return tree


def _named(names: str) -> str:
    words = set(re.split(r"[^a-z]+", names))
    return "boilerplate" if words & BOILERPLATE_NAMES else "main" if words & MAIN_NAMES else "none"


def signs(tree: Tree) -> list[tuple[str, ...]]:
    """What can be seen of each node: independent signs given its state."""
    out = []
    for tag, names, text, links in zip(tree.tag, tree.names, tree.text, tree.links):
        if text is None:
            out.append((f"tag {tag}", f"named {_named(names)}"))
        else:
            out.append((f"words {min(7, len(text.split()).bit_length())}", f"links {round(3 * links)}",
                        f"end {text[-1] in '.!?:;\"'}"))
    return out


def _link(tree: Tree, node: int, parent_state: int) -> str:
    """Elements and pieces of text have potentials of their own with their parents."""
    return f"parent {parent_state} {'element' if tree.text[node] is None else 'text'}"


def landmark_states(tree: Tree) -> list[int]:
    """1 for nodes of the main text, by landmarks and named boilerplate."""
    state: list[int] = []
    for parent, tag, names in zip(tree.parent, tree.tag, tree.names):
        inherited = state[parent] if parent >= 0 else 0
        boilerplate = tag in BOILERPLATE_TAGS or _named(names) == "boilerplate"
        # 2 marks the inside of boilerplate, which no landmark turns back.
        state.append(2 if inherited == 2 or boilerplate else 1 if inherited or tag in LANDMARKS else 0)
    return [int(s == 1) for s in state]


def _with_boilerplate(page: str, seed: int) -> str:
    """The page with a named block of its own words before one paragraph of the article."""
    cuts = [m.start() for m in re.finditer(r"<p\b", page)]
    if not cuts:
        return page
    text = html.escape(" ".join(re.sub(r"<[^>]*>", " ", page[cuts[seed % len(cuts)]:][:600]).split()[:5 + seed % 40]))
    choices = sorted(BOILERPLATE_TAGS) + sorted(BOILERPLATE_NAMES)
    name = choices[seed // 7 % len(choices)]
    block = f"<{name}><p>{text}</p></{name}>" if name in BOILERPLATE_TAGS else f'<div class="{name}"><p>{text}</p></div>'
    at = cuts[seed // 3 % len(cuts)]
    return page[:at] + block + page[at:]


def train(pages: DataFrame, html_col: str = "html") -> dict[str, tuple[float, float]]:
    """Log potentials of signs (outside, inside the main text) and of parent and child states.

    Counts cover every page that has a landmark; others say nothing.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for page in batch["html"]:
                seed = zlib.crc32(page.encode())
                for version in (page, _with_boilerplate(page, seed)):
                    tree = parse(version)
                    state = landmark_states(tree)
                    if not LANDMARKS & set(tree.tag):
                        continue
                    if seed % 2:
                        tree.tag = ["div" if t in LANDMARKS else t for t in tree.tag]
                    for node, sign in enumerate(signs(tree)):
                        seen.update((s, state[node]) for s in sign)
                        if node:
                            seen[_link(tree, node, state[tree.parent[node]]), state[node]] += 1
        yield pd.DataFrame([(s, x, n) for (s, x), n in seen.items()], columns=["sign", "state", "n"])

    rows = pages.selectExpr(f"cast(`{html_col}` AS string) AS html").where("html IS NOT NULL").mapInPandas(
        count, "sign string, state int, n bigint")
    counts = known_before()
    # One row for each kind of tag, name and size. Rare ones count too, smoothed, so that few pages are enough.
    for r in rows.groupBy("sign", "state").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "sign", "state").limit(MOST_SIGNS).collect():
        counts.setdefault(r.sign, [0, 0])[r.state] += r.n
    return potentials(counts)


def known_before() -> dict[str, list[float]]:
    """Counts that stand for what is known before any page is seen; they fade among those of many pages.

    A node mostly shares its parent's state, and boilerplate is named as such.
    """
    counts = {f"parent {p} {kind}": [200.0 * (p == 0), 200.0 * (p == 1)] for p in (0, 1) for kind in ("element", "text")}
    counts |= {f"tag {t}": [20.0, 0.0] for t in BOILERPLATE_TAGS} | {f"tag {t}": [0.0, 20.0] for t in LANDMARKS}
    return counts | {"named boilerplate": [60.0, 0.0]}


def potentials(counts: dict[str, list[float]]) -> dict[str, tuple[float, float]]:
    """Smoothed log probabilities: of a sign given the state, of a child's state given the parent's."""
    groups: dict[str, np.ndarray] = {}
    for sign, n in counts.items():
        groups[sign.split()[0]] = groups.get(sign.split()[0], np.zeros(2)) + n
    out = {}
    for sign, n in counts.items():
        if sign.startswith("parent"):
            out[sign] = tuple(np.log((np.array(n) + 1) / (sum(n) + 2)))
        else:
            out[sign] = tuple(np.log((np.array(n) + 0.5) / (groups[sign.split()[0]] + 1)))
    return out


def marginals(parent: np.ndarray, own: np.ndarray, link: np.ndarray) -> np.ndarray:
    """Probability of state 1 for each node of a forest, by sum-product.

    ``own`` holds each node's log potentials and ``link[n, p, c]`` those of node n
    in state c with its parent in state p. Parents (-1 for roots) come before
    their children. Nodes of one depth are handled together.
    """
    depth = np.zeros(len(parent), np.int64)
    for node, above in enumerate(parent.tolist()):
        depth[node] = depth[above] + 1 if above >= 0 else 0
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    below, up = own.copy(), np.zeros_like(own)
    for level in reversed(levels[1:]):
        up[level] = np.logaddexp(link[level, :, 0] + below[level, :1], link[level, :, 1] + below[level, 1:])
        np.add.at(below, parent[level], up[level])
    belief = below.copy()
    for level in levels[1:]:
        rest = belief[parent[level]] - up[level]
        belief[level] += np.logaddexp(rest[:, :1] + link[level, 0], rest[:, 1:] + link[level, 1])
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))


def extract(pages: DataFrame, model: dict[str, tuple[float, float]], html_col: str = "html",
            keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns and ``text``: the blocks of main text, joined by line feeds.

    References are decoded and white space within a block becomes one space.
    NULL and empty pages, and pages without main text, give an empty text.
    """
    kept = pages.select(*keep)
    even = (np.log(0.5),) * 2
    links = np.array([[model.get(f"parent {p} {kind}", even) for p in (0, 1)] for kind in ("element", "text")])
    # Nodes share few combinations of signs; each is added up once.
    potential: dict[tuple[str, ...], np.ndarray] = {}

    def chosen(tree: Tree) -> np.ndarray:
        seen = signs(tree)
        for sign in set(seen) - potential.keys():
            potential[sign] = np.sum([model.get(s, (0.0, 0.0)) for s in sign], axis=0)
        own = np.array([potential[sign] for sign in seen])
        link = links[[int(text is not None) for text in tree.text]]
        own[0] += (0.0, -10.0)  # the page as a whole is not main text
        return marginals(np.array(tree.parent), own, link) > 0.5

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            potential.clear()
            texts = []
            for page in batch.pop("page_html"):
                tree = parse(page or "")
                texts.append("\n".join(t for t, c in zip(tree.text, chosen(tree)) if t and c))
            yield batch.assign(text=texts)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return pages.selectExpr(*[f"`{c}`" for c in keep], f"cast(`{html_col}` AS string) AS page_html").mapInPandas(
        run, f"{fields}, text string")
