"""Main text of web pages from a tree-structured graphical model.

The block elements of a page form a tree of hidden labels: main text, something
else, or a mixture of both. A child mostly keeps its parent's label; its tag, its
names and the kind of its text tell where another one starts. Sum-product messages, passed once up and
once down the tree, give every block its exact marginal, and the text of the
blocks that are probably main text is the page's text. All probabilities are
smoothed counts over labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from earshot.llm.page_samples import labelled_pages
from earshot.llm.words import small_batches

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript textarea select option button iframe object svg canvas title".split())
RAW = frozenset("script style textarea title iframe noscript template".split())
# Anything else ends an open head.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# An opening tag ends an open element of these, as closing tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr"}, "body": {"head"}}
SCOPES = frozenset("table ul ol dl td th article section div body".split())

PLAIN = frozenset("div section td".split())
LISTS = frozenset("ul ol dl menu p".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The longest first line whose words tell what a block is, as in "Leave a reply".
SHORT_LINE = 40

MIXED, MAIN, OFF = range(3)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_SENTENCE = re.compile(r"""[.!?\u2026\u3002\uff01\uff1f\u061f\u0964]["'\u00bb\u201d\u2019)\]]*\Z""")
_LABEL = re.compile(r"data-(main|off)")


@dataclass
class Page:
    """The block tree of a page: parents come before children; texts are in page order."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str]] = field(default_factory=list)
    # How many characters of each text are links.
    linked: list[int] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Read any markup, however broken, into its visible block tree."""
    page, open_tags, counts, pieces = Page(), [("body", 0)], Counter(["body"]), []
    hidden = at = linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            page.texts.append((open_tags[-1][1], text))
            page.linked.append(linked)
        pieces.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if open_tags[-1][0] == "head" and text.strip():
            close("head")
        if not hidden:
            pieces.append(text)
            linked += len(text.strip()) if counts["a"] else 0

    def close(tag: str) -> None:
        nonlocal hidden
        while counts[tag]:
            name, _ = open_tags[-1]
            if name in BLOCKS:
                flush()
            open_tags.pop()
            counts[name] -= 1
            hidden -= name in HIDDEN
            if name == tag:
                return

    while match := _TAG.search(source, at):
        read(source[at:match.start()])
        at = match.end()
        ending, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            if tag != "body":
                close(tag)
            continue
        if open_tags[-1][0] == "head" and tag not in IN_HEAD:
            close("head")
        if attributes.endswith("/") and (tag == "svg" or counts["svg"]):
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in BLOCKS and counts["p"]:
            close("p")
        for other in ENDS.get(tag, ()):
            # Only an element of the same list or table is ended.
            inner = next((name for name, _ in reversed(open_tags) if name == other or name in SCOPES - ENDS[tag]), None)
            if inner == other:
                close(other)
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if tag in VOID or tag in ("html", "body"):
            continue
        node = open_tags[-1][1]
        if tag in BLOCKS:
            page.parents.append(node)
            page.tags.append(tag)
            page.attributes.append(attributes)
            node = len(page.tags) - 1
        open_tags.append((tag, node))
        counts[tag] += 1
        hidden += tag in HIDDEN
    read(source[at:])
    flush()
    return page


def _contents(page: Page) -> list[set[str]]:
    """What the text in each block is like: mostly links, sentences or mere words, and the words of a short first line.

    A block that is all its parent holds tells nothing more than the parent did.
    """
    size = len(page.tags)
    chars, linked, prose, inner, first = [0] * size, [0] * size, [0] * size, [0] * size, [""] * size
    for (node, text), links in zip(reversed(page.texts), reversed(page.linked)):
        chars[node] += len(text)
        linked[node] += links
        prose[node] += len(text) if _SENTENCE.search(text) else 0
        first[node] = text
    mixed = [count > 0 for count in chars]
    for node in range(size - 1, 0, -1):
        parent = page.parents[node]
        inner[parent] += 1
        for counted in (chars, linked, prose):
            counted[parent] += counted[node]
    # A block's own text mostly follows its heading, so the heading counts as the first line.
    for node in range(size - 1, 0, -1):
        if page.tags[node] in HEADINGS and first[node]:
            first[page.parents[node]] = first[node]
    found = []
    for node in range(size):
        if node and inner[page.parents[node]] == 1 and not mixed[page.parents[node]]:
            found.append({"all of its parent"})
            continue
        kind = ("links" if 2 * linked[node] > chars[node] else "prose" if 2 * prose[node] > chars[node]
                else "words" if chars[node] else "nothing")
        words = _NAME.findall(first[node].lower()) if len(first[node]) <= SHORT_LINE and not _SENTENCE.search(first[node]) else []
        found.append({f"{'blocks' if inner[node] else 'text'} of {kind}", *(f"says {word}" for word in words or ["no name"])})
    return found


def _features(page: Page, contents: list[set[str]], node: int) -> set[str]:
    """What tells a block's label: its tag and names, or for a plain block without names its contents."""
    names = _NAME.findall(" ".join("".join(found) for found in _NAMES.findall(page.attributes[node])).lower())
    tag, parent = page.tags[node], page.parents[node]
    if tag in PLAIN and not names:
        return contents[node]
    if tag in LISTS and not names and contents[node] & {"blocks of links", "text of links"}:
        return {f"<{tag} of links"}
    return {f"{page.tags[parent]}<{tag}" if tag in ("header", "footer") else f"<{tag}", *names}


@dataclass
class PageModel:
    """What was counted: the odds that features mark the start of a label, and how often labels start.

    ``starts[label]`` maps a feature to its log odds against blocks that keep
    their parent's label; ``moves[parent][label]`` says how well a
    child's label goes with its parent's.
    """

    starts: dict[int, dict[str, float]]
    moves: list[list[float]]

    def _potentials(self, found: set[str]) -> list[list[float]]:
        """How well each label (column) of a block with these features fits each label (row) of its parent."""
        start = {label: exp(max(-30.0, min(30.0, sum(odds.get(f, 0.0) for f in found))))
                 for label, odds in self.starts.items()}
        return [[move * (1.0 if label == parent else start.get(label, 0.0)) for label, move in enumerate(row)]
                for parent, row in enumerate(self.moves)]

    def marginals(self, page: Page) -> list[list[float]]:
        """Each block's probabilities of the labels ``MIXED``, ``MAIN`` and ``OFF``."""
        size, contents = len(page.tags), _contents(page)
        below = [[1.0, 1.0, 1.0] for _ in range(size)]
        fits, up = [[]] * size, [[]] * size
        for node in range(size - 1, 0, -1):
            fits[node] = self._potentials(_features(page, contents, node))
            up[node] = _scaled([sum(f * b for f, b in zip(row, below[node])) for row in fits[node]])
            parent = page.parents[node]
            below[parent] = _scaled([b * u for b, u in zip(below[parent], up[node])])
        above, beliefs = [[1.0, 0.0, 0.0]] + [[]] * (size - 1), [[]] * size
        for node in range(size):
            if node:
                # What the parent believes without this child's own message.
                rest = [b / u if u else 0.0 for b, u in zip(beliefs[page.parents[node]], up[node])]
                above[node] = [sum(r * row[label] for r, row in zip(rest, fits[node])) for label in (MIXED, MAIN, OFF)]
            belief = [a * b for a, b in zip(above[node], below[node])]
            beliefs[node] = [b / (sum(belief) or 1.0) for b in belief]
        return beliefs

    def text(self, source: str | None) -> str:
        """The main text: one line per block, in page order; null and empty pages have none.

        A page without a block of main text gives all text that is nothing else either.
        """
        page = parse_page(source or "")
        beliefs = self.marginals(page)
        main = [text for node, text in page.texts if beliefs[node][MAIN] > 0.5]
        return "\n".join(main or [text for node, text in page.texts if beliefs[node][OFF] <= 0.5])


def _scaled(values: list[float]) -> list[float]:
    most = max(values)
    return [v / most for v in values]


def train_page_model(pages: Iterable[str]) -> PageModel:
    """Count features and parent-child label pairs over labelled pages (see ``page_samples``)."""
    seen, totals, moves = {None: Counter(), MAIN: Counter(), OFF: Counter()}, Counter(), Counter()
    for source in pages:
        page, labels = parse_page(source), [MIXED]
        contents = _contents(page)
        for node in range(1, len(page.tags)):
            mark, parent = _LABEL.search(page.attributes[node]), labels[page.parents[node]]
            labels.append({"main": MAIN, "off": OFF}[mark[1]] if mark else parent)
            start = labels[node] if labels[node] != parent else None
            seen[start].update(_features(page, contents, node))
            totals[start] += 1
            moves[parent, labels[node]] += 1
    features = set().union(*seen.values())
    starts = {label: {f: log((seen[label][f] + 0.1) / (totals[label] + 0.2)) - log((seen[None][f] + 0.1) / (totals[None] + 0.2))
                      for f in features} for label in (MAIN, OFF)}
    allowed = {MIXED: (MIXED, MAIN, OFF), MAIN: (MAIN, OFF), OFF: (MAIN, OFF)}
    rows = [[(moves[parent, label] + 0.1) / (sum(moves[parent, other] + 0.1 for other in labels)) if label in labels else 0.0
             for label in (MIXED, MAIN, OFF)] for parent, labels in allowed.items()]
    # Keeping a label weighs the same for both pure labels, so that long lists of children favour neither.
    return PageModel(starts, [rows[MIXED], *([value / rows[label][label] for value in rows[label]] for label in (MAIN, OFF))])


def _extract(batches: Iterator[pa.RecordBatch], model: PageModel) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        texts = pa.array([model.text(source) for source in batch.column("html").to_pylist()], pa.string())
        kept = [name for name in batch.schema.names if name not in ("html", "text")]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), texts], [*kept, "text"])


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``pages`` with ``text`` (the main text of ``html``) in place of ``html``.

    Without a model, one is trained from the sample pages of the library. An
    earlier ``text`` column is replaced; all other columns and all rows stay,
    repeated ones too, and an empty table gives an empty one. Pages are read whole,
    however long; null and empty ones have an empty text.
    """
    fields = [f for f in pages.schema.fields if f.name not in ("html", "text")]
    return pages.mapInArrow(partial(_extract, model=model or train_page_model(labelled_pages())),
                            T.StructType([*fields, T.StructField("text", T.StringType())]))
