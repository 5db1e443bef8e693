"""Main text of web pages by a tree-structured graphical model.

A page is read as a tree of block elements.  Each block is content or not; its
tag, class names, links and text speak for one or the other, and potentials
between parent and child let neighbours in the tree agree.  Sum-product
messages, once up and once down the tree, give every block its exact marginal.
The potentials are trained on labelled pages by following the gradient of
their likelihood, which the same messages provide.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm.labelled_pages import labelled_pages
from aspectra.llm.rows import map_rows

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PART = re.compile(r"[a-z]+")
#: The end of a sentence of some length.
SENTENCE = re.compile(r"[^.!?]{30}[.!?](?=\s|$)")
#: Elements whose inside is never text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "iframe", "textarea", "select", "svg", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An open element of the first kind ends when one of the second kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass
class Block:
    """A block element: its parent's place, its evidence, and the runs of text directly in it."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    main: bool = False
    letters: int = 0
    linked: int = 0
    sentences: int = 0


def read_page(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The blocks of a page, parents first, and its texts in page order with their blocks."""
    blocks, texts = [Block("page", -1)], []
    stack: list[tuple[str, int]] = [("page", 0)]  # open elements with the block they belong to
    opened: Counter[str] = Counter()
    outer = [0]  # places of open elements that aren't inline
    run: list[str] = []

    def close_run() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            texts.append((stack[-1][1], text))

    def push(tag: str, block: int) -> None:
        opened[tag] += 1
        if tag not in INLINE:
            outer.append(len(stack))
        stack.append((tag, block))

    def pop() -> str:
        tag, _ = stack.pop()
        opened[tag] -= 1
        if outer[-1] == len(stack):
            outer.pop()
        return tag

    at = 0
    while True:
        found = TAG.search(page, at)
        piece = html.unescape(page[at:found.start() if found else len(page)])
        if piece:
            run.append(piece)
            block = blocks[stack[-1][1]]
            block.letters += len(piece)
            block.sentences += len(SENTENCE.findall(piece))
            block.linked += len(piece) * any(tag == "a" for tag, _ in stack[-3:])
        if not found:
            close_run()
            return blocks, texts
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in EMPTY:
            run.append(" " if tag in ("br", "wbr", "img", "input") else "")
            if tag == "hr":
                close_run()
        elif tag in HIDDEN and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif not tag:
            continue
        elif closing:
            if opened[tag]:
                if tag not in INLINE:
                    close_run()
                while pop() != tag:
                    pass
        elif tag in INLINE:
            push(tag, stack[-1][1])
        else:
            close_run()
            # A paragraph, list item or cell ends where a block starts that it can't hold.
            holder = stack[outer[-1]][0]
            if holder == "p" or tag in ENDS.get(holder, ()):
                keep = outer[-1]
                while len(stack) > keep:
                    pop()
            names = [n for m in NAMES.finditer(found[3]) for n in PART.findall((m[1] or m[2] or m[3] or "").lower())]
            parent = stack[-1][1]
            blocks.append(Block(tag, parent, names,
                                "data-other" not in found[3] and ("data-main" in found[3] or blocks[parent].main)))
            push(tag, len(blocks) - 1)


def evidence(blocks: list[Block]) -> list[list[str]]:
    """What speaks for or against each block being content."""
    out = []
    for block in blocks:
        share = block.linked / block.letters if block.letters else 0
        size = "none" if not block.letters else min(4, int(math.log10(block.letters + 1) * 2))
        above = blocks[max(block.parent, 0)].tag
        out.append(["all", f"tag {block.tag}", f"in {'body' if above in ('page', 'html') else above}",
                    *(() if block.names else (f"{block.tag} without names",)),
                    f"size {size}", f"links {math.ceil(share * 3)}", f"sentences {min(block.sentences, 2)}",
                    *(f"name {n}" for n in set(block.names))])
    return out


@dataclass
class TreeModel:
    """Weights of the evidence, and of parent and child being (other, content), (content, other), (content, content)."""

    weights: dict[str, float]
    pairs: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def marginals(self, parents: list[int], facts: list[list[str]]) -> tuple[list[float], list[tuple]]:
        """Chance of being content for each block, and of the pairs of each block with its parent."""
        n, get = len(parents), self.weights.get
        pair = ((0.0, self.pairs[0]), (self.pairs[1], self.pairs[2]))  # by parent, then child
        own = [[0.0, sum(get(f, 0.0) for f in row)] for row in facts]
        up = [(0.0, 0.0)] * n
        for i in range(n - 1, 0, -1):
            a, b = own[i]
            up[i] = tuple(_log_sum(a + row[0], b + row[1]) for row in pair)
            own[parents[i]][0] += up[i][0]
            own[parents[i]][1] += up[i][1]
        # own now holds a block's evidence and that of all blocks below it.
        belief, joint = [tuple(own[0])] * n, [()] * n
        for i in range(1, n):
            above = belief[parents[i]]
            rest = (above[0] - up[i][0], above[1] - up[i][1])
            both = [rest[p] + pair[p][c] + own[i][c] for p in (0, 1) for c in (0, 1)]
            top = max(both)
            total = top + math.log(sum(math.exp(x - top) for x in both))
            joint[i] = tuple(math.exp(x - total) for x in both)
            belief[i] = (_log_sum(both[0], both[2]), _log_sum(both[1], both[3]))
        return [1 / (1 + math.exp(min(max(a - b, -700), 700))) for a, b in belief], joint


def _log_sum(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log1p(math.exp(-abs(a - b)))


def train(pages: Iterable[str], *, steps: int = 150, rate: float = 0.3, prior: float = 0.001) -> TreeModel:
    """Fit the model to pages that mark content with ``data-main``, and what isn't within it with ``data-other``."""
    read = []
    for page in pages:
        blocks, _ = read_page(page)
        read.append(([b.parent for b in blocks], evidence(blocks), [b.main for b in blocks]))
    model = TreeModel({})
    squares: dict[object, float] = defaultdict(lambda: 1e-6)
    for _ in range(steps):
        slope: dict[object, float] = defaultdict(float)
        for parents, facts, main in read:
            chance, joint = model.marginals(parents, facts)
            for i, (row, p, y) in enumerate(zip(facts, chance, main)):
                for f in row:
                    slope[f] += y - p
                if i:
                    state = 2 * main[parents[i]] + y
                    for k in (1, 2, 3):
                        slope[k] += (state == k) - joint[i][k]
        pairs = list(model.pairs)
        for key, value in slope.items():
            old = pairs[key - 1] if isinstance(key, int) else model.weights.get(key, 0.0)
            value -= prior * len(read) * old
            squares[key] += value * value
            new = old + rate * value / math.sqrt(squares[key])
            if isinstance(key, int):
                pairs[key - 1] = new
            else:
                model.weights[key] = new
        model.pairs = tuple(pairs)
    return model


def main_text(page: str | None, model: TreeModel) -> str:
    """The texts of all content blocks, one blank line apart."""
    blocks, texts = read_page(page or "")
    chance, _ = model.marginals([b.parent for b in blocks], evidence(blocks))
    return "\n\n".join(text for block, text in texts if chance[block] >= 0.5)


def page_texts(pages: DataFrame, *, labelled: Iterable[str] | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url, main ``text`` and ``n_chars``.

    The model is trained on ``labelled`` pages, by default on those that come
    with the package.  White space inside a block is one space.  Null pages,
    and pages without content, have an empty text.
    """
    model = train(labelled_pages() if labelled is None else labelled)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, model) for page in batch["html"]]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return map_rows(pages, run, "url string, text string, n_chars long").withColumnsRenamed(
        {"id": id_col, "url": url_col})
