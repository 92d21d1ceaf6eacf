"""Main text of web pages, by a probabilistic model over the element tree.

Each block element is main text or not.  The model has the chances of its
features given that label, and the chances of the label given the parent's.
Messages passed up and then down the tree give each block's marginal chance,
so a short paragraph inside an article is kept, and one in a menu is not.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never read: code, controls and what is not displayed.
HIDDEN = frozenset("head script style noscript template svg iframe select button textarea object canvas".split())
#: What may stand in a head; anything else ends a head that was not closed.
HEAD_PARTS = frozenset("head title base basefont bgsound link meta script style noscript noframes template".split())
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe"))
#: A start tag on the left closes an open element on the right.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
TABLE_PARTS = frozenset(("li", "dt", "dd", "tr", "td", "th", "option"))
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL = re.compile(r"\bdata-main=\"([01])\"")


class Block:
    """A block element: its parent's number, names, and what its text is like."""

    __slots__ = ("parent", "attributes", "names", "length", "linked", "stops")

    def __init__(self, parent: int, tag: str, attributes: str):
        self.parent, self.attributes = parent, attributes
        words = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
        self.names = {f"tag {tag}", *(f"word {word}" for word in re.findall(r"[a-z]+", words))}
        self.length = self.linked = self.stops = 0

    def features(self, above: Block) -> list[str]:
        share = self.linked / self.length if self.length else 0
        return [
            *self.names,
            *(f"above {name}" for name in above.names),
            f"links {(share > 0.2) + (share > 0.6)}",
            f"length {sum(self.length > n for n in (0, 30, 120, 500))}",
            f"stops {min(self.stops, 3)}",
        ]


def parse_page(source: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The blocks of a page, parents first, and its texts with their block.

    Tags need not be closed or nested well.  A text of ``(-1, " ")`` marks the
    edge of a block or a line break.
    """
    blocks, texts = [Block(-1, "page", "")], []
    stack: list[tuple[str, int]] = [("page", 0)]
    hidden = links = at = 0
    while found := TOKEN.match(source, at):
        at = found.end()
        closing, tag, attributes = found.groups()
        text = found[0]
        if stack[-1][0] == "head" and not closing and (tag.lower() not in HEAD_PARTS if tag else text[:2] not in ("<!", "<?") and not text.isspace()):
            stack.pop()
            hidden -= 1
        if tag is None:
            if text[:2] in ("<!", "<?") or hidden:
                continue
            text = html.unescape(text)
            texts.append((stack[-1][1], text))
            block, size = blocks[stack[-1][1]], len(text.strip())
            block.length += size
            block.linked += size if links else 0
            block.stops += text.count(". ") + text.rstrip().endswith((".", "!", "?"))
            continue
        tag = tag.lower()
        if tag not in INLINE:
            texts.append((-1, " "))
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if not depth:
                continue
            gone, stack = stack[depth:], stack[:depth]
            hidden -= sum(name in HIDDEN for name, _ in gone)
            links -= sum(name == "a" for name, _ in gone)
            continue
        if tag in VOID or attributes.endswith("/") and tag in HIDDEN:
            continue
        if tag not in INLINE:
            ends = CLOSES.get(tag, ()) if tag in TABLE_PARTS else ("p",)
            for depth in range(len(stack) - 1, 0, -1):
                name = stack[depth][0]
                if name in ends:
                    gone, stack = stack[depth:], stack[:depth]
                    links -= sum(name == "a" for name, _ in gone)
                if name not in INLINE and name not in TABLE_PARTS:
                    break
            blocks.append(Block(stack[-1][1], tag, attributes))
        stack.append((tag, len(blocks) - 1 if tag not in INLINE else stack[-1][1]))
        hidden += tag in HIDDEN
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(source, at)
            if tag in HIDDEN or hidden:
                at = end.start() if end else len(source)
    for block in reversed(blocks[1:]):
        above = blocks[block.parent]
        above.length, above.linked, above.stops = above.length + block.length, above.linked + block.linked, above.stops + block.stops
    return blocks, texts


def _log_sum(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    return max(a, b) + log(1 + exp(-abs(a - b)))


class PageModel:
    """Chances of features and labels, counted on labelled pages."""

    def __init__(self, labelled: list[str], prior: float = 0.3):
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        totals, steps = [0, 0], defaultdict(lambda: [prior, prior])
        for page in labelled:
            blocks, labels = parse_page(page)[0], [0]
            for block in blocks[1:]:
                own = LABEL.search(block.attributes)
                labels.append(int(own[1]) if own else labels[block.parent])
                totals[labels[-1]] += 1
                seen[labels[-1]].update(block.features(blocks[block.parent]))
                steps[labels[block.parent]][labels[-1]] += 1
        #: Log odds of main text for each feature, and log chances of each step.
        self.odds = {f: log((seen[1][f] + prior) / (totals[1] + 2 * prior)) - log((seen[0][f] + prior) / (totals[0] + 2 * prior)) for f in seen[0] | seen[1]}
        self.steps = [[log(n / sum(steps[above])) for n in steps[above]] for above in (0, 1)]

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Chance of each block being main text, by the sum-product algorithm."""
        own = [[0.0, sum(self.odds.get(f, 0.0) for f in block.features(blocks[block.parent]))] for block in blocks]
        own[0] = [0.0, -50.0]  # the page as a whole is not main text
        up = [[0.0, 0.0] for _ in blocks]
        for k in range(len(blocks) - 1, 0, -1):
            for above in (0, 1):
                up[k][above] = _log_sum(self.steps[above][0] + own[k][0], self.steps[above][1] + own[k][1])
                own[blocks[k].parent][above] += up[k][above]
        for k in range(1, len(blocks)):
            parent = own[blocks[k].parent]
            rest = [parent[above] - up[k][above] for above in (0, 1)]
            for label in (0, 1):
                own[k][label] += _log_sum(rest[0] + self.steps[0][label], rest[1] + self.steps[1][label])
        return [1 / (1 + exp(max(-700.0, min(700.0, x[0] - x[1])))) for x in own]

    def main_text(self, source: str) -> str:
        """Texts of the blocks that are main text, white space made single."""
        blocks, texts = parse_page(source)
        main = [chance >= 0.5 for chance in self.marginals(blocks)]
        return " ".join("".join(text for block, text in texts if block < 0 or main[block]).split())


def labelled_pages() -> list[str]:
    """The pages that come with the library, with texts of typical length."""
    source = files(__package__).joinpath("pages_labelled.html").read_text()
    sentence = "These are words of a sentence that fills a page to train on. "
    for mark, text in (("{s}", "A few words"), ("{m}", sentence), ("{l}", sentence * 8)):
        source = source.replace(mark, text)
    return source.split("====")


def extract_pages(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """The main text of every page.

    ``labelled`` has pages whose elements are marked as in the file of
    `labelled_pages`, which is used by default.  Result: ``page_id``, ``url``,
    ``text`` (empty if there is none, or no html) and ``n_chars``.  Repeated
    pages are each extracted; an empty table gives an empty result.
    """
    model = PageModel(labelled or labelled_pages())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(source.as_py() or "") for source in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    wanted = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return wanted.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
