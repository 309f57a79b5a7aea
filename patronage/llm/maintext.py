"""The main text of web pages as the best-scoring stretch of their words and tags.

Words score by the elements around them and tags cost a little; one linear scan finds the contiguous
stretch of the page with the highest sum. The weights come from pages that mark their main text
themselves: an element whose words are always outside it counts against the words inside it. Within the
element that holds the article such words count nothing, so a box between two paragraphs parts neither
from the other.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tables import read_table

#: At most so many pages set the weights.
TRAINING_PAGES = 10_000
TAG_COST = 0.05
#: Words that a guess about an element is worth against what the training pages show.
GUESS_WORDS = 20
#: The article's element holds this share of the best stretch's words at least.
ARTICLE_SHARE = 0.9

#: Elements that mark a page's main text.
MAIN = {"article", "main"}
#: Elements whose text is never shown as text.
HIDDEN = "script|style|noscript|template|svg|math|textarea|select|iframe|object|title"
#: Elements, and words in classes and ids, that usually hold something else than the article.
ASIDE = set("nav header footer aside form button dialog menu label fieldset head".split())
ASIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies
    disqus footer form header menu modal nav navbar navigation newsletter notice popup promo promotion related
    replies reply respond share sharing sidebar social sponsored subscribe widget""".split())
#: Elements that say nothing about their text but by their classes.
PLAIN = {"div", "section"}
#: Elements within a line; all others begin a new block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
#: Elements without an end, or whose end is often left out.
OPEN = INLINE | set("p li dt dd option tr td th thead tbody tfoot colgroup col hr input meta link base area embed param track h1 h2 h3 h4 h5 h6".split())

_TOKENS = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({HIDDEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)|</?\Z""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Around:
    """The elements about a text, by what they add to those outside of them; so deep nesting costs no more than flat pages."""

    __slots__ = ("names", "outer", "weight")

    def __init__(self, names: tuple[str, ...], outer: Around | None):
        self.names, self.outer = names, outer
        self.weight: float | None = None

    def __iter__(self) -> Iterator[str]:
        own: Around | None = self
        while own is not None:
            yield from own.names
            own = own.outer


def tokens(page: str) -> Iterator[tuple[str, str, Around, int]]:
    """The page as (kind, value, around, depth): kind is "text", or "tag" with the element's name.

    ``around`` names the elements about a text: each as it is, and with each word of its class and id.
    ``depth`` is how many elements are open, after the tag if it is one.
    """
    around = Around((), None)
    open_elements: list[tuple[str, Around]] = []
    places: dict[str, list[int]] = {}
    named: set[str] = set()
    at = 0
    for match in _TOKENS.finditer(page):
        if match.start() > at:
            yield "text", page[at:match.start()], around, len(open_elements)
        at = match.end()
        closing, name, attributes = match[2], (match[3] or "").lower(), match[4]
        if not name:
            continue
        if name not in OPEN and not (attributes or "").rstrip().endswith("/"):
            if not closing:
                names = {word for found in _NAMES.findall(attributes or "") for word in re.split(r"[\s_-]+", "".join(found).lower())}
                new = tuple((({name} - PLAIN) | {f"{name}.{word}" for word in names if word}) - named)
                places.setdefault(name, []).append(len(open_elements))
                open_elements.append((name, around))
                if new:
                    named.update(new)
                    around = Around(new, around)
            elif places.get(name):
                for _ in range(len(open_elements) - places[name][-1]):
                    inner, outside = open_elements.pop()
                    places[inner].pop()
                    if around is not outside:
                        named.difference_update(around.names)
                        around = outside
        yield "tag", name, around, len(open_elements)
    if at < len(page):
        yield "text", page[at:], around, len(open_elements)


def _guess(element: str) -> float:
    name, _, word = element.partition(".")
    return 0.0 if name in ASIDE or word in ASIDE_NAMES else 1.0


def _best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum."""
    best = total = 0.0
    first = start = end = 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, i
        total += score
        if total > best:
            best, start, end = total, first, i + 1
    return start, end


def _article(found: list[tuple[str, str, Around, int]], scores: list[float], start: int, end: int) -> tuple[int, int]:
    """Start and end of the element that holds the article, given the best stretch: the marked one about
    it, or else the innermost one with most of its words. Empty if only the page as a whole holds it."""
    words = [max(0.0, x) for x in scores[start:end]]
    total, seen, middle = sum(words), 0.0, start
    # Whatever holds most of the words holds the middle one.
    while seen + words[middle - start] < total / 2:
        seen += words[middle - start]
        middle += 1
    first, last, inside = middle, middle + 1, words[middle - start]
    article = (0, 0)
    for depth in range(found[middle][3], 0, -1):
        while first and found[first - 1][3] >= depth:
            first -= 1
            inside += words[first - start] if start <= first < end else 0
        while last < len(found) and found[last][3] >= depth:
            inside += words[last - start] if start <= last < end else 0
            last += 1
        name = found[first][1]
        if inside >= ARTICLE_SHARE * total and name in MAIN:
            return first, last
        if inside >= ARTICLE_SHARE * total and article == (0, 0) and name not in ("html", "body"):
            article = first, last
    return article


class PageWeights:
    """How much a word counts inside an element: 1 in the main text, -1 outside of it."""

    def __init__(self, inside: dict[str, int], total: dict[str, int]):
        self.known = {x: self._weight(x, inside.get(x, 0), n) for x, n in total.items()}

    @staticmethod
    def _weight(element: str, inside: int, total: int) -> float:
        share = (inside + GUESS_WORDS * _guess(element)) / (total + GUESS_WORDS)
        # An element that holds main text and other things says nothing against its words.
        return 1.0 if share > 0.1 else -1.0

    def of(self, around: Around) -> float:
        """The least weight of the elements about a text."""
        inner, own = [], around
        while own.weight is None and own.outer is not None:
            inner.append(own)
            own = own.outer
        weight = 1.0 if own.weight is None else own.weight
        for own in reversed(inner):
            weight = own.weight = min(weight, *(self.known[x] if x in self.known else self._weight(x, 0, 0) for x in own.names))
        return weight

    def main_text(self, page: str) -> str:
        """The blocks of the best stretch, parted by empty lines."""
        found = list(tokens(page))
        weights = [self.of(around) if kind == "text" else 0 for kind, _, around, _ in found]
        scores = [weight * len(value.split()) if kind == "text" else -TAG_COST
                  for (kind, value, _, _), weight in zip(found, weights, strict=True)]
        start, end = _best_stretch(scores)
        if start < end:
            first, last = _article(found, scores, start, end)
            boxes = [i for i in range(first, last) if weights[i] < 0 and scores[i]]
            for i in boxes:
                scores[i] = 0.0
            if boxes:
                start, end = _best_stretch(scores)
        blocks = [[]]
        for (kind, value, _, _), weight in zip(found[start:end], weights[start:end], strict=True):
            if kind == "text":
                blocks[-1] += [value] if weight > 0 else []
            elif value == "br":
                blocks[-1].append(" ")
            elif value not in INLINE:
                blocks.append([])
        texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
        return "\n\n".join(text for text in texts if text)


def fit_page_weights(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> PageWeights:
    """Weights from those of ``pages`` (html) that mark their main text; of more than
    ``training_pages`` the ones of lowest hash are taken."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                for kind, value, around, _ in tokens(page):
                    if kind == "text" and (n := len(value.split())):
                        total.update(dict.fromkeys(around, n))
                        if MAIN.intersection(around):
                            inside.update(dict.fromkeys(around, n))
        yield pa.record_batch({"element": pa.array(list(total), pa.string()), "inside": pa.array([inside[x] for x in total], pa.int64()),
                               "total": pa.array(list(total.values()), pa.int64())})

    marked = pages.select("html").filter(F.lower("html").rlike("<(" + "|".join(sorted(MAIN)) + r")\b"))
    share = training_pages / max(1, marked.count())
    if share < 1:
        # A hash below the share, as sorting would move whole pages.
        marked = marked.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < int(share * 1_000_003))
    rows = marked.mapInArrow(count, "element string, inside long, total long").groupBy("element").agg(
        F.sum("inside").alias("inside"), F.sum("total").alias("total")).collect()
    return PageWeights({x.element: x.inside for x in rows}, {x.element: x.total for x in rows})


def main_text(weights: PageWeights, page: str | Column = "html") -> Column:
    """The main text of an HTML page; null, and pages without any, give an empty text."""
    return F.arrow_udf(lambda column: pa.array([weights.main_text(x or "") for x in column.to_pylist()], pa.string()),
                       "string", F.ArrowUDFType.SCALAR)(page)


def extracted_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", main_text(fit_page_weights(pages)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
