"""Main text of web pages: the contiguous region with the highest score.

Words score positive and tags negative.  How much a word counts depends on the elements
around it: pages that mark their text with one ``<article>`` or ``<main>`` are labelled
examples, from which every kind of element gets the log-odds that its words are main text.
One linear scan finds the best region; boilerplate nested inside it is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import map_batches, stored
from queueframe.plans.tables import table

SAMPLE_PAGES = 5_000
KNOWN_ELEMENTS = 20_000
TAG_SCORE = -0.2
# Comments and elements without readable text, which go with all they hold.  Left open, the
# ones in ``_SWALLOWING`` take the rest of the page with them, as in a browser; the others only their tag.
_UNREAD = re.compile(r"<!--|<(script|style|noscript|template|svg|textarea|select|title|iframe|object)\b[^>]*>", re.I)
_SWALLOWING = frozenset(("", "script", "style", "textarea", "title", "iframe"))
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_SECTIONS = frozenset("article main section div nav header footer aside form ul ol dl table figure details dialog menu "
                      "body button fieldset".split())
_LABELS = frozenset(("article", "main"))
# Words that usually mark boilerplate where they end an element's name, a class, an id or a role, or where
# only a word for a part of the page follows: ``site-header`` and ``related-links``, not ``related-work``.
_BOILERPLATE = re.compile(r"(?:^|[^a-z])(?:nav\w*|menu\w*|header|footer|aside|side-?bar\w*|ads?|advert\w*|banner\w*|cookies?|"
                          r"notices?|promo\w*|sponsor\w*|share|social|related|comments?|form|button|dialog|popup|modal|"
                          r"subscribe|newsletter|breadcrumbs?|search|login|contentinfo|complementary)"
                          r"(?:[-_](?:area|articles?|bar|block|box|column|container|group|icons?|inner|items?|left|links?|list|"
                          r"panel|posts?|right|row|section|slot|stories|top|unit|widget|wrap|wrapper|[0-9]+))*(?:$|[^a-z_-])")


class Element:
    """An open element: its kind, its name with classes, ids and roles, and what it takes over from those around it."""

    __slots__ = ("kind", "name", "parent", "labelled", "score", "worst")

    def __init__(self, kind: str, name: str, parent: Element | None, score: float):
        self.kind, self.name, self.parent, self.score = kind, name, parent, score
        self.labelled = kind in _LABELS or (parent is not None and parent.labelled)
        self.worst = min(score, parent.worst) if parent else score


def without_unread(page: str) -> str:
    """The page with a mark in place of everything that nobody reads."""
    kept, at, never_closed = [], 0, set()
    while found := _UNREAD.search(page, at):
        kept += page[at:found.start()], " <!> "
        at, kind = found.end(), (found[1] or "").lower()
        if kind == "svg" and found[0].endswith("/>"):
            continue
        end = None if kind in never_closed else re.compile(rf"</{kind}\s*>" if kind else "-->", re.I).search(page, at)
        if end:
            at = end.end()
        elif kind in _SWALLOWING:
            return "".join(kept)
        else:
            never_closed.add(kind)
    return "".join(kept) + page[at:]


def text_runs(page: str | None, score: Callable[[str], float]) -> Iterator[tuple[str, Element | None, bool, int]]:
    """The runs of text between tags: text, the innermost element around it, whether a block begins there,
    and the tags since the last run.  ``score`` rates an element by its name."""
    source = without_unread(page or "")
    around: Element | None = None
    still_open: Counter[str] = Counter()
    at, fresh, tags = 0, True, 0
    while True:
        tag = _TAG.search(source, at)
        text = source[at:tag.start() if tag else len(source)]
        if text.strip():
            yield text, around, fresh, tags
            fresh, tags = False, 0
        elif text and not fresh:
            yield " ", around, False, 0
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name, tags = tag[2].lower(), tags + 1
        if name == "br":
            yield " ", around, False, 0
        fresh = fresh or name not in _INLINE
        if name in _SECTIONS:
            if tag[1]:
                closes = still_open[name] > 0
                while closes:
                    still_open[around.kind] -= 1
                    closes, around = around.kind != name, around.parent
            elif not tag[3].endswith("/"):
                marks = " ".join(sorted({w for found in _NAMED.findall(tag[3]) for w in "".join(found).lower().split()}))
                full = f"{name} {marks}".strip()
                around = Element(name, full, around, score(full))
                still_open[name] += 1


def element_score(name: str, inside: int = 0, outside: int = 0) -> float:
    """Log-odds that words directly in an element are main text; its name is worth 20 words."""
    prior = 1 if _BOILERPLATE.search(name) else 19 if name.split(" ")[0] in _LABELS else 12
    return log((inside + prior) / (outside + 20 - prior))


def element_scores(pages: DataFrame) -> dict[str, float]:
    """Scores of the elements met on labelled pages, at most ``KNOWN_ELEMENTS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for page in batch.column(0).to_pylist():
                if len(re.findall(r"<(?:article|main)\b", page or "", re.I)) != 1:
                    continue
                for text, around, _, _ in text_runs(page, lambda name: 0.0):
                    if around:
                        (inside if around.labelled else outside)[around.name] += len(text.split())
            names = list(inside | outside)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                 pa.array([outside[n] for n in names], pa.int64())], ["element", "inside", "outside"])

    top = (map_batches(pages.select("html"), count, "element string, inside long, outside long").groupBy("element")
           .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
           .orderBy(F.desc(F.col("inside") + F.col("outside")), "element").limit(KNOWN_ELEMENTS))
    return {r.element: element_score(r.element, r.inside, r.outside) for r in top.collect()}


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """Blocks of the best region, one a line, with references decoded and white space folded."""
    runs, best, region, total, start = [], 0.0, (0, 0), 0.0, 0
    rated = text_runs(page, lambda name: scores[name] if name in scores else element_score(name))
    for i, (text, around, fresh, tags) in enumerate(rated):
        # Boilerplate stays boilerplate whatever lies in it.
        score = 0.5 if around is None else around.worst if around.worst < 0 else around.score
        runs.append((text, score, fresh))
        total += tags * TAG_SCORE
        if total <= 0:
            total, start = 0.0, i
        # Inside a marked article it is left out below and does not end the region.
        if score > 0 or around is None or not around.labelled:
            total += score * len(text.split())
        if total > best:
            best, region = total, (start, i + 1)
    blocks: list[list[str]] = []
    for text, score, fresh in runs[slice(*region)]:
        if fresh or not blocks:
            blocks.append([])
        if score >= 0:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` is empty where a page is null, empty or has no main text.  Element scores come
    from at most ``SAMPLE_PAGES`` pages.  Repeated rows and rows without an id are kept, and
    other columns are ignored.
    """
    chosen = (pages.select("page_id").filter("page_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES))
    known = element_scores(stored(pages.select("page_id", "html").join(F.broadcast(chosen), "page_id"), "sample-pages"))
    scores = pages.sparkSession.sparkContext.broadcast(known)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), scores.value) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return map_batches(pages.select("page_id", "url", "html"), task, "page_id long, url string, text string, n_chars long")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))
