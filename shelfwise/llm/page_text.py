"""Main text of web pages, found as the best-scoring stretch of each page.

A page is read as a row of tokens. Words speak for content and tags against
it; how much depends on the element they stand in and is learnt from pages that
mark their article themselves. One linear scan finds the contiguous stretch with
the greatest sum. Menus, adverts, forms and the like within it are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.storage import read

# Elements that begin and end a block of text. All others stand within a line.
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
select summary table tbody td tfoot th thead tr ul
""".split())
# Elements that are never part of an article.
NEVER_CONTENT = frozenset("aside button dialog footer form menu nav search select".split())
# Words in the class, id or role of an element that is not part of the article.
NOT_CONTENT_WORDS = frozenset("""
ad ads adslot advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice notification
paywall popup promo promotion related replies reply search share sharing sidebar social sponsor sponsored subscribe
toolbar widget
""".split())
# ... unless its name says that it merely stands beside such a thing ("with-sidebar").
BESIDE_WORDS = frozenset("and has hide no show with without".split())
# Elements that mark the main content; pages with one of them serve as labelled examples.
MARKS_CONTENT = frozenset(("article", "main"))
# Elements whose end tag may be left out before another of the same kind.
CLOSED_BY_NEXT = frozenset("dd dt li option p td th tr".split())

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)                                                        # comment
  | <(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
  | <[!?][^>]*>
""", re.I | re.S | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|display\s*:\s*none""", re.I)

# Labelled pages that the scores are learnt from, at most.
SAMPLE_PAGES = 5000

# Scores of tokens that no labelled page shows, and the range of learnt ones.
WORD_SCORE, LINK_SCORE, WORD_RANGE = 1.0, -1.0, (-2.0, 2.0)
TAG_SCORE, TAG_RANGE = -0.5, (-1.0, -0.1)


class Token(NamedTuple):
    """A tag (without text) or the text between two tags."""
    key: str        # what the score depends on: "tag p", "word p", "word li link"
    text: str
    block: int      # number of the block that the text belongs to
    left_out: bool  # within a menu, advert, form, ...
    marked: bool    # within an element that marks the main content


def _not_content(name: str, rest: str, marked: bool) -> bool:
    """Whether an element with this start tag is never part of the article."""
    if name in NEVER_CONTENT or name == "header" and not marked:
        return True
    if not rest or name in ("html", "body", "main"):
        return False
    if _HIDDEN.search(rest):
        return True
    for groups in _NAMED.findall(rest):
        for part in "".join(groups).lower().split():
            words = set(re.split(r"[^a-z]+", part))
            if words & NOT_CONTENT_WORDS and not words & BESIDE_WORDS:
                return True
    return False


def tokens(page: str) -> Iterator[Token]:
    """The tags and texts of a page, in order. Unclosed and stray tags are tolerated."""
    open_elements: list[tuple[str, bool, bool]] = []  # name, left out, marks content
    names: Counter[str] = Counter()
    by_name = {0: "body"}  # what each depth counts as in the key of a word
    block, link, at = 0, False, 0
    left_out = marked = False

    def close(name: str) -> None:
        while names[name]:
            top = open_elements.pop()[0]
            names[top] -= 1
            if top == name:
                return

    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield Token(f"word {by_name[len(open_elements)]}{' link' * link}", page[at:found.start()], block, left_out, marked)
        at = found.end()
        name = (found["name"] or "").lower()
        if name == "br":
            yield Token("tag br", " ", block, left_out, marked)
        elif name == "a":
            link = not found["end"]
        elif name in BLOCKS:
            block, link = block + 1, False
            if found["end"]:
                close(name)
            else:
                top = open_elements[-1][0] if open_elements else ""
                if top == "p" or top == name and name in CLOSED_BY_NEXT:
                    close(top)
                _, outer_left_out, outer_marked = open_elements[-1] if open_elements else ("", False, False)
                now_left_out = outer_left_out or _not_content(name, found["rest"], outer_marked)
                if name != "hr":
                    open_elements.append((name, now_left_out, outer_marked or name in MARKS_CONTENT and not now_left_out))
                    names[name] += 1
                    # An advert in a div says nothing about words in other divs.
                    by_name[len(open_elements)] = name if now_left_out == outer_left_out or name in NEVER_CONTENT else "set apart"
                yield Token(f"tag {name}", "", block, outer_left_out, outer_marked)
            _, left_out, marked = open_elements[-1] if open_elements else ("", False, False)
    if at < len(page):
        yield Token("word body", page[at:], block, left_out, marked)


def _weight(token: Token) -> int:
    return len(token.text.split()) if token.key.startswith("word") else 1


def learnt_scores(pages: DataFrame, size: int = SAMPLE_PAGES) -> dict[str, float]:
    """Scores of words and tags by the element they stand in.

    Counts, over pages that mark their main content (``article`` or ``main``),
    how often each kind of token stands inside and outside it; the score is the
    logarithm of the ratio, close to the fixed one for kinds seen rarely. Words of adverts, menus and the like count as
    outside. ``size`` pages are looked at, chosen by a hash of ``page_id``. The
    result has at most three numbers for each block element of HTML. Without
    labelled pages it is empty, and fixed scores apply.
    """
    chosen = (pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(size))

    def counted(parts: Iterable[list[tuple]]) -> Iterator[tuple]:
        inside, outside = Counter(), Counter()
        for part in parts:
            for (page,) in part:
                found = list(tokens(page or ""))
                if any(t.marked for t in found):
                    for t in found:
                        (inside if t.marked and not t.left_out else outside)[t.key] += _weight(t)
        for key in inside.keys() | outside.keys():
            yield key, inside[key], outside[key]

    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html")
    sums = map_rows(sample, counted, "key string, inside long, outside long").groupBy("key").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    scores = {}
    for key, inside, outside in sums.collect():
        low, high = WORD_RANGE if key.startswith("word") else TAG_RANGE
        scores[key] = min(high, max(low, math.log((inside + math.exp(_score(key, {}))) / (outside + 1))))
    return scores


def _score(key: str, scores: dict[str, float]) -> float:
    unseen = LINK_SCORE if key.endswith("link") else WORD_SCORE if key.startswith("word") else TAG_SCORE
    return scores.get(key, unseen)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous stretch with the greatest sum, the first of equal ones.

    Empty (0, 0) if no score is above zero.
    """
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def main_text(page: str, scores: dict[str, float]) -> str:
    """The blocks of text that the best stretch of a page touches, one a line."""
    found = list(tokens(page))
    # What is left out anyway scores nothing, so that it does not part an article in two.
    low, high = best_stretch([0.0 if t.left_out else _score(t.key, scores) * _weight(t) for t in found])
    touched = {t.block for t in found[low:high]}
    blocks: dict[int, list[str]] = {}
    for t in found:
        if t.text and not t.left_out and t.block in touched:
            blocks.setdefault(t.block, []).append(t.text)
    lines = (" ".join(html.unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def page_texts(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Extract the main text of every whole page.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are
    ignored. Scores are learnt from ``labelled``, by default the same pages.
    Returns ``page_id, url, text``, one row for each input row, repeated rows
    included. Character references are decoded, white space within a block is
    one space, and blocks are joined by a line feed. ``text`` is empty for null
    and empty pages and pages without content.
    """
    scores = learnt_scores(pages if labelled is None else labelled)

    def rows(parts: Iterable[list[tuple]]) -> Iterator[tuple]:
        for part in parts:
            for page_id, url, page in part:
                yield page_id, url, main_text(page or "", scores)

    return map_rows(pages.select("page_id", "url", "html"), rows, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = page_texts(read(spark, data_dir, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
