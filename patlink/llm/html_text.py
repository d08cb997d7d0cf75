"""Main text of web pages: flat text blocks, kept or dropped by a decision tree over their size, links and neighbours."""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from patlink.llm.batches import add_columns

# Comments, elements whose content is no text, and tags.  Scripts, styles and text areas without an end run to the end of
# the page, as in browsers; of the other elements only the tag is left out then, or if it closes itself.
PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                   r"|<(title|noscript|template|svg|select|button|iframe)(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<!/)>"
                   r"[^<]*+(?:<(?!/?\2[\s/>])[^<]*+)*+</\2[^>]*>"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_AT_BLOCK = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset("article main".split())
ASIDE = frozenset("nav footer aside form dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id and role that often, but not always, name what surrounds an article.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split())

# Those of them that also name parts of an article.
SUBJECT_WORDS = frozenset("form login recommended related search share sharing social".split())

# Labelled page parts under such names: place (1 in an article, 0 not), how often one of the words names the part and
# what it stands in, words, share of linked words, and whether the part may hold main text.
PARTS = """
1 1 300 0.0 yes
1 1  90 0.2 yes
1 1  30 0.0 yes
1 2 200 0.1 yes
1 2  40 0.0 yes
1 3  60 0.0 yes
0 1 900 0.1 yes
0 1 400 0.3 yes
0 2 500 0.0 yes
0 1 160 0.0 yes
1 1   1 0.0 no
1 1   6 0.0 no
1 1  14 0.0 no
1 2  20 0.1 no
1 1  60 0.9 no
1 2 150 0.8 no
1 1 400 0.7 no
1 5 300 0.0 no
1 4 200 0.1 no
1 6  45 0.0 no
0 1   4 0.0 no
0 1  13 0.0 no
0 1  40 0.1 no
0 2  80 0.0 no
0 1 200 0.9 no
0 1 600 0.7 no
0 5 500 0.0 no
0 4 900 0.1 no
"""

# Labelled blocks: place (1 in an article, -1 in a part beside it, 0 neither), words, share of linked words, the same
# of the block before and after, and whether the block belongs to the main text.
BLOCKS = """
 1   8 0.0   0 0.0  60 0.0 yes
 1  60 0.0   8 0.0  45 0.0 yes
 1   1 0.0  50 0.0  30 0.0 yes
 1   2 0.0   4 0.0   0 0.0 yes
 1  12 1.0  40 0.0  70 0.0 yes
 1 120 0.1  30 0.0  12 0.0 yes
 1   5 0.0   0 0.0   3 1.0 yes
 1  35 0.3  12 1.0  10 1.0 yes
-1   1 1.0   0 0.0   1 1.0 no
-1   1 1.0   1 1.0   2 1.0 no
-1  12 0.0   1 1.0   9 0.0 no
-1  90 0.0   5 0.0  40 0.0 no
-1  30 0.0  60 0.0   0 0.0 no
-1   6 0.5  80 0.0   0 0.0 no
-1  45 0.0  70 0.0  50 0.0 no
-1   8 0.0   2 1.0  60 0.0 no
-1  15 0.0  60 0.0   0 0.0 no
-1  17 0.0  90 0.0   0 0.0 no
-1  22 0.0  40 0.0  35 0.0 no
-1  40 0.0   6 0.0  55 0.0 no
-1  70 0.1  40 0.0  30 0.0 no
-1  20 0.0  70 0.0  45 0.1 no
-1   7 0.0   1 1.0  48 0.0 no
-1   6 0.0  50 0.0  40 0.0 no
-1  16 0.0  35 0.0   4 1.0 no
-1  30 0.2   2 1.0  25 0.0 no
-1  55 0.0   0 0.0  65 0.0 no
-1  10 0.1  20 0.0  50 0.0 no
 0   2 1.0   0 0.0   2 1.0 no
 0   3 1.0   2 1.0   4 1.0 no
 0   1 1.0   3 1.0  50 0.0 no
 0  14 0.9   3 1.0   5 1.0 no
 0  25 0.8  10 0.9  20 0.9 no
 0  40 0.0   6 0.0  55 0.0 yes
 0  70 0.1  40 0.0  30 0.0 yes
 0  22 0.0  60 0.0  45 0.1 yes
 0   7 0.0   1 1.0  48 0.0 yes
 0   6 0.0  50 0.0  40 0.0 yes
 0  15 0.0  35 0.0   4 1.0 yes
 0   5 0.0   2 1.0   3 1.0 no
 0   6 0.0   2 1.0   0 0.0 no
 0   4 0.0   3 0.0   5 0.2 no
 0  30 0.2   2 1.0  25 0.0 yes
"""


def blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Text blocks in page order: text, place, words, linked words.

    A block ends at every tag that is not inline.  Inside an article or the page's main element a header is part
    of it; elsewhere a header stands beside the text.  So do parts that are named so in full; for others with ASIDE_WORDS in
    their names PARTS decides.
    """
    found, inside, stack, parts, linked = [], [], [], [], []
    place, link, at = 0, 0, 0
    named: list[list[int]] = []  # parts under such names: place, how often named, words, linked words
    words_around: tuple[str, ...] = ()
    around: tuple[int, ...] = ()  # the parts that the text stands in

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, place, len(text.split()), len(html.unescape("".join(linked)).split())))
            inside.append(around)
            for part in around:
                named[part][2] += found[-1][2]
                named[part][3] += found[-1][3]
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if link:
            linked.append(text)

    for piece in PIECE.finditer(page):
        if piece.start() > at:
            add(page[at:piece.start()])
        at = piece.end()
        name = (piece[4] or "").lower()
        if not name:
            if piece[1] or piece[2]:
                add(" ")
            continue
        if name == "a":
            link = 0 if piece[3] else 1
        if name in INLINE:
            if name == "br":
                add(" ")
            continue
        close_block()
        if piece[3]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                _, place, around, words_around = stack[depth]
                del stack[depth:]
        elif name not in VOID:
            if stack and stack[-1][0] in ENDS_AT_BLOCK and (stack[-1][0] == name or stack[-1][0] == "p"):
                _, place, around, words_around = stack.pop()
            stack.append((name, place, around, words_around))
            if name in CONTENT and place == 0:  # names of what holds the whole article say nothing of it
                around, words_around = (), ()
            place = -1 if piece[5] and stands_beside(name, piece[5]) else place_of(name, place)
            if place >= 0 and piece[5] and (names := aside_words(name, piece[5])):
                words_around += names
                around += (len(named),)
                named.append([place, max(map(words_around.count, names)), 0, 0])
    if at < len(page):
        add(page[at:])
    close_block()
    if not named:
        return found
    belongs = decide(trained_tree(PARTS), np.array([(p, times, words, links / max(words, 1)) for p, times, words, links in named]))
    return [block if all(belongs[part] for part in parts) else (block[0], -1, *block[2:])
            for block, parts in zip(found, inside)]


def place_of(name: str, place: int) -> int:
    """Where text inside a tag stands, given where the tag stands: what lies beside the article stays there."""
    if place < 0 or name in ASIDE or name == "header" and place == 0:
        return -1
    return 1 if name in CONTENT else place


def stands_beside(name: str, attributes: str) -> bool:
    """Whether a class, id or role says in full what a part is, such as ``comments``, ``sidebar`` or ``cookie-notice``.

    Names that hold other words as well (``has-sidebar``, ``share-price``) or only SUBJECT_WORDS don't.
    """
    if name in HEADINGS or name in CONTENT or name in ("body", "html", "head"):
        return False
    for match in NAMED.finditer(attributes):
        for token in match[1].strip("\"'").split():
            words = [word.lower() for word in PART.findall(token)]
            if words and all(map(ASIDE_WORDS.__contains__, words)) and not all(map(SUBJECT_WORDS.__contains__, words)):
                return True
    return False


def aside_words(name: str, attributes: str) -> tuple[str, ...]:
    """The ASIDE_WORDS in a tag's class, id and role, in the singular; a heading's names tell its subject instead."""
    if name in HEADINGS or name in ("body", "html", "head"):
        return ()
    return tuple(word.lower().removesuffix("s") for match in NAMED.finditer(attributes)
                 for word in PART.findall(match[1]) if word.lower() in ASIDE_WORDS)


def block_features(found: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Place, words and share of linked words of each block, then words and share of the ones before and after."""
    own = np.array([(place, words, linked / words) for _, place, words, linked in found])
    edge = np.zeros((1, 2))
    return np.concatenate([own, np.concatenate([edge, own[:-1, 1:]]), np.concatenate([own[1:, 1:], edge])], axis=1)


def grow(x: np.ndarray, keep: np.ndarray) -> tuple | bool:
    """A decision tree: (feature, threshold, below or equal, above), or the answer of a leaf."""
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for low, high in zip(values, values[1:]):
            left = x[:, feature] <= (low + high) / 2
            impurity = sum(part.sum() * (1 - part.mean()) for part in (keep[left], keep[~left]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, (low + high) / 2, left)
    if keep.all() or not keep.any() or best is None:
        return bool(keep.mean() >= 0.5)
    _, feature, threshold, left = best
    return feature, threshold, grow(x[left], keep[left]), grow(x[~left], keep[~left])


@lru_cache(maxsize=2)
def trained_tree(labelled: str) -> tuple | bool:
    rows = [line.split() for line in labelled.strip().splitlines()]
    return grow(np.array([row[:-1] for row in rows], float), np.array([row[-1] == "yes" for row in rows]))


def decide(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, threshold, below, above = tree
    left = x[:, feature] <= threshold
    answer = np.empty(len(x), bool)
    answer[left], answer[~left] = decide(below, x[left]), decide(above, x[~left])
    return answer


def main_text(page: str) -> str:
    """The article of a page: its blocks with white space collapsed, one per line; empty if there is none."""
    found = blocks(page)
    if not found:
        return ""
    return "\n".join(block[0] for block, keep in zip(found, decide(trained_tree(BLOCKS), block_features(found))) if keep)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page, and ``n_chars``; a null page counts as empty."""
    def compute(values: list) -> dict:
        texts = [main_text(x) if x else "" for x in values]
        return {"text": texts, "n_chars": [len(x) for x in texts]}

    return add_columns(pages, column, "text string, n_chars long", compute)
