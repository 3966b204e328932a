"""The main text of web pages, by classifying flat blocks of text.

Markup is cut into blocks at block-level elements.  A block is described by its
number of words and its link density, by those of the blocks before and after
it, and by its place: inside an article or main element or beside it, and inside
page furniture such as menus, notices or comments.  A decision tree grown from
the labelled pages below tells main text from the rest.  So a line that is one
link belongs to an article if text surrounds it, but not among other links.

A form counts as furniture unless it holds most of the page.  A NULL page counts as
empty.  Pages without main text give an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)(?:>|\Z)|</?\Z", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template head title iframe object svg canvas select textarea button label legend".split())
RAW = {"script", "style", "textarea", "title"}
FURNITURE_TAGS = set("nav header footer aside menu dialog fieldset".split())
MAIN_TAGS = {"article", "main"}
FURNITURE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies dialog disclaimer discussion disqus footer header login masthead menu modal nav navbar navigation newsletter
    notice notices pagination pager popup promo promoted promotion related replies reply respond responses search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Names of what is never a wrapper of the main text.
BESIDE_NAMES = set("""ad ads advert advertisement adverts comment comments discussion disqus promo promoted promotion related
    replies reply respond response responses sponsor sponsored""".split())
# Words that may stand beside one of those names in a compound, as in site-footer or comment-list.
# Any other word makes the compound something else, as in article-header or notice-board.
QUALIFIERS = set("""area articles bar block bottom box button buttons container content desktop feed form global group icons inner
    item items left link links list lower main mobile outer page panel posts primary right secondary section site slot stories sticky
    thread top unit upper wrap wrapper""".split())

# Pages as sequences of blocks: place, words, link density in percent, and 1 for main text.
# Places: a = in an article, o = beside an article, p = on a page without one, f = in page furniture.
LABELLED_PAGES = """
f 6 100 0, f 12 0 0, a 9 0 1, a 80 0 1, a 3 0 1, a 45 10 1, a 1 0 1, f 7 20 0
f 4 100 0, a 5 0 1, a 2 100 1, a 30 0 1, f 25 0 0, a 60 0 1, f 40 0 0, f 3 0 0
o 8 0 0, o 30 0 0, a 12 0 1, a 150 2 1, a 7 50 1, a 1 0 1, o 15 100 0, o 60 0 0, f 5 0 0
f 90 0 0, f 2 100 0, a 1 0 1, a 1 100 1, a 2 0 1, o 3 0 0, o 120 5 0, f 60 10 0
a 6 0 1, a 70 0 1, a 5 100 0, a 7 100 0, a 4 100 0, f 9 0 0
a 8 0 1, a 40 4 1, a 3 100 0, a 3 100 0, a 90 0 1, a 6 100 1, a 25 0 1
a 1 100 0, a 1 100 0, a 2 100 0, a 11 0 1, a 55 0 1, a 2 0 1, a 12 100 1, a 4 0 1, a 30 80 1, a 20 0 1
f 5 100 0, p 8 0 1, p 70 0 1, p 40 5 1, p 5 0 1, p 55 0 1, p 4 100 0, p 6 90 0, f 8 0 0
f 1 100 0, p 3 100 0, p 5 100 0, p 11 0 1, p 120 3 1, p 90 0 1, p 2 100 0, p 3 100 0
p 2 0 0, p 2 100 0, p 1 100 0, p 9 0 1, p 60 0 1, p 1 0 1, p 35 0 1, p 3 100 0, p 2 100 0, p 7 0 0
p 2 100 0, p 12 80 0, p 25 0 1, p 9 0 1, p 33 10 1, p 10 95 0, f 200 0 0
p 40 0 1, p 6 0 1, p 18 0 1, p 1 100 0, p 2 100 0, f 30 100 0
f 1 100 0, p 4 0 1, p 50 0 1, p 1 0 1, p 60 0 1, p 2 100 0
f 3 100 0, p 3 0 1, f 4 0 0
p 2 100 0, p 2 0 0, p 2 100 0, p 1 0 0, p 1 100 0, p 30 0 1, p 2 0 1, p 2 0 1, p 45 0 1
"""
PLACES = "fopa"


def _features(blocks: list[tuple[str, int, float]]) -> np.ndarray:
    """For each block its place, then words and link density of it, the one before and the one after."""
    own = np.array([(words, density) for _, words, density in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([[PLACES.index(p)] for p, _, _ in blocks], float).reshape(-1, 1)
    return np.hstack([place, own, around[:-2], around[2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: a label, or (feature, threshold, lower branch, upper branch)."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < threshold
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, threshold, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, float(threshold), grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def train_tree(pages: str = LABELLED_PAGES):
    rows, labels = [], []
    for page in pages.strip().splitlines():
        blocks = [block.split() for block in page.split(",")]
        rows.append(_features([(p, int(words), int(density) / 100) for p, words, density, _ in blocks]))
        labels += [int(b[3]) for b in blocks]
    return grow_tree(np.vstack(rows), np.array(labels, float))


def _judge(tree, row) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if row[feature] < threshold else high
    return tree


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()


def _furniture_words(names: str) -> set[str]:
    """The names of furniture that make up a class, role or id, alone or with qualifiers."""
    found = set()
    for name in names.split():
        parts = set(re.findall(r"[a-z]+", name))
        if parts <= FURNITURE_NAMES | QUALIFIERS:
            found |= parts & FURNITURE_NAMES
    return found


def _kind(tag: str, attributes: str) -> str:
    """What an element is: hidden, f = furniture, w = furniture unless it wraps the main text, a = main element."""
    if tag in HIDDEN:
        return "hidden"
    if tag in FURNITURE_TAGS:
        return "f"
    if tag in MAIN_TAGS:
        return "a"
    found = _furniture_words(_names(attributes)) if tag not in ("html", "body") else ()
    return "" if not found else "w" if BESIDE_NAMES.isdisjoint(found) else "f"


def _without_forms(found: list[tuple]) -> list[tuple]:
    """The blocks as place, text and density; those of a form are furniture if it holds less than half of the words."""
    words = Counter()
    for place, text, _, form in found:
        if place != "f":
            words[form] += len(text.split())
    small = {form for form in words if form and 2 * words[form] < words.total()}
    return [("f" if form in small else place, text, density) for place, text, density, form in found]


def _settle(found: list[tuple[str | tuple[int, int], str, float]]) -> list[tuple[str, str, float]]:
    """Replace the level and number of a main element by a place.

    Levels count the wrappers named like furniture, and a name of its own such
    as comment.  The main text is on the level of the main element with most
    words, unless all are wrapped and there are more words outside them.
    """
    words = Counter()
    for place, text, density in found:
        if place != "f":
            words[place] += len(text.split()) * (1 - density)
    longest = max((p for p in words if p != "o"), key=lambda p: (words[p], -p[0]), default=None)
    free = any(p != "o" and p[0] == 0 for p in words)
    most = -1 if longest is None or not free and words["o"] > words[longest] else longest[0]
    return [(place if place == "f" else ("p" if most < 0 else "o") if place == "o" else "a" if place[0] <= most else "f", text, density)
            for place, text, density in found]


def blocks_of(html: str) -> list[tuple[str, str, float]]:
    """Place, text and link density of each block of text."""
    found, parts = [], []
    linked = total = form = 0
    # Open elements, the places of those that aren't inline, and how many there are of each name and kind.
    open_tags, outer = [], []
    names, kinds = Counter(), Counter()
    # Main elements outside furniture: depth, number of wrappers, and level and number for their blocks.
    mains = []

    def leave(depth: int):
        while len(open_tags) > depth:
            tag, kind = open_tags.pop()
            names[tag] -= 1
            kinds[kind] -= 1
        while outer and outer[-1] >= depth:
            outer.pop()
        while mains and mains[-1][0] >= depth:
            mains.pop()

    def close():
        nonlocal linked, total
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            _, wrappers, main = mains[-1] if mains else (0, 0, "o")
            place = "f" if kinds["f"] or kinds["w"] > wrappers else main
            found.append((place, text, linked / max(total, 1), form if names["form"] else 0))
        parts.clear()
        linked = total = 0

    def add(text: str):
        nonlocal linked, total
        if not kinds["hidden"]:
            parts.append(text)
            size = len(text.split())
            total += size
            linked += size if names["a"] else 0

    at = 0
    while match := MARKUP.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            close()
        if closing:
            if names[tag]:
                depth = len(open_tags) - 1
                while open_tags[depth][0] != tag:
                    depth -= 1
                leave(depth)
        elif tag not in VOID:
            if tag not in INLINE:
                # A new block ends an open paragraph, and a list item the one before.
                if outer and open_tags[outer[-1]][0] in {"p", "li" if tag == "li" else "p"}:
                    leave(outer[-1])
            kind = _kind(tag, attributes)
            if kind == "f" and tag == "header" and kinds["a"]:
                kind = ""
            if kind == "a" and not kinds["f"] and not names["article"]:
                beside = tag == "article" and not BESIDE_NAMES.isdisjoint(_names(attributes).split())
                mains.append((len(open_tags), kinds["w"], (kinds["w"] + beside, at)))
            if tag == "form" and not names["form"]:
                form = at
            if tag not in INLINE:
                outer.append(len(open_tags))
            open_tags.append((tag, kind))
            names[tag] += 1
            kinds[kind] += 1
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.start() if end else len(html)
    add(html[at:])
    close()
    return _settle(_without_forms(found))


def main_text(html: str, tree) -> str:
    """The blocks of main text in page order, one per line."""
    blocks = blocks_of(html)
    rows = _features([(place, len(text.split()), density) for place, text, density in blocks])
    return "\n".join(text for (_, text, _), row in zip(blocks, rows) if _judge(tree, row))


def extract_text(html: Column) -> Column:
    """The main text of each page of a column."""
    tree = train_tree()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(x or "", tree) for x in pages], dtype=object)

    return extract(html)
