"""Main text of web pages, from flat text blocks and their neighbours.

A page is read as a flat row of text blocks. Each is described by its number of words, its
share of linked words, the same figures of the blocks before and after it, and the kind of
element that it stands in. A decision tree, trained on a small labelled table, tells which
blocks belong to the article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video select textarea button".split())
#: Elements for what surrounds an article; none of their text is main text.
FURNITURE = frozenset("nav footer aside menu".split())
#: Elements that surround an article too, but are also put around whole pages.
WRAPPERS = frozenset("form dialog fieldset".split())
#: Words in an element's class, id or role that name what surrounds an article.
FURNITURE_NAMES = frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr"
    " login masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup recommended"
    " related sidebar signup skip subscribe topbar".split()
)
ADVERT_NAMES = frozenset("ad ads advert advertisement advertisements adverts promo promoted promotion sponsor sponsored".split())
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())
#: Names of small page parts that whole pages carry as well; the text in them decides.
UNSURE_NAMES = frozenset("form search share sharing social tags toolbar widget".split())
#: Words that may follow such a name without changing what it names, as in "comment-list".
PART_NAMES = frozenset(
    "area articles author bar block body bottom box button buttons column container content header inner item items left link links"
    " list meta panel posts right section slot stories text title top unit wrap wrapper".split()
)
#: Words that say how a page is laid out or what it lacks, as in "no-sidebar".
LAYOUT_NAMES = frozenset("has hide is layout no non not show with without".split())
#: Elements that end open elements whose end tags may be left out, and which these are.
ENDS = dict.fromkeys(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split(), frozenset(["p"])
) | {
    "li": frozenset("p li".split()), **dict.fromkeys(("dt", "dd"), frozenset("p dt dd".split())),
    **dict.fromkeys(("td", "th"), frozenset("p td th caption".split())), "tr": frozenset("p td th tr caption".split()),
    **dict.fromkeys(("thead", "tbody", "tfoot"), frozenset("p td th tr thead tbody tfoot caption".split())),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Comments, elements whose content is never markup, tags, declarations and a cut-off last tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNSEEN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
#: How surely an element surrounds an article: the text decides, unless it holds the article, always.
UNSURE, NAMED, ALWAYS = 1, 2, 3

#: Words and linked share of neighbours: none, a label, a menu, a block with many links, a paragraph.
_NEIGHBOURS = ((0, 0.0), (1, 0.0), (2, 1.0), (12, 0.6), (50, 0.0))

#: The labelled table: words and linked share of a block, of the block before and of the block
#: after it; whether it stands in furniture (0.5: by an unsure name), in an article and in a heading;
#: whether it is main text.
LABELLED = (
    # Article paragraphs, long and short, also without an article element around them.
    (60, 0.00, 45, 0.0, 52, 0.0, 0, 1, 0, 1),
    (35, 0.05, 60, 0.0, 80, 0.1, 0, 1, 0, 1),
    (1, 0.00, 60, 0.0, 40, 0.0, 0, 1, 0, 1),
    (3, 0.00, 8, 0.0, 0, 0.0, 0, 1, 0, 1),
    (4, 1.00, 50, 0.0, 60, 0.0, 0, 1, 0, 1),
    (80, 0.02, 70, 0.0, 66, 0.0, 0, 0, 0, 1),
    (25, 0.10, 40, 0.0, 30, 0.0, 0, 0, 0, 1),
    (18, 0.00, 9, 0.0, 55, 0.0, 0, 0, 0, 1),
    (12, 0.00, 30, 0.0, 41, 0.0, 0, 0, 0, 1),
    (2, 0.00, 35, 0.0, 64, 0.0, 0, 0, 0, 1),
    (30, 0.00, 7, 0.0, 3, 1.0, 0, 0, 0, 1),
    # First and only blocks of pages without a menu.
    (6, 0.00, 0, 0.0, 45, 0.0, 0, 1, 1, 1),
    (40, 0.00, 0, 0.0, 30, 0.0, 0, 0, 0, 1),
    (3, 0.00, 0, 0.0, 20, 0.0, 0, 0, 0, 1),
    (5, 0.00, 0, 0.0, 0, 0.0, 0, 0, 0, 1),
    # Items of lists and last lines in an article.
    (5, 0.00, 2, 0.0, 1, 0.0, 0, 0, 0, 1),
    (1, 0.00, 5, 0.0, 0, 0.0, 0, 0, 0, 1),
    (2, 0.00, 3, 0.0, 2, 0.0, 0, 1, 0, 1),
    (3, 0.00, 2, 1.0, 0, 0.0, 0, 1, 0, 1),
    (6, 1.00, 4, 1.0, 5, 1.0, 0, 1, 0, 1),
    (2, 1.00, 7, 0.0, 1, 1.0, 0, 1, 0, 1),
    (8, 0.00, 5, 0.0, 12, 1.0, 0, 0, 0, 1),
    # Headings of articles.
    (7, 0.00, 1, 1.0, 60, 0.0, 0, 1, 1, 1),
    (9, 0.00, 6, 0.0, 4, 0.0, 0, 1, 1, 1),
    (6, 0.00, 2, 1.0, 45, 0.0, 0, 0, 1, 1),
    (5, 0.00, 70, 0.0, 38, 0.0, 0, 0, 1, 1),
    # Menus, lists of links and stray labels outside of an article.
    (1, 1.00, 1, 1.0, 1, 1.0, 1, 0, 0, 0),
    (2, 1.00, 1, 1.0, 8, 0.0, 0, 0, 0, 0),
    (3, 1.00, 2, 1.0, 2, 1.0, 0, 0, 0, 0),
    (12, 0.90, 14, 0.9, 11, 1.0, 0, 0, 0, 0),
    (30, 0.80, 2, 1.0, 5, 0.5, 0, 0, 0, 0),
    (2, 0.00, 3, 1.0, 2, 1.0, 0, 0, 0, 0),
    (4, 0.00, 0, 0.0, 2, 1.0, 0, 0, 0, 0),
    (3, 0.50, 2, 1.0, 0, 0.0, 0, 0, 0, 0),
    (3, 0.00, 3, 1.0, 3, 1.0, 0, 0, 1, 0),
    # Adverts, notices, footers, forms, sidebars and comments, however long they are.
    (10, 0.00, 1, 1.0, 8, 0.0, 1, 0, 0, 0),
    (40, 0.10, 1, 1.0, 8, 0.0, 1, 0, 0, 0),
    (14, 0.00, 60, 0.0, 0, 0.0, 1, 0, 0, 0),
    (70, 0.00, 65, 0.0, 50, 0.0, 1, 0, 0, 0),
    (25, 0.00, 80, 0.0, 75, 0.0, 1, 1, 0, 0),
    (5, 0.00, 40, 0.0, 30, 0.0, 1, 1, 0, 0),
    (9, 0.00, 60, 0.0, 90, 0.0, 1, 1, 0, 0),
    (33, 0.00, 12, 0.0, 120, 0.0, 1, 0, 0, 0),
    (18, 0.00, 20, 0.0, 64, 0.0, 1, 0, 0, 0),
    (55, 0.00, 48, 0.0, 38, 0.0, 1, 1, 0, 0),
    (4, 0.00, 60, 0.0, 30, 0.0, 1, 0, 1, 0),
    (4, 0.00, 60, 0.0, 30, 0.0, 1, 1, 1, 0),
    # Blocks of an article element and, without one, long blocks with few links, whatever is next to them.
    *((*b, *p, *n, 0, 1, h, 1) for b in ((1, 0.0), (4, 1.0), (40, 0.0)) for p in _NEIGHBOURS for n in _NEIGHBOURS for h in (0, 1)),
    *((*b, *p, *n, 0, 0, 0, 1) for b in ((16, 0.0), (40, 0.3)) for p in _NEIGHBOURS for n in _NEIGHBOURS),
    # Without an article element: linked text after a paragraph, and last lines before a menu.
    *((w, 1.0, 50, 0.0, *n, 0, 0, 0, 1) for w in (4, 20, 60) for n in ((50, 0.0), (6, 0.0))),
    *((w, 0.0, 5, 0.0, 3, 1.0, 0, 0, 0, 1) for w in (1, 4, 10)),
    # Long lists of links, and short labels between a menu and another short block.
    *((w, 1.0, 4, 1.0, *n, 0, 0, 0, 0) for w in (20, 60) for n in ((2, 1.0), (6, 0.0))),
    *((w, 0.0, 2, 1.0, *n, 0, 0, 0, 0) for w in (1, 4, 8, 12) for n in ((0, 0.0), (6, 0.0), (2, 1.0))),
    # Under an unsure name: long blocks with few links, and the headings right before these.
    *((*b, *p, *n, 0.5, a, 0, 1) for b in ((16, 0.0), (40, 0.3)) for p in _NEIGHBOURS for n in _NEIGHBOURS for a in (0, 1)),
    *((*b, *p, *n, 0.5, a, 0, 0) for b in ((3, 0.0), (12, 0.0), (4, 1.0), (40, 0.9)) for p in _NEIGHBOURS for n in _NEIGHBOURS for a in (0, 1)),
    *((w, 0.0, *p, *n, 0.5, a, 1, n[0] > 12) for w in (1, 5, 12) for p in _NEIGHBOURS for n in (*_NEIGHBOURS, (16, 0.0)) for a in (0, 1)),
)


@dataclass
class Leaf:
    """A decision tree: a verdict, or a feature and threshold with two trees below."""

    verdict: bool
    feature: int = -1
    threshold: float = 0.0
    below: list[Leaf] = field(default_factory=list)

    def judge(self, features: np.ndarray) -> np.ndarray:
        """The verdict for each row of ``features``."""
        if not self.below:
            return np.full(len(features), self.verdict)
        low = features[:, self.feature] <= self.threshold
        result = np.empty(len(features), bool)
        result[low], result[~low] = self.below[0].judge(features[low]), self.below[1].judge(features[~low])
        return result


def grown(table: np.ndarray) -> Leaf:
    """A decision tree that splits ``table`` (label last) where Gini impurity falls the most."""
    labels = table[:, -1] > 0
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
    leaf = Leaf(bool(labels.mean() >= 0.5))
    best = impurity(labels)
    for feature in range(table.shape[1] - 1):
        values = np.unique(table[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = table[:, feature] <= threshold
            rest = impurity(labels[low]) + impurity(labels[~low])
            if rest < best - 1e-9:
                best, leaf.feature, leaf.threshold = rest, feature, float(threshold)
    if leaf.feature >= 0:
        low = table[:, leaf.feature] <= leaf.threshold
        leaf.below = [grown(table[low]), grown(table[~low])]
    return leaf


def _named(name: str) -> str | None:
    """The word of a class, id or role that says what its element is, if that is furniture.

    In a name of several words, only words for parts of an element may follow it.
    """
    words = [w.lower() for w in _WORD.findall(name)]
    while len(words) > 1 and words[-1] in PART_NAMES:
        words.pop()
    return words[-1] if words and LAYOUT_NAMES.isdisjoint(words) else None


@lru_cache(1 << 16)
def _kind(tag: str, attributes: str, in_article: bool) -> tuple[int, bool]:
    """How surely an element surrounds articles by its name, class, id or role, and whether it is hidden."""
    names, hidden = set(), tag in HIDDEN
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        hidden |= key == "hidden" or key == "style" and _UNSEEN.search(value) is not None
        # The sections of an article have ids after their headings.
        topic = key == "id" and in_article and (tag == "section" or tag in HEADINGS)
        if key in ("class", "id", "role"):
            found = set(map(_named, value.split()))
            names |= found & (COMMENT_NAMES - {"discussion"}) if topic else found
    if tag in INLINE:
        # Inside a line, other names mark words of the text.
        return NAMED * (not names.isdisjoint(ADVERT_NAMES)), hidden
    if tag in FURNITURE:
        return ALWAYS, hidden
    if tag in ("html", "body", "main"):
        return 0, hidden
    if not names.isdisjoint(COMMENT_NAMES):
        return ALWAYS, hidden
    if tag in WRAPPERS or not names.isdisjoint(FURNITURE_NAMES | ADVERT_NAMES):
        return NAMED, hidden
    return UNSURE * (not names.isdisjoint(UNSURE_NAMES)), hidden


def blocks(page: str) -> list[tuple[str, int, int, float, bool, bool]]:
    """Text, words, linked words and surroundings (furniture, article, heading) of each block."""
    found: list[tuple[str, int, int, float, bool, bool]] = []
    text: list[str] = []
    #: Open elements, each with the surroundings that hold again after it.
    open_elements: list[tuple[str, int, bool, bool]] = []
    furniture = linked = at = 0
    article = hidden = in_link = heading = False
    #: Main and article elements met so far, and the open inline element that is left out.
    met: set[str] = set()
    left_out, nested, depth = "", 0, 0

    def end_block() -> None:
        block = " ".join("".join(text).split())
        if block:
            found.append((block, block.count(" ") + 1, linked, (0.0, 0.5, 1.0, 1.0)[furniture], article, heading))
        text.clear()

    for token in _MARKUP.finditer(page):
        start = token.start()
        if start > at and not hidden and not left_out:
            data = page[at:start]
            text.append(unescape(data) if "&" in data else data)
            if in_link:
                linked += len(data.split())
        at = token.end()
        slash, tag, attributes = token.group("slash", "tag", "attributes")
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                in_link = not slash
            if left_out:
                nested += (tag == left_out) * (-1 if slash else 1)
                left_out = left_out if nested else ""
            elif attributes and not slash and tag not in VOID and any(_kind(tag, attributes, article)):
                left_out, nested, depth = tag, 1, len(open_elements)
            continue
        end_block()
        linked, heading = 0, not slash and tag in HEADINGS
        if not slash:
            ended = ENDS.get(tag, ())
            while open_elements and open_elements[-1][0] in ended:
                _, furniture, hidden, article = open_elements.pop()
        elif any(name == tag for name, *_ in reversed(open_elements)):
            # Elements left open inside end here too.
            name = None
            while name != tag:
                name, furniture, hidden, article = open_elements.pop()
        if len(open_elements) < depth:
            left_out, depth = "", 0
        if slash or tag in VOID:
            continue
        open_elements.append((tag, furniture, hidden, article))
        sure, unseen = _kind(tag, attributes, article)
        if tag == "header" and not article:
            # A page's own header is furniture; an article's header holds its title.
            sure = max(sure, NAMED)
        if tag in ("article", "main"):
            # The first one is what the page is about, whatever it and the elements around it are called.
            if tag not in met and max(furniture, sure) < ALWAYS:
                furniture = sure = 0
                met.add(tag)
            article = True
        furniture, hidden = max(furniture, sure), hidden or unseen
    if not hidden and not left_out:
        text.append(unescape(page[at:]))
    end_block()
    return found


def features(found: list[tuple[str, int, int, float, bool, bool]]) -> np.ndarray:
    """The table's features for each block; beyond the first and last block there are no words."""
    words = np.array([0, *(b[1] for b in found), 0], float)
    linked = np.minimum(np.array([0, *(b[2] for b in found), 0]) / np.maximum(words, 1), 1)
    around = [x[k : k + len(found)] for k in (1, 0, 2) for x in (words, linked)]
    return np.column_stack((*around, np.array([b[3:] for b in found], float).reshape(-1, 3)))


def main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text", labelled: tuple = LABELLED) -> DataFrame:
    """``pages`` with their main text in ``text_column``, in place of a column with that name.

    White space inside a block becomes one space, and the blocks of the article are joined by
    an empty line. A null page counts as empty; a page without main text has an empty text.
    """
    tree = grown(np.array(labelled, float))

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        found = [blocks(page or "") for page in pages]
        chosen = iter(tree.judge(np.concatenate([np.zeros((0, 9)), *map(features, found)])).tolist())
        return pd.Series(["\n\n".join([b[0] for b in page if next(chosen)]) for page in found], dtype=object)

    return pages.withColumn(text_column, extracted(html_column))
