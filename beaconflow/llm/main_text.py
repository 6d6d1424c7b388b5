"""The main text of web pages, by the distribution of text over their blocks.

Markup is stripped to a sequence of blocks. The lengths of their texts, links not counted, are summed
over a sliding window. Where the sums surge the article starts, where they dive for good it ends, and what lies
between is kept but for lists of links. Markup helps: menus, forms, notices and the like are left out before, and where
a page marks its article, only blocks in it count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import DataFrame

# Text is summed over so many blocks, and so many characters are a surge. As many blocks of links in a row are a list.
WINDOW = 3
SURGE = 80
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?/][^>]*>", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing: the next block ends them.
LOOSE = frozenset("p li dt dd tr td th option".split())
# Of the elements that MARKUP doesn't take as a whole, those a head may hold. Others and text end it.
IN_HEAD = frozenset("base head link meta".split())
# Parts of a page that are never article text, by element and by words in class, id or role.
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HREF = re.compile(r"\bhref\s*=", re.I)
SPACE = re.compile(r"\s+")
# How a sentence ends, and what a page says behind its article.
SENTENCE, RIGHTS = re.compile(r"[.!?…。][\"'”’»)]*$"), re.compile(r"©|\bcopyright\b|\ball rights reserved\b", re.I)


@lru_cache(4096)
def stands_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element opens a part that isn't article text."""
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    for name in re.findall(r"[\w-]+", " ".join(NAMES.findall(attributes)).lower()):
        words = re.split("[-_]+", name)
        # "with-sidebar" describes a page, not a sidebar.
        if words[0] not in ("has", "no", "with") and not ASIDE_WORDS.isdisjoint(words):
            return tag not in ARTICLE or "comment" in words
    return False


def text_blocks(page: str) -> list[tuple[str, bool, bool, bool]]:
    """The blocks of a page in order.

    Each has its text, whether it stands aside, whether it is in a marked article, and whether
    it has words of its own: it is a heading, or not all of its words are in links.
    """
    blocks: list[tuple[str, bool, bool, bool]] = []
    parts: list[str] = []
    opened: list[tuple[str, bool]] = []
    names: Counter[str] = Counter()  # of the opened elements
    aside = article = at = headings = 0
    link, own = -1, False  # how many elements are open around the current link

    def close() -> str:
        nonlocal aside, article, link, headings
        tag, off = opened.pop()
        names[tag] -= 1
        headings -= tag in HEADINGS
        if len(opened) < link:
            link = -1
        aside -= off
        article -= tag in ARTICLE
        return tag

    def add(text: str) -> None:
        nonlocal own
        parts.append(text)
        own = own or link < 0 and any(map(str.isalnum, html.unescape(text)))

    def end_block() -> None:
        nonlocal own
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, aside > 0, article > 0, own or headings > 0))
        own = False

    def end_head(text: str, tag: str = "head") -> None:
        if opened and opened[-1][0] == "head" and (tag not in IN_HEAD or text.strip()):
            close()

    for m in MARKUP.finditer(page + ">"):  # the last tag may lack its end
        tag = (m[3] or "").lower()
        end_head(page[at:m.start()], "head" if m[2] or not tag else tag)
        add(page[at:m.start()])
        at = m.end()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = len(opened) if not m[2] and HREF.search(m[4]) else -1
        if not tag or tag in INLINE:
            continue
        end_block()
        if m[2]:
            if names[tag]:
                while close() != tag:
                    pass
        elif tag not in VOID:
            if opened and opened[-1][0] in LOOSE and (tag == opened[-1][0] or opened[-1][0] == "p"):
                close()
            opened.append((tag, stands_aside(tag, m[4], article > 0)))
            names[tag] += 1
            headings += tag in HEADINGS
            aside += opened[-1][1]
            article += tag in ARTICLE
    end_head(page[at:])
    add(page[at:])
    end_block()
    return blocks


def surge_and_dive(lengths: list[int], surge: int = SURGE, window: int = WINDOW) -> tuple[int, int]:
    """Where the text of a page surges, and where it has dived for good; both are the end if it never surges.

    The text from a block on surges if ``window`` blocks sum up to ``surge``. Shorter blocks before the first surge belong
    to it, such as a heading, an author and a date, unless ``window`` blocks without text part them.
    The dive follows the last block that a surge needs.
    """
    sums = [0, *accumulate(lengths)]
    high = [i for i in range(len(lengths)) if sums[min(i + window, len(lengths))] - sums[i] >= surge]
    if not high:
        return len(lengths), len(lengths)
    start, dive = high[0], high[-1] + 1
    while sums[dive] - sums[high[-1]] < surge:
        dive += 1
    while start and sums[start] > sums[max(0, start - window)]:
        start -= 1
    while not lengths[start]:
        start += 1
    return start, dive


def main_text(page: str) -> str:
    """The article of a page: its blocks joined by empty lines, or an empty text.

    In a marked article every block is long enough for a surge, so it stays whole. Without a surge, a short article
    is all that has words, and on a page that has text in links only, they count as text.
    """
    blocks = [block for block in text_blocks(page) if not block[1]]
    texts = [text for text, *_ in blocks]
    if any(inside for _, _, inside, _ in blocks):
        lengths = [SURGE * inside for _, _, inside, _ in blocks]
    else:
        lengths = [len(text) if own else 0 for text, _, _, own in blocks]
        lengths = lengths if any(lengths) else list(map(len, texts))
    start, dive = surge_and_dive(lengths)
    if start == len(texts):
        start, dive = surge_and_dive(lengths, 1)
    for i in range(dive, len(texts)):  # short last blocks, and behind links only sentences
        if RIGHTS.search(texts[i]):
            break
        if lengths[i] and (i == dive or SENTENCE.search(texts[i])):
            dive = i + 1
    kept: list[str] = []
    for has_text, run in groupby(range(start, dive), lambda i: lengths[i] > 0):
        between = [texts[i] for i in run]
        if has_text or len(between) < WINDOW and not any(inside for _, _, inside, _ in blocks):
            kept += between
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null, empty or articleless page gives an empty text. Repeated rows are extracted one
    by one, and other columns are ignored.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page or "") for page in frame.pop("html")]
            yield frame.assign(text=texts, n_chars=list(map(len, texts)))

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")
