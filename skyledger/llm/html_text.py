"""Main text of web pages by two passes of rules over blocks.

A page is cut into blocks at block-level tags. The first pass decides by where a
block stands, its share of stop words, its length and its share of link text. Short blocks
and long ones with few stop words, such as tables, code and lists of names, stay open;
in the second pass they follow the nearest decided neighbours. Stop words count only on
pages that are written in a language they cover. Where a page marks its article, all of
it is kept but what its markup calls a menu, notice, advert, form or comment.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.annotate import annotate
from skyledger.sources.tables import read_table

#: Frequent function words of English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
a an and are as at be by for from had has have he in is it not of on or that the their they this to was were which with you
auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind und von war wie zu
au aux avec ce cette dans de des du elle en est et il la le les leur mais ne nous par pas plus pour qui que se son sur un une
al como con del el ella las lo los más no para pero por se sin su sus una y
ao com da do dos e em mais na não os ou seu sua um uma
""".split())
#: Tags that never hold text of the article, and those whose content is no markup.
BOILERPLATE_TAGS = frozenset(
    "nav footer aside form button select datalist dialog menu template noscript iframe object canvas svg math audio video "
    "map fieldset head title".split())
RAW_TAGS = frozenset("script style textarea xmp noembed noframes".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What may stand before and after the part of a class, id or role that names its use.
_BEFORE = (r"(?:(?:site|page|main|top|left|right|global|primary|secondary|post|article|entry|user|reader|blog|wp|js|sticky|"
           r"social|cookie|google|header|footer)[-_]+)*")
_AFTER = (r"(?:[-_]+(?:area|banner|bar|block|box|buttons?|consent|container|content|form|icons?|inner|items?|links?|list|menu|"
          r"message|notice|panel|popup|posts?|section|slot|text|thread|title|unit|widget|wrap|wrapper|\d+))*")
#: Names of menus, notices, adverts, shares and comments, and those that can mean other things too.
BOILERPLATE_NAMES = re.compile(
    _BEFORE + r"(?:ads?|advert\w*|adsense|sponsor(?:ed)?|promoted|cookies?|gdpr|consent|comments?|commentlist|disqus|replies|"
    r"breadcrumbs?|share|sharing|related|recommended|newsletter|sidebar|side-bar|footer|masthead|site-header|page-header|"
    r"pagination|pager|nav|navbar|navigation|menus?|skip-link|contentinfo|complementary)" + _AFTER, re.I)
UNSURE_NAMES = re.compile(
    _BEFORE + r"(?:notices?|alert|banner|social|promo\w*|toolbar|subscribe|signup|login|search|popup|modal|overlay|widget)"
    + _AFTER, re.I)
_TEASER = re.compile(_BEFORE + "teaser" + _AFTER, re.I)
_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
_NEXT = re.compile("[>\"']")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Chinese, Japanese and Korean characters; each says about as much as three letters.
_WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
#: Limits of the first pass: letters of a short block, shares of stop words and of link text.
SHORT, MANY_STOPS, MANY_LINKS = 70, 0.25, 0.5


class Block(NamedTuple):
    """Text between two block-level tags. ``part`` numbers the article, 0 outside of any.
    ``doubt`` is 0 for what may be article text, 1 for an article inside an element named
    like boilerplate, 2 for boilerplate."""

    text: str
    link_chars: int
    part: int
    doubt: int


def tags_of(html: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, name and attributes of each tag, in one pass; an ending tag's name
    begins with a slash, comments and declarations have none. Broken markup may leave a
    quote open up to the end of the page: from there on quotes no longer protect a ``>``."""
    place, quotes = 0, True
    while (start := html.find("<", place)) >= 0:
        place = start + 1
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            place = end + 3 if end >= 0 else len(html)
            yield start, place, "", ""
            continue
        name = _NAME.match(html, place)
        if not name and html[place:place + 1] not in ("!", "?"):
            continue
        end, at = -1, name.end() if name else place
        while quotes and name and (mark := _NEXT.search(html, at)):
            if mark[0] == ">":
                end = mark.start()
                break
            at = html.find(mark[0], mark.end()) + 1
            if not at:
                break
        if end < 0:
            quotes = quotes and not name
            end = html.find(">", place)
        if end < 0:  # cut off at the end of the page
            yield start, len(html), "", ""
            return
        place = end + 1
        yield start, place, name[0].lower() if name else "", html[name.end():end] if name else ""


def is_boilerplate(names: list[str], in_article: bool) -> bool:
    """Whether an element's class, id and role name boilerplate. Only whole names count,
    and inside an article the unsure ones only if the element has no other name."""
    return any(BOILERPLATE_NAMES.fullmatch(n) for n in names) or (
        (len(names) == 1 or not in_article) and any(UNSURE_NAMES.fullmatch(n) for n in names))


def blocks_of(html: str) -> list[Block]:
    """The non-empty blocks of a page, white space joined and references decoded."""
    out: list[Block] = []
    text: list[str] = []
    open_tags: list[tuple[str, int, int]] = [("", 0, 0)]  # name, doubt and part inside
    opened: Counter[str] = Counter()
    links = link_chars = parts = place = 0

    def close() -> None:
        nonlocal link_chars
        if joined := " ".join(unescape("".join(text)).split()):
            _, doubt, part = open_tags[-1]
            out.append(Block(joined, link_chars, part, doubt))
        text.clear()
        link_chars = 0

    def add(piece: str) -> None:
        nonlocal link_chars
        text.append(piece)
        if links:
            link_chars += len(piece)

    for start, end, name, attributes in tags_of(html):
        if start < place:  # inside a script or the like
            continue
        add(html[place:start])
        place = end
        if not name:
            continue
        ending, name = name[0] == "/", name.lstrip("/")
        if name in RAW_TAGS and not ending:
            stop = re.compile(rf"</{name}\s*>", re.I).search(html, place)
            place = stop.end() if stop else len(html)
            continue
        if name == "a":
            links = 0 if ending else 1
        if name == "br":
            text.append(" ")
        known = {} if ending else {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
        names = " ".join(known.get(k, "") for k in ("class", "id", "role")).split()
        _, doubt, part = open_tags[-1]
        if name in INLINE_TAGS and not (name in ("span", "label") and names and is_boilerplate(names, part > 0)) and not (
                ending and open_tags[-1][0] == name):
            continue
        close()
        if ending:
            if opened[name]:
                while (last := open_tags.pop()[0]) != name:
                    opened[last] -= 1
                opened[name] -= 1
            continue
        links = 0
        if name in VOID_TAGS or attributes.endswith("/"):
            continue
        if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_tags[-1][0] == name:
            opened[open_tags.pop()[0]] -= 1
            _, doubt, part = open_tags[-1]
        hidden = "hidden" in known or known.get("aria-hidden") == "true" or re.search(
            r"display\s*:\s*none", known.get("style", ""), re.I)
        if name in ("article", "main") and not (name == "article" and any(
                BOILERPLATE_NAMES.fullmatch(n) or _TEASER.fullmatch(n) for n in names)):
            if not part:
                parts += 1
                part = parts
        elif name in BOILERPLATE_TAGS or (name == "header" and not part) or hidden:
            doubt = 2
        elif name not in ("html", "body") and names and is_boilerplate(names, part > 0):
            doubt = 2 if part or name == "article" else max(doubt, 1)
        elif name == "article":
            doubt = 2
        open_tags.append((name, doubt, part))
        opened[name] += 1
    add(html[place:])
    close()
    return out


def stop_words(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many it has. Where no spaces
    part the words, two characters count as one."""
    words = [w.strip(".,;:!?\"'()").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words), len(words) + len(_WIDE.findall(text)) // 2


def mostly_links(block: Block) -> bool:
    return block.link_chars > MANY_LINKS * len(block.text)


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """True for article text, False for the rest, None where the block alone can't tell.

    On a page whose text as a whole has few stop words, every long block with few
    links is article text.
    """
    counts = [stop_words(b.text) for b in blocks]
    plain = [n for b, n in zip(blocks, counts) if not mostly_links(b)]
    covered = sum(n for n, _ in plain) >= MANY_STOPS * sum(n for _, n in plain)
    labels: list[bool | None] = []
    for block, (stops, words) in zip(blocks, counts):
        if mostly_links(block):
            labels.append(False)
        elif len(block.text) + 2 * len(_WIDE.findall(block.text)) < SHORT:
            labels.append(None)
        else:
            labels.append(True if not covered or stops >= MANY_STOPS * words else None)
    return labels


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by line ends.

    Where a page marks articles, their text is kept and no other; one inside an element
    named like boilerplate counts only if the page has no other text. Elsewhere an open
    block takes the label of its nearest decided neighbours, where one that is article
    text is enough; boilerplate is no neighbour. Open blocks of a page on which nothing
    is decided are kept.
    """
    every = blocks_of(html)
    blocks = [b for b in every if not b.doubt] or [b for b in every if b.doubt == 1 and b.part]
    if any(b.part for b in blocks):
        return "\n".join(b.text for b in blocks if b.part)
    labels = first_pass(blocks)
    before: list[bool | None] = []
    after: list[bool | None] = []
    for found, order in ((before, labels), (after, reversed(labels))):
        last = None
        for label in order:
            found.append(last)
            last = last if label is None else label
    after.reverse()
    kept = []
    for block, label, *near in zip(blocks, labels, before, after):
        if label is None:
            decided = [x for x in near if x is not None]
            label = not decided or any(decided)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col`` with the main text of each page, empty where there is none.

    Null markup counts as empty. The column replaces one of the same name.
    """
    def scorer():
        return lambda html: [pa.array([main_text(h) for h in html.fill_null("").to_pylist()], pa.string())]

    return annotate(pages, html_col, {text_col: T.StringType()}, scorer)


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
