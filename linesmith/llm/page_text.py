"""Text lines of a web page, each with the kind of page part it stands in."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Kinds of page parts: the article itself, parts that frame it by their markup, and all others.
ARTICLE, FRAME, OPEN = 1, 2, 0

#: Elements whose content is never shown as text.
_HIDDEN = frozenset("head script style noscript template svg iframe object canvas audio video select textarea".split())
#: Elements that frame the article.
_FRAMES = frozenset("nav header footer aside form menu dialog button".split())
#: Words in class names, ids and roles of elements that frame the article.
_FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo"
    " cookie cookies dialog disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice notification pager pagination popup privacy promo promoted promotion recommended related search"
    " share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
#: The same for reader comments, which may hold article elements of their own.
_COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus replies reply respond".split())
#: Words in class names, ids, roles and item properties of elements that hold the article.
_ARTICLE_WORDS = frozenset("articlebody articlecontent entrycontent main maincontent postbody postcontent".split())
_ARTICLES = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without a closing tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line; all others begin and end lines.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split())
_NAMES = re.compile(r"[a-z]+", re.I)


class Line(NamedTuple):
    text: str
    part: int


def _marked_part(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int | None, bool]:
    """The kind of part that an element begins (None: that of its parent), and whether for comments."""
    if tag in ("html", "body"):
        return None, False
    names = [name for key, value in attrs if key in ("class", "id", "role", "itemprop") and value
             for name in value.split()]
    words = {word.lower() for name in names for word in _NAMES.findall(name)}
    if words & _COMMENT_WORDS:
        return FRAME, True
    if tag in _ARTICLES or {"".join(_NAMES.findall(name)).lower() for name in names} & _ARTICLE_WORDS:
        return ARTICLE, False
    if tag in _FRAMES or words & _FRAME_WORDS and not words & {"no", "has", "with"}:
        return FRAME, False
    return None, False


class _Reader(HTMLParser):
    """Collects the lines of one page. Elements left open end with the part around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.words: list[str] = []
        # Open elements that change the part: tag, part, for comments, hidden, open ones of that tag within
        self.parts: list[list] = [["", OPEN, False, False, 0]]
        self.heading = False

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            part = self.parts[-1][1]
            # The article's own header holds its title.
            if self.heading and part == FRAME and self.parts[-1][0] == "header" and any(
                    p[1] == ARTICLE for p in self.parts):
                part = ARTICLE
            self.lines.append(Line(text, part))

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_line()
        if tag in _VOID:
            return
        if tag == "body":  # a head without an end
            self.parts = self.parts[:1]
        top = self.parts[-1]
        if tag == "p" and top[0] == "p":  # a paragraph ends where the next begins
            self.parts.pop()
            top = self.parts[-1]
        if tag in _HEADINGS:
            self.heading = True
        part, comments = _marked_part(tag, attrs)
        hidden = tag in _HIDDEN
        if hidden or part is not None and not top[2]:
            if tag in _INLINE:
                self.end_line()
            self.parts.append([tag, top[1] if part is None else part, comments, hidden or top[3], 0])
        elif tag == top[0]:
            top[4] += 1

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.end_line()
        if tag in _HEADINGS:
            self.heading = False
        for i in range(len(self.parts) - 1, 0, -1):
            if self.parts[i][0] == tag:
                if i == len(self.parts) - 1 and self.parts[i][4]:
                    self.parts[i][4] -= 1
                else:
                    self.end_line()
                    del self.parts[i:]
                return

    def handle_data(self, data):
        if not self.parts[-1][3]:
            self.words.append(data)


def page_lines(html: str | None) -> list[Line]:
    """The shown text of a page, one line for each block: white space is single, empty lines are left out."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    return reader.lines
