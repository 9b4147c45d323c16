"""The text blocks of an HTML page, each with the part of the page it stands in."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements whose text is never read, and those that hold a page's furniture.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas".split())
FURNITURE = frozenset("nav footer aside form menu dialog button select textarea".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTENT = frozenset(("article", "main"))

#: Words in class, id or role that mark furniture, whole between hyphens, underscores and spaces.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsored promo banner cookie cookies consent notice alert popup modal "
    "newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs toc "
    "header masthead footer copyright legal comment comments disqus reply replies respond share sharing social related "
    "recommended pagination pager widget search complementary contentinfo".split()
)
SPLIT_NAMES = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])")
#: Class names that say what a page has or allows, not what the element is.
STATE_NAMES = re.compile(r"(?:has|no|with|without|is|show|hide)-.*|.*-(?:open|closed|enabled|disabled|allowed)")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: What may stand in a head; anything else ends it, as HTML lets authors leave out its end.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Elements that end where the next one of these begins, or where the list or table around them ends.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th", "tr"), "th": ("td", "th", "tr"), "tr": ("tr",)}
LISTS = frozenset("ul ol dl table".split())
#: Furniture that never holds a page's article.
ASIDES = frozenset("nav footer aside menu dialog".split())

ARTICLE, OPEN, DROPPED = 0, 1, 2


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.words: list[str] = []
        self.kind = OPEN
        self.content: list[str] = []
        # Open elements that hide their text: name, how many of it are open, content elements around it, open lists in it.
        self.dropping: list[list] = []
        self.found = False

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((text, self.kind))
        self.words = []
        self.kind = DROPPED if self.dropping else ARTICLE if self.content else OPEN

    def _furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in HIDDEN or tag in FURNITURE or (tag == "header" and not self.content):
            return True
        if tag in ("html", "body", "main") or tag in HEADINGS:
            return False
        given = {k: v for k, v in attrs if v and k in ("class", "id", "role")}
        names = [x for k in ("class", "role") for x in given.get(k, "").split()]
        if tag == "article" or (tag == "section" and self.content):
            # Words in longer names describe these, or are part of what they are about.
            return any(x.lower() in FURNITURE_WORDS for x in [*names, given.get("id", "")])
        names = [x for x in [*names, given.get("id", "")] if not STATE_NAMES.fullmatch(x.lower())]
        return any(word.lower() in FURNITURE_WORDS for x in names for word in SPLIT_NAMES.split(x))

    def _ends(self, tag: str) -> bool:
        """Whether the element that is being dropped has no end tag and ends where ``tag`` begins."""
        name, _, _, lists = self.dropping[-1]
        return (name == "head" and tag not in IN_HEAD) or (name == "p" and tag in BLOCKS) or (not lists and tag in ENDED_BY.get(name, ()))

    def _holds_article(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the page's first article begins in elements that only looked like furniture."""
        outer = {d[0] for d in self.dropping}
        return tag in CONTENT and not self.found and outer.isdisjoint(HIDDEN | ASIDES) and not self._furniture(tag, attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.words.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if self.dropping and self._ends(tag):
            self._end_block()
            self.dropping.pop()
        if self.dropping and self._holds_article(tag, attrs):
            self._end_block()
            self.dropping.clear()
        if self.dropping:
            if self.dropping[-1][0] == tag:
                self.dropping[-1][1] += 1
            elif tag in LISTS:
                self.dropping[-1][3].append(tag)
        elif self._furniture(tag, attrs):
            self._end_block()
            self.dropping.append([tag, 1, len(self.content), []])
            self.kind = DROPPED
            return
        elif tag in CONTENT:
            self.content.append(tag)
            self.found = True
        if tag in BLOCKS:
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTENT and tag in self.content:
            while self.content.pop() != tag:
                pass
            while self.dropping and self.dropping[-1][2] > len(self.content):
                self.dropping.pop()
            self._end_block()
        elif self.dropping and self.dropping[-1][0] == tag:
            self.dropping[-1][1] -= 1
            if not self.dropping[-1][1]:
                self.dropping.pop()
                self._end_block()
        elif self.dropping and tag in self.dropping[-1][3]:
            self.dropping[-1][3].remove(tag)
        elif self.dropping and tag in LISTS and self.dropping[-1][0] in ENDED_BY:
            self.dropping.pop()
            self._end_block()
        elif tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not (self.dropping and self.dropping[-1][0] in HIDDEN):
            self.words.append(data)


def page_blocks(html: str) -> list[tuple[str, int]]:
    """Text blocks in page order, white space made single, each with ARTICLE, DROPPED or OPEN.

    ARTICLE stands in an article or main element, DROPPED in furniture such as
    menus, adverts and comments, and OPEN in neither. Broken markup is read as
    far as it goes; text without markup is one OPEN block.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    return reader.blocks
