"""Parse HTML into lines of text, one per block, each annotated with its element context.

Boilerplate (the ``furniture`` field) is detected by tag, role or class, except for elements that
wrap the page's title and article. Consecutive posts with bylines below the article also count.
"""

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain, pairwise
from typing import NamedTuple

# HTML tag groups: blocks (start a new line), headings, void tags (no end tag) and ignored tags.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Layout blocks that define a region. Lists are treated as part of the surrounding text.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

# Maps blocks with an optional end tag to the sibling tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate is detected by tag, or by a keyword in the role, class or id attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A post is one of these blocks that starts or ends with a byline: a short line with a link or date.
_POST_TAGS = frozenset("article div li".split())
_SIGNATURE_CHARS = 80
_YEAR_OR_TIME_PATTERN = re.compile(r"\b(?:19|20)\d\d\b|\d:\d\d")

# Python rejects integer strings with thousands of digits, and no code point is that large.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")

# Content levels for ``standing``: whether the markup puts a line in the main content or an article.
ELSEWHERE, IN_MAIN, IN_ARTICLE = range(3)


class ElementContext(NamedTuple):
    """Context derived from the elements that are open at a given position in a page.

    ``region`` and ``furniture`` are the IDs of the innermost region and boilerplate element, or 0.
    """

    tag: str = ""
    block: str = ""
    region: int = 0
    standing: int = ELSEWHERE
    furniture: int = 0
    unseen: bool = False
    link: bool = False
    lines_before: int = 0


class Line(NamedTuple):
    """The text of a block, with its non-link character count, tag count and element context."""

    text: str
    prose_chars: int
    tags: int
    place: ElementContext
    is_signature: bool

    @property
    def is_heading(self) -> bool:
        return self.place.block in _HEADING_TAGS

    @property
    def is_links(self) -> bool:
        return 4 * self.prose_chars < len(self.text)


class Region(NamedTuple):
    """A layout element. Regions of the same ``kind`` share a tag and class path from the root."""

    parent: int = 0
    tag: str = ""
    kind: int = 0
    has_class: bool = False
    in_article: bool = False


def parse_page(html: str) -> tuple[list[Line], list[Region]]:
    """Return a page's lines and its regions, indexed by ID with parents before children."""
    parser = _LineParser()
    return parser.read(html), parser.regions


class _LineParser(HTMLParser):
    """Tracks open elements and the region hierarchy without building a DOM tree."""

    def __init__(self) -> None:
        super().__init__()
        self.regions = [Region()]
        self._kinds: dict[tuple, int] = {}
        self._lines: list[Line] = []
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._line_place = self._open[0]
        self._tags = self._link_chars = 0
        self._has_time = False
        # The (tag, parent ID) of each boilerplate element, and the IDs of those containing a title.
        self._furniture = [("", 0)]
        self._titled: set[int] = set()
        # Line ranges of posts, grouped by structure, and the index of the latest h1 or h2 line.
        self._posts: dict[tuple, list[range]] = defaultdict(list)
        self._last_title = -1

    def read(self, html: str) -> list[Line]:
        """Parse a page and return its lines, with boilerplate flagged."""
        self.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html))
        self.close()
        self._end_line()
        wrapper_ids = self._wrappers()
        for index, line in enumerate(self._lines):
            if line.place.furniture in wrapper_ids:
                self._set_furniture(index, 0)
        next_index = 0
        for post in self._comments():
            for index in range(max(post.start, next_index), post.stop):
                self._set_furniture(index, len(self._furniture))
            next_index = max(next_index, post.stop)
        return self._lines

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class may raise on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self._leave(self._open[-1].block)
        self._tags += 1
        self._has_time |= tag == "time"
        if tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.unseen:
            self._pieces.append(data)
            self._line_place = context
            self._link_chars += context.link and len(" ".join(data.split())) + 1

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> ElementContext:
        parent = self._open[-1]
        region_id = (
            self._new_region(tag, attrs, parent)
            if tag in _CONTAINER_TAGS
            else parent.region
        )
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        is_main = "main" in (tag, attrs.get("role"))
        content_level = max(parent.standing, IN_MAIN * is_main, IN_ARTICLE * is_article)

        # In code blocks, class names such as "comment" are only used for syntax highlighting.
        in_code = tag == "span" and (self._open_tags["pre"] or self._open_tags["code"])
        is_boilerplate = not in_code and _is_boilerplate(tag, attrs)
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        # Inline boilerplate, such as a share button, is dropped from its line.
        is_ignored = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        boilerplate_id = parent.furniture
        if tag == "h1" and not is_ignored:
            self._note_title(boilerplate_id)
        # An article title is content even inside a header, as is a main element inside any wrapper.
        if is_main or (tag == "h1" and content_level != ELSEWHERE):
            boilerplate_id = 0
        elif is_boilerplate:
            boilerplate_id = len(self._furniture)
            self._furniture.append((tag, parent.furniture))

        block = tag if tag in _BLOCK_TAGS else parent.block
        is_heading_anchor = block in _HEADING_TAGS and (
            attrs.get("href") or ""
        ).startswith("#")
        in_link = parent.link or (
            tag == "a" and "href" in attrs and not is_heading_anchor
        )
        return ElementContext(
            tag,
            block,
            region_id,
            content_level,
            boilerplate_id,
            is_ignored,
            in_link,
            len(self._lines),
        )

    def _new_region(
        self, tag: str, attrs: dict[str, str | None], parent: ElementContext
    ) -> int:
        class_names = attrs.get("class")
        path = self.regions[parent.region].kind, tag, class_names
        kind = self._kinds.setdefault(path, len(self._kinds) + 1)
        in_article = parent.standing == IN_ARTICLE and tag != "article"
        self.regions.append(
            Region(parent.region, tag, kind, bool(class_names), in_article)
        )
        return len(self.regions) - 1

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        closed = ElementContext()
        while closed.tag != tag:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _POST_TAGS:
                self._note_post(range(closed.lines_before, len(self._lines)))

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            context = self._line_place
            prose_chars = max(len(text) - self._link_chars, 0)
            is_short = len(text) <= _SIGNATURE_CHARS and context.block not in (
                "h1",
                "h2",
                "h3",
            )
            is_byline = is_short and (
                self._link_chars or self._has_time or _YEAR_OR_TIME_PATTERN.search(text)
            )
            if context.block in ("h1", "h2"):
                self._last_title = len(self._lines)
            self._lines.append(
                Line(text, prose_chars, self._tags, context, bool(is_byline))
            )
        self._pieces, self._tags, self._link_chars, self._has_time = [], 0, 0, False

    def _note_title(self, boilerplate_id: int) -> None:
        while boilerplate_id and boilerplate_id not in self._titled:
            self._titled.add(boilerplate_id)
            _, boilerplate_id = self._furniture[boilerplate_id]

    def _note_post(self, line_range: range) -> None:
        if len(line_range) > 1 and self._last_title < line_range.start:
            for position in (0, -1):
                line = self._lines[line_range[position]]
                if line.is_signature:
                    structure = (
                        position,
                        line.place.block,
                        self.regions[line.place.region].kind,
                    )
                    self._posts[self._open[-1], structure].append(line_range)

    def _set_furniture(self, index: int, boilerplate_id: int) -> None:
        line = self._lines[index]
        self._lines[index] = line._replace(
            place=line.place._replace(furniture=boilerplate_id)
        )

    def _wrappers(self) -> set[int]:
        """Return IDs of boilerplate false positives, e.g. a full-page form or ``sidebar-layout``.

        These contain a title and have more prose of their own than all non-boilerplate lines.
        """
        prose_chars = Counter()
        for line in self._lines:
            if not line.is_heading:
                prose_chars[line.place.furniture] += line.prose_chars
        unambiguous_tags = _BOILERPLATE_TAGS - {"form"}
        candidates = (
            element_id
            for element_id in self._titled
            if self._furniture[element_id][0] not in unambiguous_tags
        )
        return {
            element_id
            for element_id in candidates
            if prose_chars[element_id] > prose_chars[0]
        }

    def _comments(self) -> list[range]:
        """Return sorted line ranges of consecutive posts below an article heading and paragraph."""
        seen_heading = False
        for index, line in enumerate(self._lines):
            if line.place.furniture:
                continue
            if (
                seen_heading
                and not line.is_heading
                and line.prose_chars > _SIGNATURE_CHARS
            ):
                groups_below = (
                    posts for posts in self._posts.values() if posts[0].start > index
                )
                threads = (
                    p
                    for p in groups_below
                    if any(a.stop == b.start for a, b in pairwise(p))
                )
                return sorted(chain.from_iterable(threads), key=lambda post: post.start)
            seen_heading |= line.is_heading
        return []


def _is_boilerplate(tag: str, attrs: dict[str, str | None]) -> bool:
    """Detect boilerplate, ignoring root attributes (page layout) and heading IDs (text slugs)."""
    if tag in _BOILERPLATE_TAGS or not attrs or tag in ("html", "body"):
        return tag in _BOILERPLATE_TAGS
    keys = ("role", "class") if tag in _HEADING_TAGS else ("role", "class", "id")
    return any(
        map(
            _is_boilerplate_name, " ".join(attrs.get(key) or "" for key in keys).split()
        )
    )


@lru_cache(maxsize=4096)
def _is_boilerplate_name(name: str) -> bool:
    """Check a name for boilerplate keywords, ignoring layout modifiers such as ``has-sidebar``."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words) and {
        "has",
        "no",
        "with",
    }.isdisjoint(words)
